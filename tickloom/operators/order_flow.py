"""Order flow analytics: signed (buy/sell) volume and volume bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import DAY, MINUTE, period_index, period_start, utc_date
from tickloom.operators.bars import TICK_AGGREGATES
from tickloom.operators.joins import lookup_side
from tickloom.operators.ordered import TICK_BLOCK_DURATION, with_running_totals
from tickloom.schemas import BAR_KEY, LISTING_KEY


def compute_signed_volume(ticks: DataFrame) -> DataFrame:
    """Compute buy and sell volume per listing and minute using the tick rule.

    A tick is a buy if the listing's latest price change on that UTC date was an uptick, and a sell if it was
    a downtick. Ticks before the date's first change are unclassified. Only a minute's opening run of equal
    prices depends on earlier minutes, so ticks are sorted within each minute and that run is classified afterwards.
    """
    minute_window = Window.partitionBy(*BAR_KEY).orderBy("event_time")
    minute_stats_df = (
        ticks.withColumn("window_start", period_start("event_time", MINUTE))
        .withColumn("previous", F.lag("price").over(minute_window))
        .withColumn(
            "side",
            F.expr("last(nullif(sign(price - previous), 0), true)").over(minute_window),
        )
        .groupBy(*BAR_KEY)
        .agg(
            *alias_columns(
                open_price="min_by(price, event_time)",
                close_price="max_by(price, event_time)",
                closing_side="max_by(side, event_time)",
                opening_volume="sum(IF(side IS NULL, volume, 0))",
                bought="sum(IF(side > 0, volume, 0))",
                sold="sum(IF(side < 0, volume, 0))",
            )
        )
    )
    daily_window = Window.partitionBy(
        *LISTING_KEY, period_index("window_start", DAY)
    ).orderBy("window_start")
    preceding_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        minute_stats_df.withColumn("previous", F.lag("close_price").over(daily_window))
        .selectExpr("*", "nullif(sign(open_price - previous), 0) AS jump")
        .withColumn(
            "carried",
            F.expr("last(nvl(closing_side, jump), true)").over(preceding_window),
        )
        .selectExpr(
            *BAR_KEY,
            "bought + IF(nvl(jump, carried) > 0, opening_volume, 0) AS buy_volume",
            "sold + IF(nvl(jump, carried) < 0, opening_volume, 0) AS sell_volume",
            "try_divide(buy_volume - sell_volume, buy_volume + sell_volume) AS imbalance",
        )
    )


def build_volume_bars(ticks: DataFrame, bars_per_day: int = 50) -> DataFrame:
    """Aggregate each listing's ticks into ``bars_per_day`` bars of roughly equal volume per UTC date.

    Each tick is assigned entirely to the bar in which its volume starts, so a very large tick skips bar numbers.
    """
    session_key = F.struct(
        *LISTING_KEY, utc_date("event_time").alias("trade_date")
    ).alias("session")
    trades_df = ticks.filter("volume > 0").select(
        session_key, "event_time", "price", "volume"
    )
    session_totals_df = lookup_side(
        trades_df.groupBy("session").agg(*alias_columns(session_volume="sum(volume)"))
    )
    cumulative_volume_df = with_running_totals(
        trades_df,
        ["session"],
        block=period_index("event_time", TICK_BLOCK_DURATION),
        position=F.unix_micros("event_time"),
        totals={"so_far": (F.sum, F.col("volume"))},
    )
    agg_exprs = {
        "first_time": "min(event_time)",
        "last_time": "max(event_time)",
        **TICK_AGGREGATES,
    }
    return (
        cumulative_volume_df.join(session_totals_df, "session")
        .groupBy(
            "session",
            F.expr(
                f"int((so_far - volume) * {bars_per_day} div session_volume) + 1 AS bar_no"
            ),
        )
        .agg(*alias_columns(**agg_exprs))
        .selectExpr("session.*", "bar_no", *agg_exprs)
    )
