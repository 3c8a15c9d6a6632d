"""Data quality checks that compare tick prices with adjacent ticks, the other exchange and vendor quotes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import (
    DAY,
    MINUTE,
    to_interval_string,
    to_micros,
    period_index,
    period_start,
    utc_date,
)
from tickloom.functions.numbers import (
    PRICE_DECIMALS,
    is_valid_price,
    percent_change,
    meets_threshold,
)
from tickloom.functions.symbols import (
    PRIMARY_EXCHANGE,
    SECONDARY_EXCHANGE,
    TICKER_SUFFIX,
)
from tickloom.operators.cleaning import (
    in_real_time,
    get_unshifted_micros,
    deduplicate_within_arrow_batches,
    with_shifted_watermark,
)
from tickloom.operators.ordered import (
    BLOCK_COL,
    IS_ORIGINAL_COL,
    TICK_BLOCK_DURATION,
    assign_overlapping_blocks,
    with_bounded_window_columns,
)
from tickloom.operators.quotes import deduplicate_quotes
from tickloom.schemas import DOUBLE, LISTING_KEY, STRING, TIMESTAMP, schema
from tickloom.settings import DEFAULTS, Settings

QUOTE_MISMATCH_SCHEMA = schema(
    symbol=STRING,
    event_time=TIMESTAMP,
    fetched_at=TIMESTAMP,
    price=DOUBLE,
    vendor_close=DOUBLE,
    difference_pct=DOUBLE,
)


def outlying_ticks(
    ticks: DataFrame, reach: int = 5, threshold: float = 5.0, min_ticks: int = 5
) -> DataFrame:
    """Return ticks whose price deviates by at least ``threshold`` percent from the centered rolling median.

    The window covers the tick and ``reach`` ticks on each side, for the same symbol and UTC date on any exchange.
    """
    columns = ("symbol", "event_time", "exchange", "event_id", "price")
    windowed_df = with_bounded_window_columns(
        ticks.select(*columns, period_index("event_time", DAY).alias("day")),
        ["symbol", "day"],
        "event_time",
        TICK_BLOCK_DURATION,
        lambda window: {
            "prices": F.collect_list("price").over(window.rowsBetween(-reach, reach))
        },
        before=reach,
        after=reach,
    )
    return (
        windowed_df.selectExpr(
            *columns, "sort_array(prices) AS prices", "size(prices) AS n"
        )
        .filter(f"n >= {min_ticks}")
        .selectExpr(
            *columns, "(prices[(n - 1) div 2] + prices[n div 2]) / 2 AS median_price"
        )
        .withColumn("deviation_pct", percent_change("price", "median_price"))
        .filter(meets_threshold("deviation_pct", threshold))
    )


def compute_exchange_price_gaps(
    ticks: DataFrame, max_age: timedelta = MINUTE, wide_gap_pct: float = 0.5
) -> DataFrame:
    """Summarize gaps between secondary-exchange ticks and the prevailing primary-exchange price, per symbol and date.

    This as-of join is implemented as one ordered pass over both exchanges' ticks, avoiding a pairwise join.
    """
    exchange_ticks_df = ticks.filter(
        F.col("exchange").isin(PRIMARY_EXCHANGE, SECONDARY_EXCHANGE)
    ).selectExpr(
        "symbol",
        "event_time",
        "price",
        f"exchange = '{PRIMARY_EXCHANGE}' AS is_primary",
    )
    block_window = Window.partitionBy("symbol", BLOCK_COL).orderBy("event_time")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_fresh = F.expr(
        f"unix_micros(event_time) - unix_micros(primary_time) <= {to_micros(max_age)}L"
    )
    return (
        assign_overlapping_blocks(
            exchange_ticks_df, "event_time", TICK_BLOCK_DURATION, look_back=max_age
        )
        .filter(f"{IS_ORIGINAL_COL} OR is_primary")
        .withColumns(
            {
                "primary_time": F.expr(
                    "last(IF(is_primary, event_time, NULL), true)"
                ).over(preceding_window),
                "primary_price": F.expr("last(IF(is_primary, price, NULL), true)").over(
                    preceding_window
                ),
            }
        )
        .filter("NOT is_primary")
        .withColumn(
            "gap", F.when(is_fresh, F.abs(percent_change("price", "primary_price")))
        )
        .groupBy("symbol", utc_date("event_time").alias("trade_date"))
        .agg(
            *alias_columns(
                bse_ticks="count(*)",
                matched_ticks="count(gap)",
                mean_gap_pct="avg(gap)",
                max_gap_pct="max(gap)",
                wide_gaps=F.count_if(meets_threshold("gap", wide_gap_pct)),
            )
        )
    )


def reconcile_closes(
    ticks: DataFrame, quotes: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Return minutes where the tick or vendor close is missing, or the two differ by at least ``tolerance`` percent."""
    tick_closes_df = (
        ticks.filter(F.col("exchange") == PRIMARY_EXCHANGE)
        .groupBy("symbol", period_start("event_time", MINUTE).alias("window_start"))
        .agg(*alias_columns(tick_close="max_by(price, event_time)"))
    )
    vendor_closes_df = (
        deduplicate_quotes(quotes.filter(F.col("ticker").endswith(TICKER_SUFFIX)))
        .filter(is_valid_price("close"))
        .selectExpr(
            f"left(ticker, length(ticker) - {len(TICKER_SUFFIX)}) AS symbol",
            "bar_time AS window_start",
            "close AS vendor_close",
        )
    )
    status = (
        F.when(F.isnull("tick_close"), "no_ticks")
        .when(F.isnull("vendor_close"), "no_quote")
        .when(meets_threshold("difference_pct", tolerance), "mismatch")
    )
    return (
        tick_closes_df.join(vendor_closes_df, ["symbol", "window_start"], "full")
        .withColumn("difference_pct", percent_change("tick_close", "vendor_close"))
        .withColumn("status", status)
        .filter("status IS NOT NULL")
        .selectExpr(
            "symbol",
            "window_start",
            "status",
            "tick_close",
            "vendor_close",
            "difference_pct",
        )
    )


def find_quote_mismatches(
    ticks: DataFrame,
    quotes: DataFrame,
    settings: Settings = DEFAULTS,
    max_delay: timedelta = 10 * MINUTE,
    tolerance: float = 1.0,
) -> DataFrame:
    """Join each tick to its minute's quotes fetched up to ``max_delay`` later, and return the price mismatches.

    Accepts two batch or two streaming DataFrames. For streams, the time range in the join condition lets Spark
    evict state that can no longer match. Quotes that can never match are filtered out before entering state.
    """
    primary_ticks_df = (
        with_shifted_watermark(
            ticks.withColumn(
                "minute", F.unix_micros(period_start("event_time", MINUTE))
            ),
            settings,
        )
        .filter(F.col("exchange") == PRIMARY_EXCHANGE)
        .select("symbol", "event_time", "price", "minute")
    )
    valid_quotes_df = quotes.filter(is_valid_price("close")).selectExpr(
        "ticker",
        "unix_micros(bar_time) AS quoted_minute",
        "fetched_at",
        "close AS vendor_close",
    )
    watermarked_df = with_shifted_watermark(
        deduplicate_within_arrow_batches(valid_quotes_df), settings, "fetched_at"
    )
    # Other exchanges' quotes must still advance the watermark, which a filter on the ticker alone would prevent.
    min_fetch_micros = F.when(
        F.col("ticker").endswith(TICKER_SUFFIX), F.col("quoted_minute")
    )
    can_match = get_unshifted_micros(watermarked_df, "fetched_at", settings).between(
        min_fetch_micros, min_fetch_micros + to_micros(MINUTE + max_delay)
    )
    candidate_quotes_df = watermarked_df.filter(can_match).dropDuplicates()
    join_condition = F.expr(
        f"""ticker = concat(symbol, '{TICKER_SUFFIX}') AND quoted_minute = minute
            AND fetched_at >= event_time AND fetched_at <= event_time + INTERVAL {to_interval_string(max_delay)}"""
    )
    # Rounding converts through a decimal string, so filter out pairs clearly within tolerance first.
    may_differ = F.abs("difference_pct") >= tolerance - 10**-PRICE_DECIMALS
    return (
        primary_ticks_df.join(candidate_quotes_df, join_condition)
        .selectExpr("symbol", "event_time", "fetched_at", "price", "vendor_close")
        .transform(in_real_time, settings)
        .withColumn("difference_pct", percent_change("price", "vendor_close"))
        .filter(may_differ & meets_threshold("difference_pct", tolerance))
    )


def detect_frozen_prices(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with a constant price, per listing and UTC date."""
    daily_window = Window.partitionBy(*LISTING_KEY, "day").orderBy("window_start")
    return (
        bars.withColumns(
            {
                "day": period_index("window_start", DAY),
                "price": F.expr("IF(high_price = low_price, low_price, NULL)"),
            }
        )
        .withColumn("previous", F.lag("price").over(daily_window))
        .withColumn(
            "run_no",
            F.expr("count_if(price IS DISTINCT FROM previous)").over(daily_window),
        )
        .filter("price IS NOT NULL")
        .groupBy(*LISTING_KEY, "day", "run_no", "price")
        .agg(
            *alias_columns(
                frozen_from="min(window_start)",
                frozen_until="max(window_end)",
                bar_count="count(*)",
                tick_count="sum(tick_count)",
            )
        )
        .filter(f"bar_count >= {min_bars}")
        .drop("day", "run_no")
    )
