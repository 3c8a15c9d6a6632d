"""Build OHLCV (open, high, low, close, volume) bars from ticks and resample them to longer intervals."""

from collections.abc import Sequence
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
from tickloom.functions.numbers import PRICE_DECIMALS, percent_change, round_mean
from tickloom.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    DOUBLE,
    LISTING_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)

OHLCV_SCHEMA = schema(
    symbol=STRING,
    exchange=STRING,
    window_start=TIMESTAMP,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    total_volume=LONG,
    tick_count=LONG,
)

TICK_AGGREGATES = {
    "open_price": "min_by(price, event_time)",
    "high_price": "max(price)",
    "low_price": "min(price)",
    "close_price": "max_by(price, event_time)",
    "total_volume": "sum(volume)",
    "tick_count": "count(*)",
}

BAR_AGGREGATES = {
    "open_price": "min_by(open_price, window_start)",
    "high_price": "max(high_price)",
    "low_price": "min(low_price)",
    "close_price": "max_by(close_price, window_start)",
    "total_volume": "sum(total_volume)",
    "tick_count": "sum(tick_count)",
}


def aggregate_ohlcv(
    ticks: DataFrame, bar_width: timedelta = MINUTE, **extra_aggs: str
) -> DataFrame:
    """Compute OHLCV and any ``extra_aggs`` SQL aggregates per listing and window, in batch or streaming mode.

    Open and close are determined by event time, regardless of row order. Empty windows produce no bar.
    """
    agg_exprs = {**TICK_AGGREGATES, **extra_aggs}
    return (
        ticks.groupBy(
            *LISTING_KEY, F.window("event_time", to_interval_string(bar_width))
        )
        .agg(*alias_columns(**agg_exprs))
        .selectExpr(
            *LISTING_KEY,
            "window.start AS window_start",
            "window.end AS window_end",
            *agg_exprs,
        )
    )


def with_price_change(bars: DataFrame) -> DataFrame:
    """Add the open-to-close price change as an amount and a percentage, the latter from the unrounded difference."""
    return bars.withColumns(
        {
            "price_change": F.expr(
                f"round(close_price - open_price, {PRICE_DECIMALS})"
            ),
            "price_change_pct": F.round(
                percent_change("close_price", "open_price"), PRICE_DECIMALS
            ),
        }
    )


def build_gold_bars(
    ticks: DataFrame, bar_width: timedelta = MINUTE, **extra_aggs: str
) -> DataFrame:
    """Aggregate silver ticks into gold bars, appending any ``extra_aggs`` SQL aggregates as columns."""
    bars = with_price_change(
        aggregate_ohlcv(ticks, bar_width, avg_price="avg(price)", **extra_aggs)
    )
    return bars.withColumn(
        "avg_price", round_mean("avg_price", PRICE_DECIMALS)
    ).selectExpr(*BAR_SCHEMA.names, *extra_aggs)


def resample_bars(bars: DataFrame, widths: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """Resample minute bars to each of the ``widths``, in minutes, with one scan and one shuffle."""
    micros_per_minute = to_micros(MINUTE)
    return (
        bars.withColumn("_minute", period_index("window_start", MINUTE))
        .withColumn("width_minutes", F.explode(F.lit(list(widths))))
        .groupBy(
            "width_minutes",
            *LISTING_KEY,
            F.expr("_minute - pmod(_minute, width_minutes) AS _start"),
        )
        .agg(
            *alias_columns(
                **BAR_AGGREGATES,
                avg_price="try_divide(sum(avg_price * tick_count), sum(tick_count))",
            )
        )
        .select(
            "width_minutes",
            *LISTING_KEY,
            F.expr(f"timestamp_micros(_start * {micros_per_minute}) AS window_start"),
            F.expr(
                f"timestamp_micros((_start + width_minutes) * {micros_per_minute}) AS window_end"
            ),
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "avg_price",
            percent_change("close_price", "open_price").alias("price_change_pct"),
            "total_volume",
            "tick_count",
        )
    )


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars into one daily bar per listing and UTC ``trade_date``."""
    return bars.groupBy(*LISTING_KEY, utc_date("window_start").alias("trade_date")).agg(
        *alias_columns(**BAR_AGGREGATES)
    )


def with_overnight_change(daily_bars: DataFrame) -> DataFrame:
    """Add each listing's previous close and the percent change from it to the day's open and close."""
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("trade_date")
    return daily_bars.withColumn(
        "previous_close", F.lag("close_price").over(listing_window)
    ).withColumns(
        {
            "gap_pct": percent_change("open_price", "previous_close"),
            "return_pct": percent_change("close_price", "previous_close"),
        }
    )


def forward_fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill the close into missing minutes between a listing's first and last bar of each UTC date."""
    daily_window = Window.partitionBy(
        *LISTING_KEY, period_index("window_start", DAY)
    ).orderBy("window_start")
    minute_index = period_index("window_start", MINUTE)
    return (
        bars.withColumn(
            "_minutes_to_next", F.lead(minute_index).over(daily_window) - minute_index
        )
        .selectExpr(
            "*",
            "explode(sequence(0, int(coalesce(_minutes_to_next, 1)) - 1)) AS minutes_stale",
        )
        .selectExpr(
            *LISTING_KEY,
            f"timestamp_micros(unix_micros(window_start) + minutes_stale * {to_micros(MINUTE)}L) window_start",
            "IF(minutes_stale = 0, open_price, close_price) AS open_price",
            "IF(minutes_stale = 0, high_price, close_price) AS high_price",
            "IF(minutes_stale = 0, low_price, close_price) AS low_price",
            "close_price",
            "IF(minutes_stale = 0, total_volume, 0) AS total_volume",
            "IF(minutes_stale = 0, tick_count, 0) AS tick_count",
            "minutes_stale",
        )
    )


def compute_running_vwap(ticks: DataFrame) -> DataFrame:
    """Compute each listing's volume-weighted average price (VWAP) per minute and cumulatively per UTC date."""
    minute_totals = ticks.groupBy(
        *LISTING_KEY, period_start("event_time", MINUTE).alias("window_start")
    ).agg(*alias_columns(turnover="sum(price * volume)", volume="sum(volume)"))
    daily_window = Window.partitionBy(
        *LISTING_KEY, period_index("window_start", DAY)
    ).orderBy("window_start")
    return minute_totals.withColumns(
        {
            "session_turnover": F.sum("turnover").over(daily_window),
            "session_volume": F.sum("volume").over(daily_window),
        }
    ).selectExpr(
        *BAR_KEY,
        "try_divide(turnover, volume) AS minute_vwap",
        "try_divide(session_turnover, session_volume) AS session_vwap",
        "session_volume",
    )
