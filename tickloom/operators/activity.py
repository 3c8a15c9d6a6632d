"""Trading activity aggregations over ticks: sliding windows, bursts and the latest-price board."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    to_interval_string,
    period_index,
)
from tickloom.operators.ranking import get_top_n_per_group
from tickloom.schemas import DOUBLE, LISTING_KEY, LONG, STRING, TIMESTAMP, schema

PRICE_BOARD_SCHEMA = schema(
    symbol=STRING,
    exchange=STRING,
    last_time=TIMESTAMP,
    last_price=DOUBLE,
    day_open=DOUBLE,
    day_high=DOUBLE,
    day_low=DOUBLE,
    day_volume=LONG,
    day_ticks=LONG,
    open_time=TIMESTAMP,
)

ACTIVITY_WINDOW_SCHEMA = schema(
    symbol=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    tick_count=LONG,
    total_volume=LONG,
    high_price=DOUBLE,
    low_price=DOUBLE,
    vwap=DOUBLE,
)

BURST_SCHEMA = schema(
    symbol=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    first_price=DOUBLE,
    last_price=DOUBLE,
    tick_count=LONG,
    total_volume=LONG,
)


def aggregate_sliding_activity(
    ticks: DataFrame,
    window_duration: timedelta = 5 * MINUTE,
    slide_duration: timedelta = MINUTE,
) -> DataFrame:
    """Aggregate each symbol's tick count, volume and prices over sliding windows. Accepts batch or streaming input."""
    aggregations = {
        "tick_count": "count(*)",
        "total_volume": "sum(volume)",
        "high_price": "max(price)",
        "low_price": "min(price)",
        "vwap": "try_divide(sum(price * volume), sum(volume))",
    }
    return (
        ticks.groupBy(
            "symbol",
            F.window(
                "event_time",
                to_interval_string(window_duration),
                to_interval_string(slide_duration),
            ),
        )
        .agg(*alias_columns(**aggregations))
        .selectExpr(
            "symbol",
            "window.start AS window_start",
            "window.end AS window_end",
            *aggregations,
        )
    )


def detect_trading_bursts(
    ticks: DataFrame, max_gap: timedelta = 10 * SECOND, min_ticks: int = 5
) -> DataFrame:
    """Find each symbol's sessions of at least ``min_ticks`` ticks at most ``max_gap`` apart. Accepts batch or streaming input."""
    aggregations = alias_columns(
        first_time="min(event_time)",
        last_time="max(event_time)",
        first_price="min_by(price, event_time)",
        last_price="max_by(price, event_time)",
        tick_count="count(*)",
        total_volume="sum(volume)",
    )
    return (
        ticks.groupBy(
            "symbol", F.session_window("event_time", to_interval_string(max_gap))
        )
        .agg(*aggregations)
        .filter(f"tick_count >= {min_ticks}")
        .drop("session_window")
    )


def update_price_board(board: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merge ticks into each listing's last price and daily statistics for its latest UTC date. Ticks may be out of order."""
    updates = ticks.selectExpr(
        *LISTING_KEY,
        *(f"event_time AS {name}" for name in ("last_time", "open_time")),
        *(
            f"price AS {name}"
            for name in ("last_price", "day_open", "day_high", "day_low")
        ),
        "volume AS day_volume",
        "1L AS day_ticks",
    )
    daily_stats = (
        board.unionByName(updates)
        .groupBy(*LISTING_KEY, period_index("last_time", DAY).alias("day"))
        .agg(
            *alias_columns(
                last_time="max(last_time)",
                last_price="max_by(last_price, last_time)",
                day_open="min_by(day_open, open_time)",
                day_high="max(day_high)",
                day_low="min(day_low)",
                day_volume="sum(day_volume)",
                day_ticks="sum(day_ticks)",
                open_time="min(open_time)",
            )
        )
    )
    return get_top_n_per_group(daily_stats, LISTING_KEY, [F.desc("day")], 1).selectExpr(
        *PRICE_BOARD_SCHEMA.names
    )
