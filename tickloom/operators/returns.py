"""One-minute log returns, defined only for bars whose listing also has a bar in the previous minute."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import MINUTE, period_index
from tickloom.functions.symbols import PRIMARY_EXCHANGE
from tickloom.operators.ordered import (
    BAR_BLOCK_DURATION,
    BLOCK_COL,
    IS_ORIGINAL_COL,
    assign_overlapping_blocks,
)
from tickloom.schemas import BAR_KEY, LISTING_KEY

# Minimum sample size for meaningful statistics on a stock's returns.
MIN_RETURNS = 20


def returns_window() -> WindowSpec:
    """Return a window over each listing and block of :func:`compute_blocked_returns`, ordered by minute."""
    return Window.partitionBy(*LISTING_KEY, BLOCK_COL).orderBy("minute")


def compute_blocked_returns(
    bars: DataFrame, look_back: timedelta = timedelta(0)
) -> DataFrame:
    """Compute each ``log_return`` and its epoch ``minute``, in time blocks that overlap by ``look_back``."""
    closes = bars.select(
        *BAR_KEY, "close_price", period_index("window_start", MINUTE).alias("minute")
    )
    window = returns_window()
    return (
        assign_overlapping_blocks(
            closes, "window_start", BAR_BLOCK_DURATION, look_back=look_back + MINUTE
        )
        .withColumns(
            {
                "_minute": F.lag("minute").over(window),
                "_close": F.lag("close_price").over(window),
            }
        )
        .filter("minute = _minute + 1")
        .selectExpr(
            *BAR_KEY,
            "minute",
            "ln(close_price / _close) AS log_return",
            BLOCK_COL,
            IS_ORIGINAL_COL,
        )
    )


def filter_by_exchange(bars: DataFrame, exchange: str = PRIMARY_EXCHANGE) -> DataFrame:
    """Filter bars to a single exchange."""
    return bars.filter(F.col("exchange") == exchange)


def stock_returns(bars: DataFrame, exchange: str = PRIMARY_EXCHANGE) -> DataFrame:
    """Return ``symbol``, ``minute`` and ``log_return`` for a single exchange."""
    return compute_blocked_returns(filter_by_exchange(bars, exchange)).selectExpr(
        "symbol", "minute", "log_return"
    )


def compute_return_norms(returns: DataFrame) -> DataFrame:
    """Compute ``return_count`` and the L2 norm (``length``) for symbols with enough returns and a nonzero norm."""
    return (
        returns.groupBy("symbol")
        .agg(
            *alias_columns(
                return_count="count(*)", length="sqrt(sum(log_return * log_return))"
            )
        )
        .filter(f"return_count >= {MIN_RETURNS} AND length > 0")
    )
