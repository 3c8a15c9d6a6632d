"""Arithmetic on prices and volumes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_DECIMALS = 4
REPORT_DECIMALS = 2

_NOISE_DECIMALS = 9


def is_valid_price(price: str) -> Column:
    """Check whether a price is finite and positive. Spark orders NaN above infinity, so NaN also fails."""
    return F.expr(f"{price} > 0 AND {price} < double('Infinity')")


def percent_change(new: str, old: str) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return F.expr(f"try_divide({new} - {old}, {old}) * 100")


def meets_threshold(percent: str, threshold: float) -> Column:
    """Check whether the absolute percentage, rounded to the precision of stored bars, is at least ``threshold``."""
    return F.expr(f"abs(round({percent}, {PRICE_DECIMALS}))") >= threshold


def round_mean(mean: str, decimals: int) -> Column:
    """Round a mean half up, first removing floating-point noise so that summation order does not affect ties."""
    return F.expr(f"round(round({mean}, {_NOISE_DECIMALS}), {decimals})")


def log_bucket(amount: str) -> Column:
    """Return the log-scale bucket index of a non-negative amount, with four buckets per doubling."""
    return F.expr(f"floor(4 * log2(1D + {amount}))")
