"""Number formatting for display. Uses half-even rounding and preserves the sign of negative zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "\N{INDIAN RUPEE SIGN}"


def format_money(amount: str, currency: str = RUPEE) -> Column:
    """Format an amount with a currency symbol, thousands separators and two decimal places."""
    return F.concat(F.lit(currency), F.format_number(amount, 2))


def format_percent(percent: str) -> Column:
    """Format a percentage with two decimal places and no thousands separators."""
    return F.expr(f"concat(format_number({percent}, '0.00'), '%')")


def format_quantity(quantity: str) -> Column:
    """Format a quantity as an integer with thousands separators."""
    return F.format_number(quantity, 0)
