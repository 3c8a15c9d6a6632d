"""Shorthand for aliasing the columns and aggregates of a query."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL expression or column with its keyword name, e.g. ``alias_columns(n="count(*)")``."""
    return [
        (
            F.expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]
