"""Helpers for aliasing SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return each SQL expression aliased to its keyword, e.g. ``agg(*aliased_exprs(kills="count(*)"))``."""
    return [
        F.expr(f"{expression} AS `{alias}`")
        for alias, expression in expressions.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and defaulting to 0 when there are no non-null values."""
    return aliased_exprs(
        **{column: f"coalesce(sum({column}), 0)" for column in columns}
    )
