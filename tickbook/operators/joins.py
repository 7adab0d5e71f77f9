"""Joins and unions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

SALT_BUCKETS = 16


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` so that a skewed key in ``rows`` is split across tasks.

    Spark broadcasts ``table`` if it is small enough. Otherwise, adaptive query execution (AQE) splits skewed
    join partitions, but only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A plain join to a per-match aggregate fails both conditions and
    leaves the largest match in one task. A temporary extra join key, derived from the real one,
    forces a dedicated shuffle on each side.
    """
    route_expr = f"hash(cast(`{on[0]}` AS string)) AS _route"
    return (
        rows.selectExpr("*", route_expr)
        .join(table.selectExpr("*", route_expr), [*on, "_route"], how)
        .drop("_route")
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join with salted keys, replacing :func:`lookup` in stateful streams, where AQE is unavailable.

    Each key is spread over ``SALT_BUCKETS`` tasks, at the cost of replicating the narrow ``table`` once per salt.
    """
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS _salt"
    )
    return (
        rows.selectExpr("*", f"pmod(hash(*), {SALT_BUCKETS}) AS _salt")
        .join(replicated, [*on, "_salt"], how)
        .drop("_salt")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
