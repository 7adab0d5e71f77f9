"""Estimate shuffle partition counts from the in-memory size of the data.

Spark starts from a fixed number of partitions and coalesces them by compressed size. Telemetry is highly compressible,
so a task that sorts or aggregates such a partition needs far more memory than that, and more as the input grows.
"""

import math

from pyspark.sql import DataFrame

from tickbook.operators.columns import quote_identifier

TASK_BYTES = 48 * 1024**2
# Below this size a separate task is not worth the overhead, even if cores stay idle.
_SMALL_TASK_BYTES = 4 * 1024**2
# Per-row and per-column overhead in a sort or hash table, excluding variable-length data.
_ROW_BYTES, _COLUMN_BYTES = 48, 8
# Column of a summary table holding the total bytes of the source rows that each row represents.
WEIGHT_COLUMN = "_weight"


def row_bytes_sql(rows: DataFrame) -> str:
    """Return a SQL expression that estimates the in-memory size, in bytes, of a row of a flat table."""
    length_exprs = [
        f"coalesce(octet_length({quote_identifier(name)}), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    return " + ".join(
        [f"{_ROW_BYTES + _COLUMN_BYTES * len(rows.columns)}L", *length_exprs]
    )


def _estimate_memory_bytes(rows: DataFrame) -> int:
    size_expr = WEIGHT_COLUMN if WEIGHT_COLUMN in rows.columns else row_bytes_sql(rows)
    return rows.selectExpr(f"sum({size_expr})").first()[0] or 0


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the task count for flat tables, targeting at most ``TASK_BYTES`` each and a multiple of the core count.

    This scans the string and binary columns of the tables, so they should be cheap to read. A summary table with
    a ``WEIGHT_COLUMN`` can be passed instead of the full table.
    """
    total_bytes = sum(map(_estimate_memory_bytes, tables))
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(total_bytes / TASK_BYTES)
    # Use at least two tasks. With one, Spark would skip downstream shuffles and run every later step in that task.
    return max(
        2,
        min_tasks,
        min(cores * math.ceil(min_tasks / cores), total_bytes // _SMALL_TASK_BYTES),
    )
