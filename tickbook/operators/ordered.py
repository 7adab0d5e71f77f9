"""Order-dependent operators that avoid processing all rows of a key in a single task.

A window partitioned by ``match_id`` would send an arbitrarily long recording to one task. These operators
split each key's rows into ordered blocks, process the blocks in parallel, and exchange only a few rows per
block. Empty blocks are not materialized, so idle gaps add no cost.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import union_all

# About four and a half hours of play, so a typical match fits in a single block.
BLOCK_BITS = 20
BLOCK_TICKS = 1 << BLOCK_BITS


def tick_block_sql(tick_expr: str = "tick") -> str:
    """Return a SQL expression for the block index of a tick."""
    return f"shiftright({tick_expr}, {BLOCK_BITS})"


class Timeline(NamedTuple):
    """Window specification that partitions rows by ``keys`` and sorts them by ``order``.

    ``block`` is an expression that must be non-decreasing in that order. For :func:`add_running_totals` it may be
    None when each key's rows are already aggregated, for example to one row per player.
    """

    keys: Sequence[str]
    order: str
    block: str | None = tick_block_sql()

    def window(self, *extra_keys: str) -> str:
        """Return the ordered SQL window specification, partitioned by the keys and ``extra_keys``."""
        return (
            f"PARTITION BY {', '.join([*self.keys, *extra_keys])} ORDER BY {self.order}"
        )


class TickRangeSearch(NamedTuple):
    """A search for a row matching ``condition`` at a tick offset of ``first`` to ``last`` from the current row."""

    condition: str
    first: int
    last: int


def asof_join_backward(
    rows: DataFrame, marks: DataFrame, keys: Sequence[str], keep_block: bool = False
) -> DataFrame:
    """Backward as-of join: add the maximum ``mark`` for the same key at or before each row's tick.

    ``marks`` contains the keys, ``tick`` and ``mark``. If ``mark`` is the tick, or a struct starting with it,
    the maximum is the latest mark. ``keep_block`` also adds each row's ``block``, so that a subsequent window
    partitioned by the keys and that column needs no extra shuffle.
    """
    joined = _asof_join(rows, marks, keys, "max", "ASC")
    return (
        joined.withColumnRenamed("_block", "block")
        if keep_block
        else joined.drop("_block")
    )


def asof_join_forward(
    rows: DataFrame, marks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Forward as-of join: add the minimum ``mark`` for the same key at or after each row's tick."""
    return _asof_join(rows, marks, keys, "min", "DESC").drop("_block")


def _asof_join(
    rows: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    direction: str,
) -> DataFrame:
    def cumulative_agg(partition_cols: Sequence[str], order_by: str):
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
        return F.expr(f"{agg_func}(mark) OVER ({window})")

    block_keys = [*keys, "_block"]
    probes = rows.selectExpr("*", f"{tick_block_sql()} AS _block", "true AS _probe")
    marks = marks.selectExpr(*keys, "tick", "mark", f"{tick_block_sql()} AS _block")
    block_aggregates = marks.groupBy(*block_keys).agg(
        *aliased_exprs(mark=f"{agg_func}(mark)")
    )
    # Carry one mark from the preceding blocks into each block with probe rows. Its tick is null, so it sorts first.
    carryover_marks = (
        union_all(probes.select(*block_keys, "_probe").distinct(), block_aggregates)
        .withColumn(
            "mark", cumulative_agg(keys, f"_block {direction}, _probe NULLS LAST")
        )
        .filter("_probe AND mark IS NOT NULL")
        .drop("_probe")
    )
    return (
        union_all(probes, marks, carryover_marks)
        .withColumn(
            "mark",
            cumulative_agg(
                block_keys, f"tick {direction} NULLS FIRST, _probe NULLS FIRST"
            ),
        )
        .filter("_probe")
        .drop("_probe")
    )


def distinct_by_block(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows and add their ``block``. A timeline on that column needs no extra shuffle."""
    return (
        rows.selectExpr("*", f"{tick_block_sql()} AS block")
        .repartition(*keys, "block")
        .distinct()
    )


def add_running_totals(rows: DataFrame, timeline: Timeline, **terms: str) -> DataFrame:
    """Add the cumulative sum of each term, including the current row. The term ``1`` yields row numbers.

    The keys, the block and the terms must be non-null.
    """
    if timeline.block is None:
        running_window = f"{timeline.window()} ROWS UNBOUNDED PRECEDING"
        return rows.selectExpr(
            "*",
            *(
                f"sum({term}) OVER ({running_window}) AS {name}"
                for name, term in terms.items()
            ),
        )
    block_keys = [*timeline.keys, "_block"]
    prior_blocks_window = f"PARTITION BY {', '.join(timeline.keys)} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_window = f"{timeline.window('_block')} ROWS UNBOUNDED PRECEDING"
    rows_with_block = rows.selectExpr("*", f"{timeline.block} AS _block")
    offsets = (
        rows_with_block.groupBy(*block_keys)
        .agg(*aliased_exprs(**{name: f"sum({term})" for name, term in terms.items()}))
        .selectExpr(
            *block_keys,
            *(
                f"sum({name}) OVER ({prior_blocks_window}) AS _before_{name}"
                for name in terms
            ),
        )
        .dropna()
    )
    return rows_with_block.join(offsets, block_keys, "left").selectExpr(
        *rows.columns,
        *(
            f"sum({term}) OVER ({running_window}) + coalesce(_before_{name}, 0) AS {name}"
            for name, term in terms.items()
        ),
    )


def add_lag_lead_values(
    rows: DataFrame, timeline: Timeline, **specs: tuple[str, int]
) -> DataFrame:
    """Add lag and lead columns: ``before=("name", -1)`` is a lag and ``after=("name", 1)`` a lead.

    Values are first computed within each block. A second window over the boundary rows of all blocks then
    resolves the offsets that cross a block boundary.
    """
    max_offset = max(abs(offset) for _, offset in specs.values())
    block_window = timeline.window("_block")
    boundary_window = timeline.window("_interior")

    def lag_lead_sql(expr: str, offset: int, window: str) -> str:
        return (
            f"{'lead' if offset > 0 else 'lag'}({expr}, {abs(offset)}) OVER ({window})"
        )

    is_interior = f"{lag_lead_sql('true', -max_offset, block_window)} AND {lag_lead_sql('true', max_offset, block_window)}"
    # Wrap values in a struct to distinguish a null value from a missing row.
    struct_specs = {
        name: (f"struct({expr} AS value)", offset)
        for name, (expr, offset) in specs.items()
    }
    return (
        rows.selectExpr("*", f"{timeline.block} AS _block")
        .selectExpr(
            "*",
            f"if({is_interior}, _block, NULL) AS _interior",
            *(
                f"{lag_lead_sql(*spec, block_window)} AS _{name}"
                for name, spec in struct_specs.items()
            ),
        )
        .selectExpr(
            *rows.columns,
            *(
                f"coalesce(_{name}, {lag_lead_sql(*spec, boundary_window)}).value AS {name}"
                for name, spec in struct_specs.items()
            ),
        )
    )


def flag_nearby(
    rows: DataFrame, keys: Sequence[str], **searches: TickRangeSearch
) -> DataFrame:
    """Add one boolean column per search, true if a matching row with the same key exists in its tick range.

    Uses a single sort instead of a range self-join. Rows near a block boundary are replicated to the adjacent block.
    """
    max_offset = max(
        max(abs(search.first), abs(search.last)) for search in searches.values()
    )
    blocks_expr = f"sequence({tick_block_sql(f'tick - {max_offset}')}, {tick_block_sql(f'tick + {max_offset}')})"
    window = Timeline(keys, "tick").window("_block")

    def exists_in_range_sql(search: TickRangeSearch) -> str:
        upper_bound = (
            f"{abs(search.last)} {'PRECEDING' if search.last < 0 else 'FOLLOWING'}"
        )
        frame = f"{window} RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound}"
        return f"(max(if({search.condition}, tick, NULL)) OVER ({frame}) >= tick + {search.first}) IS TRUE"

    return (
        rows.selectExpr("*", f"explode({blocks_expr}) AS _block")
        .selectExpr(
            "*",
            *(
                f"{exists_in_range_sql(search)} AS {name}"
                for name, search in searches.items()
            ),
        )
        .filter(f"_block = {tick_block_sql()}")
        .drop("_block")
    )
