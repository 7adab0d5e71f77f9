"""Find pairs of members that co-occur in groups, avoiding a full self-join on large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import lookup, union_all
from tickbook.storage import checkpoint

TILE_MEMBERS = 1000


def with_group_size(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``group_size`` and drop single-member groups."""
    group_sizes = (
        members.groupBy(*group_cols)
        .agg(*aliased_exprs(group_size="count(*)"))
        .filter("group_size > 1")
    )
    return lookup(members, group_sizes, group_cols, "inner")


def generate_tiled_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Generate all pairs of the given members within each group, with ``<member_col>_a < <member_col>_b``.

    ``members`` comes from :func:`with_group_size`. To limit skew, large groups are split into square tiles with
    separate join keys, so each key has at most about ``tile_members`` rows on each side of the join.
    """
    tile_count_expr = f"int(ceil(group_size / {tile_members}))"

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return members.selectExpr(
            *group_cols,
            f"{member_col} AS {member_col}_{suffix}",
            f"pmod(hash({member_col}), {tile_count_expr}) AS tile_{suffix}",
            f"explode(sequence(0, {tile_count_expr} - 1)) AS tile_{other_suffix}",
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), [*group_cols, "tile_a", "tile_b"]
    )
    return pairs.filter(f"{member_col}_a < {member_col}_b").drop("tile_a", "tile_b")


def find_frequent_pairs(
    memberships: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    min_shared: int,
    **aggregations: str,
) -> DataFrame:
    """Return the exact set of member pairs sharing at least ``min_shared`` groups, with the count as ``shared``.

    ``memberships`` has one row per group and member. ``aggregations`` apply to the columns of the shared groups.

    Uses prefix filtering. Each member's ``min_shared - 1`` largest groups are excluded from candidate generation,
    which is safe because a frequent pair's smallest shared group cannot be among them for either member. The
    excluded groups are then checked only for the candidate pairs.
    """
    col_a = f"{member_col}_a"
    col_b = f"{member_col}_b"
    size_order = ", ".join(f"{column} DESC" for column in ("group_size", *group_cols))
    members = checkpoint(
        with_group_size(memberships.select(*group_cols, member_col), group_cols)
    )
    largest_groups = (
        members.selectExpr(
            *group_cols,
            member_col,
            f"row_number() OVER (PARTITION BY {member_col} ORDER BY {size_order}) AS place",
        )
        .filter(f"place < {min_shared}")
        .drop("place")
    )
    prefix_pairs = generate_tiled_pairs(
        members.join(largest_groups, [*group_cols, member_col], "left_anti"),
        group_cols,
        member_col,
    )
    candidates = prefix_pairs.select(col_a, col_b).distinct()
    symmetric_pairs_expr = (
        f"stack(2, {col_a}, {col_b}, {col_b}, {col_a}) AS ({member_col}, partner)"
    )
    candidate_groups = lookup(
        candidates.selectExpr("*", symmetric_pairs_expr),
        largest_groups,
        [member_col],
        "inner",
    )
    verified_pairs = lookup(
        candidate_groups,
        members.withColumnRenamed(member_col, "partner"),
        [*group_cols, "partner"],
        "left_semi",
    )
    return (
        union_all(
            prefix_pairs, verified_pairs.select(*group_cols, col_a, col_b).distinct()
        )
        .groupBy(col_a, col_b)
        .agg(*aliased_exprs(shared="count(*)", **aggregations))
        .filter(f"shared >= {min_shared}")
    )
