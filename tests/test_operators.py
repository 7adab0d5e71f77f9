"""Tests that operators match naive implementations and spread skewed keys across tasks."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.support import assert_rows_equal, collect_sorted_rows, table
from tickbook.models.similarity import similar_players
from tickbook.operators import columns, ordered
from tickbook.operators.components import connected_components
from tickbook.operators.filters import after_warmup
from tickbook.operators.joins import lookup
from tickbook.operators.neighbours import nearest_neighbours
from tickbook.operators.pairs import (
    find_frequent_pairs,
    generate_tiled_pairs,
    with_group_size,
)
from tickbook.operators.rounds import take_first_rounds
from tickbook.schemas import MATCH_START
from tickbook.session import collect_bounded, temporary_settings

TIMELINE = ordered.Timeline(["key"], "tick, id")
WINDOW_SPEC = "PARTITION BY key ORDER BY tick, id"


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def points(spark):
    """Return a DataFrame with skewed block sizes, tied ticks, nulls and long gaps."""
    rng = random.Random(1)
    blocks = rng.choices(
        [-1, 0, 1, 2, 3, 4, 9, 2**30], [3, 40, 20, 1, 1, 2, 9, 5], k=400
    )
    rows = [
        (
            i,
            rng.choice("abc"),
            block * ordered.BLOCK_TICKS + rng.randint(-20, 20),
            rng.choice([None, 1, 2, 5]),
        )
        for i, block in enumerate(blocks)
    ]
    return spark.createDataFrame(rows, "id int, key string, tick bigint, value int")


@pytest.mark.parametrize("timeline", [TIMELINE, TIMELINE._replace(block=None)])
def test_running_totals_match_single_window(points, timeline):
    totals = ordered.add_running_totals(
        points, timeline, number="1", total="nvl(value, 0)"
    )
    assert_rows_equal(
        totals,
        points.selectExpr(
            "*",
            f"count(*) OVER ({WINDOW_SPEC})",
            f"sum(nvl(value, 0)) OVER ({WINDOW_SPEC})",
        ),
    )


def test_lag_lead_values_match_single_window(points):
    actual = ordered.add_lag_lead_values(
        points, TIMELINE, last=("value", -1), far=("id", -4), next=("value", 2)
    )
    window_exprs = (
        f"{call} OVER ({WINDOW_SPEC})"
        for call in ("lag(value)", "lag(id, 4)", "lead(value, 2)")
    )
    assert_rows_equal(actual, points.selectExpr("*", *window_exprs))


def test_asof_joins_and_nearby_flags_match_brute_force_search(points):
    rows = collect_sorted_rows(points)
    ticks_by_key = {
        key: [tick for _, row_key, tick, value in rows if row_key == key and value == 5]
        for key in "abc"
    }
    markers = points.filter("value = 5").selectExpr("key", "tick", "tick AS mark")

    def build_expected(search_fn):
        return [(*row, search_fn(row[2], ticks_by_key[row[1]])) for row in rows]

    expected_backward = build_expected(
        lambda tick, ticks: max(
            (marker for marker in ticks if marker <= tick), default=None
        )
    )
    assert_rows_equal(
        ordered.asof_join_backward(points, markers, ["key"]), expected_backward
    )
    expected_forward = build_expected(
        lambda tick, ticks: min(
            (marker for marker in ticks if marker >= tick), default=None
        )
    )
    assert_rows_equal(
        ordered.asof_join_forward(points, markers, ["key"]), expected_forward
    )
    for lower, upper in [(-3, -1), (0, 2)]:
        expected_nearby = build_expected(
            lambda tick, ticks: any(lower <= marker - tick <= upper for marker in ticks)
        )
        assert_rows_equal(
            ordered.flag_nearby(
                points, ["key"], near=ordered.TickRangeSearch("value = 5", lower, upper)
            ),
            expected_nearby,
        )


def test_after_warmup_uses_skew_join_with_broadcast_disabled(spark, capsys):
    events = spark.range(0, 90_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 2000)) AS match_id", "id AS tick"
    )
    markers = spark.range(2000).selectExpr(
        "string(id) AS match_id", "9L AS tick", f"'{MATCH_START}' AS event_name"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    }
    with temporary_settings(spark, skew_join_conf):
        counts = after_warmup(events, markers).groupBy("match_id").count()
        assert sum(row["count"] for row in counts.collect()) == 90_000 - 10
        assert "skew=true" in explain_plan(counts, capsys)


def test_lookup_matches_int_to_bigint_keys_but_not_nulls(spark):
    df = spark.createDataFrame([(1,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key bigint, name string"
    )
    assert_rows_equal(lookup(df, lookup_df, ["key"]), [(1, "one"), (None, None)])


def test_take_first_rounds_applies_partial_limit_before_shuffle(spark, capsys):
    rounds = table(spark, "round_end", [("m", tick) for tick in range(40)])
    assert "15, Partial" in explain_plan(take_first_rounds(rounds, 15), capsys)


def test_frequent_pair_counts_are_exact_with_oversized_group(spark):
    rng = random.Random(2)
    teams = [sorted(rng.sample(range(25), rng.randint(1, 6))) for _ in range(60)]
    small_groups = spark.createDataFrame(
        [(i, member) for i, team in enumerate(teams) for member in team],
        "team long, who long",
    )
    large_group = spark.range(200_000).selectExpr("-1L AS team", "id AS who")
    pair_counts = Counter(pair for team in teams for pair in combinations(team, 2))
    expected = [(*pair, count + 1) for pair, count in pair_counts.items() if count >= 2]
    assert_rows_equal(
        find_frequent_pairs(small_groups.union(large_group), ["team"], "who", 3),
        expected,
    )


def test_tiles_cover_each_pair_once(spark):
    members = with_group_size(spark.range(30).selectExpr("1 AS team", "id"), ["team"])
    assert_rows_equal(
        generate_tiled_pairs(members, ["team"], "id", tile_members=7).drop("team"),
        combinations(range(30), 2),
    )


@pytest.mark.parametrize("piece_edges", [20, 3000])
def test_connected_components_merge_long_chains_across_partitions(spark, piece_edges):
    nodes = random.Random(3).sample(range(10**17, 10**17 + 3000), 3000)
    chain = nodes[:1500]
    other_chain = nodes[1500:2000]
    star = nodes[2000:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(other_chain, other_chain[1:]),
        *((star[0], node) for node in star),
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels = dict(
            collect_sorted_rows(
                connected_components(
                    spark.createDataFrame(edges, "a long, b long"), piece_edges
                )
            )
        )
    for component in (chain, other_chain, star):
        (label,) = {labels[node] for node in component}
        assert label in component


@pytest.mark.parametrize(("tolerance", "dimensions"), [(0, 6), (0.01, 6), (0, 300)])
def test_nearest_neighbours_are_within_tolerance(spark, tolerance, dimensions):
    vectors = np.random.default_rng(4).random((600, dimensions)) ** 3
    vectors[:200] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - 9 * np.eye(600)
    sorted_cosines = -np.sort(-cosines, axis=1)
    sparse_vectors = [
        {i: weight for i, weight in enumerate(vector) if weight}
        for vector in vectors.tolist()
    ]
    df = spark.createDataFrame(
        list(enumerate(sparse_vectors)), "id long, vector map<long, double>"
    )
    actual = collect_sorted_rows(nearest_neighbours(df, 5, tolerance, shard_vectors=50))
    assert (
        len({(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual})
        == len(actual)
        == 3000
    )
    for query_id, rank, neighbour_id, similarity in actual:
        assert similarity == pytest.approx(cosines[query_id, neighbour_id])
        assert similarity >= sorted_cosines[query_id, rank - 1] - tolerance - 1e-9


def test_similar_players_handles_weapon_cardinality_above_pivot_limit(spark):
    deaths = spark.range(24_000).selectExpr(
        "'m' match_id",
        "1L tick",
        "1 + id % 4 attacker_steamid",
        "concat('w', id DIV 2) weapon",
        "false headshot",
    )
    actual = similar_players(
        deaths, table(spark, "round_markers", [("m", 0, MATCH_START)]), count=1
    )
    assert_rows_equal(
        actual, [(1, 1, 2, 1.0), (2, 1, 1, 1.0), (3, 1, 4, 1.0), (4, 1, 3, 1.0)]
    )


def test_pruning_keeps_mixed_and_empty_string_columns(spark):
    schema = "missing int, zero double, off boolean, mixed int, `empty.text` string"
    df = spark.createDataFrame(
        [(None, 0.0, False, 0, ""), (None, 0.0, False, None, "")], schema
    )
    assert columns.drop_zero_columns(df).columns == ["missing", "mixed", "empty.text"]
    assert columns.drop_null_columns(df).columns == [
        "zero",
        "off",
        "mixed",
        "empty.text",
    ]
    assert columns.drop_null_columns(df.limit(0)).columns == df.columns


def test_collect_bounded_returns_all_rows_or_raises_above_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")
