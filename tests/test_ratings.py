"""Compare ratings, similarity searches and sketches with brute-force reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby
from statistics import mean

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
    run_reference_sql,
    table,
)
from tickbook.analytics.damage import damage_quantiles
from tickbook.analytics.population import active_players, player_sketches
from tickbook.models import elo, kill_graph, similarity
from tickbook.schemas import MATCH_START
from tickbook.sources.tables import read_table


@pytest.fixture(scope="module")
def duels(spark):
    """Build a kill graph with two loosely linked groups, a hub, a player with no deaths and one with no kills."""
    rng = random.Random(5)
    kill_matrix = np.zeros((32, 32), int)
    pairs = [
        rng.sample(group, 2) for group in (range(15), range(15, 30)) for _ in range(150)
    ]
    pairs += [(3, other) for other in range(4, 30)] + [(30, 1), (30, 20), (2, 31)]
    np.add.at(kill_matrix, tuple(np.array(pairs).T), 1)
    ignored_rows = [
        ("m", 0, 1, 2),
        ("m", 5, 0, 1),
        ("m", 5, None, 1),
        ("m", 5, 99, 99),
        ("other", 5, 1, 2),
    ]
    deaths = table(
        spark,
        "player_death",
        [("m", 5, killer + 1, victim + 1) for killer, victim in pairs] + ignored_rows,
    )
    return deaths, table(spark, "round_markers", [("m", 0, MATCH_START)]), kill_matrix


def build_rating_rows(kill_matrix, ratings):
    return zip(
        range(1, len(kill_matrix) + 1),
        kill_matrix.sum(axis=1).tolist(),
        kill_matrix.sum(axis=0).tolist(),
        ratings.tolist(),
    )


@pytest.mark.parametrize("task_rows", [1000, 10], ids=["broadcast", "salted"])
def test_duel_strength(duels, task_rows):
    deaths, markers, kill_matrix = duels
    strength = np.ones(len(kill_matrix))
    for _ in range(20):
        exposure = (
            (kill_matrix + kill_matrix.T) / np.add.outer(strength, strength)
        ).sum(axis=1)
        strength = (kill_matrix.sum(axis=1) + 1) / (2 / (strength + 1) + exposure)
    assert_rows_equal(
        kill_graph.duel_strength(deaths, markers, task_rows=task_rows),
        build_rating_rows(kill_matrix, strength),
    )


@pytest.mark.parametrize("task_rows", [1000, 10], ids=["broadcast", "salted"])
def test_kill_graph_rank_converges_to_fixed_point(duels, task_rows):
    deaths, markers, kill_matrix = duels
    num_players = len(kill_matrix)
    death_counts = kill_matrix.sum(axis=0)
    transition_matrix = np.where(
        death_counts > 0, kill_matrix / np.maximum(death_counts, 1), 1 / num_players
    )
    scores = np.linalg.solve(
        np.eye(num_players) - 0.85 * transition_matrix,
        np.full(num_players, 0.15 / num_players),
    )
    ranked = kill_graph.kill_graph_rank(deaths, markers, task_rows=task_rows)
    assert_rows_equal(ranked, build_rating_rows(kill_matrix, scores), tolerance=1e-6)


def test_elo(spark, data_dir):
    month_by_match = {
        row[0]: row[-1] for row in run_reference_sql("checked_headers", data_dir)
    }
    results = run_reference_sql("player_match_results", data_dir)
    dated_results = sorted(
        (month_by_match[row[0]], *row) for row in results if month_by_match.get(row[0])
    )
    ratings = defaultdict(lambda: 1500.0)
    match_counts = Counter()
    month_counts = Counter()
    for _, month_rows in groupby(dated_results, lambda row: row[0]):
        residuals = defaultdict(list)
        for _, match_rows in groupby(month_rows, lambda row: row[1]):
            lineup = [
                (player, team, result)
                for _, _, player, team, _, _, result in match_rows
            ]
            for player, team, result in lineup:
                team_ratings = [
                    ratings[other] for other, side, _ in lineup if side == team
                ]
                if opponent_ratings := [
                    ratings[other] for other, side, _ in lineup if side != team
                ]:
                    expected_score = 1 / (
                        1 + 10 ** ((mean(opponent_ratings) - mean(team_ratings)) / 400)
                    )
                    residuals[player].append(
                        {"win": 1, "draw": 0.5, "loss": 0}[result] - expected_score
                    )
        for player, player_residuals in residuals.items():
            ratings[player] += 64 * mean(player_residuals)
            match_counts[player] += len(player_residuals)
            month_counts[player] += 1
    expected_rows = [
        (player, match_counts[player], month_counts[player], ratings[player])
        for player in match_counts
    ]
    assert_rows_equal(elo.player_elo_query(spark, data_dir), expected_rows)


def test_similar_players(spark, data_dir):
    profiles = defaultdict(Counter)
    for _, player, weapon, kills in run_reference_sql("weapon_kills", data_dir):
        profiles[player][weapon] += kills
    eligible_players = {
        player for player, kills in profiles.items() if player and kills.total() >= 20
    }

    def cosine(left, right):
        norms = (
            np.linalg.norm(list(profiles[player].values())) for player in (left, right)
        )
        return sum(
            kills * profiles[right][weapon] for weapon, kills in profiles[left].items()
        ) / np.prod(list(norms))

    actual = collect_sorted_rows(similarity.similar_players_query(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (player, rank) for player in sorted(eligible_players) for rank in range(1, 6)
    ]
    exact_scores = {
        player: sorted(cosine(player, other) for other in eligible_players - {player})
        for player in eligible_players
    }
    for player, rank, neighbour, score in actual:
        assert neighbour in eligible_players - {player} and score == pytest.approx(
            cosine(player, neighbour)
        )
        assert score >= exact_scores[player][-rank] - 0.01


def test_near_duplicate_matches(spark, odd_dir):
    def make_death_rows(match_id, kills):
        return [
            (match_id, len(match_id) + kill, 1 + kill, 1000 + kill, 0, True, "awp")
            for kill in kills
        ]

    kills_by_match = {
        "a": range(100),
        "zz": range(100),
        "m": range(100),
        "b": range(5, 100),
        "y": range(5, 100),
    }
    kills_by_match |= {
        "c": range(3, 108),
        "far": range(50, 150),
        "short": range(19),
        "short too": range(19),
    }
    rows = [
        row
        for match_id, kills in kills_by_match.items()
        for row in make_death_rows(match_id, kills)
    ]
    rows += make_death_rows("a", range(9)) + [
        ("a", 1, 0, 5, 0, True, "awp"),
        ("a", 1, 4, 5, 0, None, "awp"),
    ]
    deaths = table(spark, "player_death", rows).union(
        read_table(spark, odd_dir, "player_death")
    )

    signatures = defaultdict(set)
    for match_id, _, attacker, victim, _, headshot, weapon in collect_sorted_rows(
        deaths
    ):
        if attacker and victim and None not in (headshot, weapon):
            signatures[match_id].add((attacker, victim, weapon, headshot))
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            sorted(signatures.items()), 2
        )
        if min(len(left), len(right)) >= 20
        and len(left & right) >= 0.7 * len(left | right)
    ]
    assert len(expected) == 15
    assert_rows_equal(similarity.near_duplicate_matches(deaths), expected)


def test_player_sketches_merge_without_double_counting(spark):
    roster = spark.range(60_000).selectExpr(
        "string(id % 3) AS match_id", "id % 25000 AS steamid"
    )
    header = table(
        spark,
        "parse_header",
        [("0", "dune", None, "2024-01-05"), ("1", "dune", None, "2024-02-30")],
    )
    first_batch, second_batch = (
        player_sketches(roster.filter(predicate), header)
        for predicate in ("id < 40000", "id >= 40000")
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(active_players(first_batch.union(second_batch)))
    }
    assert len(actual) == 3 + 2 + 2 + 1
    for group, match_ids in {
        ("map_month", "dune", "2024-01"): [0],
        ("map", "dune", "all"): [0, 1],
        ("month", "all", "unknown"): [1, 2],
        ("total", "all", "all"): [0, 1, 2],
    }.items():
        players = [
            row_id % 25_000
            for row_id in range(60_000)
            if row_id % 3 in match_ids and row_id % 25_000
        ]
        assert actual[group] == (
            len(players),
            pytest.approx(len(set(players)), rel=0.05),
        )


def test_damage_quantiles(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        """SELECT weapon, hitgroup, list(dmg_health) FROM player_hurt
           WHERE weapon IS NOT NULL AND hitgroup IS NOT NULL AND dmg_health IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    )
    actual = collect_sorted_rows(
        damage_quantiles(read_table(spark, data_dir, "player_hurt"))
    )
    for row, (weapon, hitgroup, values) in zip(actual, groups.fetchall(), strict=True):
        assert row[:5] == (weapon, hitgroup, len(values), min(values), max(values))
        for probability, quantile in zip((0.5, 0.9, 0.99), row[5:]):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.005) * len(values) - 1
            )
