"""Tests for match statistics, using a match small enough to verify by hand."""

import re

import pytest

from tests.support import assert_rows_equal, sample_dir, table
from tickbook.analytics import damage, scoreboard, scores, timeline, weapons
from tickbook.operators import filters
from tickbook.schemas import MATCH_START
from tickbook.session import temporary_settings
from tickbook.sources.tables import read_tables


@pytest.fixture(scope="module")
def markers(spark):
    return table(
        spark,
        "round_markers",
        [("m", 100, MATCH_START), ("m", 135, MATCH_START), ("m", 1, "round_start")],
    )


@pytest.fixture(scope="module")
def roster(spark):
    # Steamids and user ids overlap so that using the wrong join key for assists fails the tests.
    sides = ["T", "T", "CT", "CT", "CT"]
    return table(
        spark,
        "parse_players",
        [("m", i, i + 1, f"p{i}", side) for i, side in enumerate(sides, 1)],
    )


@pytest.fixture(scope="module")
def deaths(spark):
    rows = [
        (50, 1, 3, 0, True, "ak47"),  # during warm-up
        (100, 1, 3, 0, True, "ak47"),  # on the start tick
        (110, 1, 3, 3, True, "ak47"),
        (120, 1, 4, 0, False, "awp"),
        (130, 2, 1, 0, True, "ak47"),  # team kill
        (140, 3, 3, 0, False, "hegrenade"),  # suicide
        (150, 0, 4, 2, True, "world"),
        (160, 9, 2, 5, False, "awp"),  # attacker not on the roster
        (170, 3, 1, 5, False, "ak47"),
    ]
    return table(
        spark,
        "player_death",
        [(match_id, *row) for row in rows for match_id in ("m", "never started")],
    )


def test_scoreboard(deaths, roster, markers):
    expected = [
        (1, 0, 1, 2, 2, 1, 1),
        (2, 1, 1, -1, 1, 0, 1),
        (3, 1, 0, 0, 2, 1, None),
        (4, None, None, None, 2, 0, 2),
        (5, None, None, None, None, None, None),
    ]
    assert_rows_equal(
        scoreboard.scoreboard(deaths, roster, markers).drop(
            "match_id", "name", "user_id"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (scoreboard.gross_kills, {1: 2, 2: 1, 3: 2, 9: 1}),
        (scoreboard.headshot_kills, {1: 1, 2: 1}),
        (scoreboard.death_counts, {1: 2, 2: 1, 3: 2, 4: 2}),
        (scoreboard.headshot_deaths, {1: 1, 3: 1}),
        (scoreboard.assist_counts, {2: 1, 3: 1, 5: 2}),
    ],
)
def test_individual_count_metrics(deaths, markers, count, expected):
    assert_rows_equal(count(deaths, markers).drop("match_id"), expected.items())


def test_team_kills_ignore_reconnect_on_opposite_side(spark, deaths, roster, markers):
    roster_with_reconnect = roster.union(
        table(spark, "parse_players", [("m", 2, 9, "p2", "CT")])
    )
    assert_rows_equal(
        scoreboard.team_kills(deaths, roster_with_reconnect, markers),
        [("m", 2, 1), ("m", 3, 1)],
    )


def test_pivots_infer_sorted_weapon_columns_by_default(deaths, markers):
    kills = weapons.weapon_kills_pivot(deaths, markers).drop("match_id")
    assert kills.columns == ["attacker_steamid", "ak47", "awp", "hegrenade", "world"]
    assert_rows_equal(
        kills,
        [
            (0, 0, 0, 0, 1),
            (1, 1, 1, 0, 0),
            (2, 1, 0, 0, 0),
            (3, 1, 0, 1, 0),
            (9, 0, 1, 0, 0),
        ],
    )
    victims = weapons.weapon_deaths_pivot(deaths, markers).drop("match_id")
    assert_rows_equal(
        victims, [(1, 2, 0, 0, 0), (2, 0, 1, 0, 0), (3, 1, 0, 1, 0), (4, 0, 1, 0, 1)]
    )


def test_sample_pivot_is_queryable_after_parquet_round_trip(spark, tmp_path):
    pivot = weapons.weapon_kills_pivot(
        *read_tables(spark, sample_dir("sf0.01"), "player_death", "round_markers")
    )
    pivot.write.parquet(f"{tmp_path}/pivot")
    reloaded = spark.read.parquet(f"{tmp_path}/pivot")
    assert reloaded.columns == pivot.columns
    lowercase_kills, uppercase_kills = (
        reloaded.groupBy().sum("ak47", "AK47_7db4d49d").first()
    )
    assert lowercase_kills > uppercase_kills > 0


def test_colliding_weapon_column_names_get_a_suffix():
    names = weapons.weapon_columns(
        ["awp", "AWP", "Awp", "Knife", "match_id"], ["match_id"]
    ).values()
    assert [re.sub("_[0-9a-f]{8}", "+", name) for name in names] == [
        "awp",
        "AWP+",
        "Awp+",
        "Knife",
        "match_id+",
    ]
    assert len({name.lower() for name in names}) == 5


def test_scoreboard_preserves_duplicate_roster_rows(deaths, roster, markers):
    baseline = scoreboard.scoreboard(deaths, roster, markers)
    assert_rows_equal(
        scoreboard.scoreboard(deaths, roster.union(roster), markers),
        baseline.union(baseline),
    )


@pytest.mark.parametrize(
    ("query", "largest_table", "shuffles"),
    [
        (scoreboard.scoreboard_query, "player_death", 14),
        (timeline.round_timeline_query, "player_hurt", 3),
    ],
)
def test_largest_table_is_scanned_once_with_broadcast_disabled(
    spark, capsys, query, largest_table, shuffles
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query(spark, sample_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count(f"{largest_table}.parquet") == 1
        and plan.count(") Exchange") <= shuffles
    )


def test_damage_is_capped_per_hit_and_null_counts_as_zero(spark, markers):
    rows = [
        (100, 1, 50, 5),
        (110, 1, 140, 10),
        (120, 1, 100, 120),
        (130, 2, 27, 0),
        (150, 0, 30, 0),
        (170, 3, None, 4),
    ]
    hits = table(
        spark,
        "player_hurt",
        [
            ("m", tick, attacker, 4, "awp", 2, *amounts)
            for tick, attacker, *amounts in rows
        ],
    )
    assert_rows_equal(
        damage.health_damage(hits, markers), [("m", 1, 200), ("m", 2, 27), ("m", 3, 0)]
    )
    assert_rows_equal(
        damage.armor_damage(hits, markers), [("m", 1, 110), ("m", 2, 0), ("m", 3, 4)]
    )


def test_hits_are_aggregated_before_match_start_join(spark, markers, monkeypatch):
    join_input_counts = []

    def after_warmup_spy(events, starts):
        join_input_counts.append(events.count())
        return filters.after_warmup(events, starts)

    monkeypatch.setattr(damage, "after_warmup", after_warmup_spy)
    hits = table(
        spark,
        "player_hurt",
        [("m", tick, 1 + tick % 2, 3, "ak47", 1, 2, 1) for tick in range(1, 301)],
    )
    assert_rows_equal(
        damage.damage_totals(hits, markers), [("m", 1, 200, 100), ("m", 2, 200, 100)]
    )
    assert join_input_counts == [2]


@pytest.mark.parametrize("buckets", [1, 2, 1024])
def test_damage_uses_per_match_start_despite_bucket_collisions(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(filters, "START_BUCKETS", buckets)
    max_tick = 2**63 - 1
    starts = [
        ("early", 10),
        ("early", 25),
        ("late", 30),
        ("late", 30),
        ("last", max_tick),
        ("odd", None),
        (None, 0),
    ]
    markers = table(spark, "round_markers", [(*start, MATCH_START) for start in starts])
    hits = [
        (match_id, tick, attacker, 2, "ak47", 1, 150, None)
        for match_id in ("early", "late", "last", "odd", "never", None)
        for tick in (None, 9, 10, 11, 30, 31, 31, max_tick)
        for attacker in (1, 0, None)
    ]
    hits = table(spark, "player_hurt", hits)
    for start_markers in (markers, markers.filter("match_id != 'last'")):
        assert_rows_equal(
            damage.damage_totals(hits, start_markers),
            [("early", 1, 500, 0), ("late", 1, 300, 0)],
        )
    assert_rows_equal(damage.damage_totals(hits, markers.limit(0)), [])


def test_labels_swap_at_half_time(spark):
    winners = [2] * 9 + [3] * 6 + [3, 3, 2, 1, None]
    rounds = table(
        spark, "round_end", [("m", tick, winner) for tick, winner in enumerate(winners)]
    )
    assert_rows_equal(
        scores.first_half_score(rounds), [("m", 2, "t", 9), ("m", 3, "ct", 6)]
    )
    assert_rows_equal(
        scores.second_half_score(rounds),
        [("m", 1, None, 1), ("m", 2, "ct", 1), ("m", 3, "t", 2)],
    )
    assert_rows_equal(scores.second_half_score(rounds.filter("tick < 9")), [])
    assert_rows_equal(scores.final_scores(rounds, half_length=12), [("m", 20, 14, 4)])
