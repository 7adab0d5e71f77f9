"""Boundary-condition tests for round, duel and grenade statistics, with hand-computed expected rows."""

import re

import pytest

from tests.support import assert_rows_equal, append_tables
from tickbook import catalog
from tickbook.analytics import clutches
from tickbook.operators.ordered import BLOCK_TICKS
from tickbook.schemas import EVENTS_BY_TABLE, MATCH_START

T, CT = 2, 3
FREEZE_END = "round_freeze_end"
START_MARKERS = [(0, MATCH_START)]
# Players 1-3 are T and players 4-6 are CT. Each user id is steamid + 10.
ROSTER = [
    (steamid, steamid + 10, None, "T" if steamid < 4 else "CT")
    for steamid in range(1, 7)
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a single match. Input and output rows omit match_id."""

    def run_query(name, **tables):
        all_tables = {
            table: [("m", *row) for row in tables.get(table, [])]
            for table in EVENTS_BY_TABLE
        }
        return catalog.discover_queries()[name](
            spark, append_tables(tmp_path, **all_tables)
        ).drop("match_id")

    return run_query


def grenade_event(tick, name, steamid=None, entity=None, x=None, y=None):
    return tick, name, steamid, None, entity, x, y


def team_join_event(tick, steamid, team):
    return tick, "player_team", steamid, None, None, None, team


def test_trade_window_is_1_to_320_ticks(run):
    deaths = [
        (10, 4, 1),
        (330, 2, 4),
        (330, 2, 4),
        (1000, 5, 1),
        (1321, 2, 5),
        (2000, 6, 3),
        (2000, 2, 6),
    ]
    expected = [
        (1, 0, 0, 2, 1),
        (2, 3, 1, 0, 0),
        (3, 0, 0, 1, 0),
        (4, 1, 0, 1, 0),
        (5, 1, 0, 1, 0),
        (6, 1, 0, 1, 0),
    ]
    assert_rows_equal(
        run(
            "trade_kills",
            player_death=deaths,
            parse_players=ROSTER,
            round_markers=START_MARKERS,
        ),
        expected,
    )


def test_kast_counts_only_same_round_assists_and_trades(run):
    first_round = [(10, 4, 1), (330, 2, 4, 13), (400, 0, 3), (1000, 2, 5)]
    second_round = [(1001, 6, 2), (1322, 1, 6), (1400, 1, 3)]
    rounds = [(1000,), (2000,), (2000,)]
    result = run(
        "kast_rounds",
        player_death=first_round + second_round,
        parse_players=ROSTER,
        round_end=rounds,
    )
    assert_rows_equal(
        result,
        [
            (steamid, 2, kast, kast / 2)
            for steamid, kast in enumerate([2, 1, 1, 2, 1, 2], 1)
        ],
    )


def test_engagement_allows_gaps_of_up_to_128_ticks(run):
    hits = [
        (tick, 1, 4, None, None, damage)
        for tick, damage in [(0, 9), (10, 140), (138, None), (267, 7), (267, 7)]
    ]
    result = run(
        "engagements",
        player_hurt=hits,
        player_death=[(138, 1, 4), (268, 1, 4)],
        round_markers=START_MARKERS,
    )
    assert_rows_equal(
        result, [(1, 4, 10, 138, 2, 100, True), (1, 4, 267, 267, 2, 14, False)]
    )


def test_effective_damage_is_capped_at_remaining_health_across_blocks(run):
    end = 3 * BLOCK_TICKS
    dealt = [
        (1, 0, 10),
        (5, 1, 60),
        (end, None, 50),
        (end, 2, 20),
        (end, 3, 140),
        (end + 1, 3, 140),
        (end + 99, 1, 5),
    ]
    hits = [(tick, attacker, 4, None, None, damage) for tick, attacker, damage in dealt]
    result = run("effective_damage", player_hurt=hits, round_end=[(end,), (end + 50,)])
    assert_rows_equal(result, [(1, 1, 60, 60), (2, 1, 20, 20), (3, 2, 200, 110)])


def test_round_end_is_inclusive_and_duplicates_resolve_to_min_winner(run):
    late_tick = 5 * BLOCK_TICKS + 200
    result = run(
        "round_timeline",
        round_end=[
            (100, CT),
            (100, None),
            (100, T),
            (late_tick, None),
            (late_tick + 64, CT),
        ],
        round_markers=[(200, FREEZE_END), (late_tick, FREEZE_END)],
        player_death=[(-5,), (100,), (100,), (101,), (200,), (201,), (late_tick + 65,)],
        player_hurt=[(201,), (2 * BLOCK_TICKS,), (late_tick,), (late_tick + 1,)],
        player_events=[
            (150, "bomb_planted"),
            (300, "bomb_planted"),
            (late_tick, "bomb_planted"),
        ],
    )
    long_round = (late_tick, 200, 81920.0, None, 1, 3, 300)
    assert_rows_equal(
        result,
        [
            (100, None, None, T, 3, 0, None),
            long_round,
            (late_tick + 64, late_tick, 1.0, CT, 0, 1, None),
        ],
    )


def test_opening_duel_is_first_enemy_kill_ordered_by_tick_then_attacker(run):
    deaths = [(5, 1, 2), (10, 4, 3), (10, 1, 5), (150, 6, 1), (300, 4, 1), (300, 4, 1)]
    tables = {
        "round_end": [(100,), (300,), (400,)],
        "round_markers": [(200, FREEZE_END)],
    }
    result = run("opening_duels", player_death=deaths, parse_players=ROSTER, **tables)
    assert_rows_equal(result, [(1, 1, 1, 0.5), (4, 1, 0, 1.0), (5, 0, 1, 0.0)])


def test_clutch_starts_with_one_survivor_and_at_least_one_opponent(run):
    teams = [
        team_join_event(0, steamid, T if steamid < 4 else CT) for steamid in range(1, 7)
    ]
    end = 2 * BLOCK_TICKS
    first_round = [(10, 4, 1), (11, 4, 1), (20, 3, 4), (BLOCK_TICKS, 5, 2), (end, 3, 5)]
    same_tick_elimination = [(end + 5, 4, 1), (end + 9, 4, 2), (end + 9, 4, 3)]
    rounds = [(end, CT), (end, T), (end + 9, CT)]
    result = run(
        "clutch_situations",
        player_death=first_round + same_tick_elimination,
        player_events=teams,
        round_end=rounds,
    )
    assert_rows_equal(
        result, [(end, T, 3, BLOCK_TICKS, 2, True), (end, CT, 6, end, 1, False)]
    )


@pytest.mark.parametrize("tickless_end", [False, True])
def test_clutches_handle_duplicates_nulls_and_unknown_players(run, tickless_end):
    teams = [
        team_join_event(0, steamid, T if steamid < 4 else CT) for steamid in range(1, 7)
    ] + [team_join_event(0, None, T)]
    first_round = [
        (None, 4, 1),
        (None, 4, 2),
        (10, 4, None),
        (10, 4, 0),
        (20, 3, 4),
        (30, 3, 9),
    ]
    second_round = [(110, 1, 4), (120, 1, 5), (130, 1, 4)]
    rounds = [(100, None), (200, CT)] + [(None, T)] * tickless_end
    result = run(
        "clutch_situations",
        player_death=(first_round + second_round) * 2,
        player_events=teams * 2,
        round_end=rounds * 2,
    )
    assert_rows_equal(
        result,
        [(200, CT, 6, 120, 3, True)] + [(100, T, 3, 20, 3, False)] * (not tickless_end),
    )


def test_clutches_are_empty_for_empty_input(run):
    assert_rows_equal(run("clutch_situations"), [])


def test_clutches_deduplicate_player_deaths_across_blocks(run):
    teams = [
        team_join_event(0, steamid, T if steamid < 4 else CT) for steamid in range(1, 7)
    ]
    deaths = [
        (block * BLOCK_TICKS + tick, 4, 1) for block in range(3) for tick in (5, 6)
    ] + [(BLOCK_TICKS, 4, 2)]
    end = 2 * BLOCK_TICKS + 9
    result = run(
        "clutch_situations",
        player_death=deaths,
        player_events=teams,
        round_end=[(end, T)],
    )
    assert_rows_equal(result, [(end, T, 3, BLOCK_TICKS, 3, True)])


def test_clutch_round_shuffle_keys_exclude_death_tick_and_block(
    run, monkeypatch, capsys
):
    checkpoint = clutches.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    monkeypatch.setattr(clutches, "checkpoint", explain_and_checkpoint)
    run(
        "clutch_situations",
        player_death=[(5, 4, 1)],
        player_events=[team_join_event(0, 1, T)],
        round_end=[(9, T)],
    ).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    round_shuffle_keys = [keys for keys in shuffle_keys if "end_tick" in keys]
    assert round_shuffle_keys and not any(
        "death_tick" in keys or "block" in keys for keys in round_shuffle_keys
    )


def test_bomb_outcome_must_follow_plant_in_same_round(run):
    first_round = [
        (30, "planted", None),
        (36, "planted", 8),
        (36, "planted", 7),
        (36, "defused", 7),
        (100, "exploded", 8),
    ]
    second_round = [
        (150, "planted", 9),
        (272, "planted", 7),
        (273, "defused", None),
        (401, "exploded", 7),
    ]
    result = run(
        "bomb_plant_outcomes",
        player_events=[
            (tick, f"bomb_{action}", 1, None, site)
            for tick, action, site in first_round + second_round
        ],
        round_end=[(100, CT), (100, T), (400, CT)],
        round_markers=[(200, FREEZE_END)],
    )
    assert_rows_equal(result, [("unknown", 7, 2, 1, 1, 1, 1.5)])


def test_win_streak_spans_side_swap_and_ends_on_null_winner(run):
    winners = [CT] * 5 + [T] * 4 + [None] + [T] * 5 + [CT] * 2 + [T]
    result = run("round_win_streaks", round_end=enumerate(winners))
    assert_rows_equal(result, [("t", 11, 7, 5, True), ("ct", 6, 5, 6, False)])


def test_session_closes_only_if_next_event_is_disconnect(run):
    connects = [(tick, "player_connect_full", 1) for tick in (10, 10, 20, 50)]
    disconnects = [(tick, "player_disconnect", 1) for tick in (5, 50, 100, 110)]
    result = run(
        "connection_sessions", player_events=connects + disconnects, round_end=[(100,)]
    )
    assert_rows_equal(
        result, [(1, 1, 10, None, False), (1, 2, 20, 50, True), (1, 3, 50, 100, False)]
    )


def test_expiry_event_matches_at_most_one_grenade(run):
    smokes = [
        (10, "detonate"),
        (20, "detonate"),
        (20, "detonate"),
        (148, "expired"),
        (150, "expired"),
    ]
    grenades = [
        grenade_event(tick, f"smokegrenade_{action}", entity=7)
        for tick, action in smokes
    ]
    grenades += [
        grenade_event(30, name, entity=7)
        for name in ("inferno_expire", "inferno_startburn")
    ]
    result = run(
        "grenade_lifetimes",
        grenade_events=[*grenades, grenade_event(40, "decoy_started")],
    )
    assert_rows_equal(
        result,
        [
            ("smoke", 7, 10, None, None),
            ("smoke", 7, 20, 148, 2.0),
            ("fire", 7, 30, 30, 0.0),
        ],
    )


def test_heatmap_cells_round_down(run):
    positions = [
        (-1.0, 0.0),
        (0.0, 255.9),
        (255.0, 0.0),
        (100_000.0, 256.0),
        (100_001.0, 0.0),
        (float("nan"), 0.0),
    ]
    grenades = [grenade_event(1, "decoy_started", x=x, y=y) for x, y in positions]
    result = run(
        "grenade_heatmap", grenade_events=grenades, parse_header=[("dunes",)]
    ).drop("event_name")
    assert_rows_equal(
        result,
        [
            ("dunes", -1, 0, 1, 1, 0.25),
            ("dunes", 0, 0, 2, 1, 0.5),
            ("dunes", 390, 1, 1, 1, 0.25),
        ],
    )


def test_grenade_spots_merge_diagonally_but_not_across_sparse_cells(run):
    positions = (
        [(0.0, 64.0)] * 3 + [(64.0, 0.0)] * 3 + [(128.0, 0.0)] * 2 + [(192.0, 0.0)] * 3
    )
    result = run(
        "grenade_spots",
        grenade_events=[
            grenade_event(1, "smokegrenade_detonate", x=x, y=y) for x, y in positions
        ],
    )
    assert_rows_equal(
        result,
        [("unknown", 0, 1, 2, 6, 32.0, 32.0), ("unknown", 3, 0, 1, 3, 192.0, 0.0)],
    )


def test_he_grenade_hit_requires_damage_on_detonation_tick(run):
    grenades = [
        grenade_event(tick, "hegrenade_detonate", 1) for tick in (0, 10, 20)
    ] + [grenade_event(5, "flashbang_detonate", 1)]
    dealt = [
        (10, 1, "hegrenade", 140),
        (10, 1, "hegrenade", None),
        (21, 1, "hegrenade", 5),
        (20, 2, "inferno", 8),
    ]
    hits = [
        (tick, attacker, 4, weapon, None, damage)
        for tick, attacker, weapon, damage in dealt
    ]
    result = run(
        "grenade_damage",
        grenade_events=grenades,
        player_hurt=hits,
        round_markers=START_MARKERS,
    )
    assert_rows_equal(result, [(1, 1, 0, 2, 1, 105, 0), (2, 0, 0, 0, 0, 0, 8)])


def test_flash_followup_requires_kill_by_throwing_team_within_192_ticks(run):
    flashes = [
        grenade_event(tick, "flashbang_detonate", 1)
        for tick in (10, 10, 1000, 2000, 3000)
    ]
    deaths = [(202, 2, 4), (1193, 2, 4), (2000, 1, 4), (3001, 4, 2), (3002, 2, 3)]
    tables = {"parse_players": ROSTER, "round_markers": START_MARKERS}
    assert_rows_equal(
        run(
            "flash_followup_kills",
            grenade_events=flashes,
            player_death=deaths,
            **tables,
        ),
        [(1, 4, 2, 0.5)],
    )
