"""Kill metrics: opening duels, trade kills, multi-kill rounds, KAST and head-to-head records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.scoreboard import attach_assister
from tickbook.functions.expressions import aliased_exprs
from tickbook.functions.rules import TICKS_PER_SECOND
from tickbook.operators.filters import after_warmup, filter_player_vs_player
from tickbook.operators.joins import lookup
from tickbook.operators.ordered import TickRangeSearch, flag_nearby
from tickbook.operators.rounds import filter_in_round_events
from tickbook.operators.sides import attach_sides, filter_enemy_kills, get_player_sides
from tickbook.sources.tables import read_tables

TRADE_TICKS = 5 * TICKS_PER_SECOND
_KILL_COLUMNS = ("match_id", "tick", "attacker_steamid", "player_steamid")
_ROUND_INPUTS = ("player_death", "parse_players", "round_end", "round_markers")


def opening_duels(
    deaths: DataFrame, roster: DataFrame, rounds: DataFrame, markers: DataFrame
) -> DataFrame:
    """Count opening kills and deaths per player and match, based on the first enemy kill of each round."""
    unpivot_roles_expr = "stack(2, opening.attacker_steamid, true, opening.player_steamid, false) AS (steamid, won)"
    return (
        filter_enemy_kills(
            filter_in_round_events(deaths.select(*_KILL_COLUMNS), rounds, markers),
            roster,
        )
        .groupBy("match_id", "end_tick")
        .agg(
            *aliased_exprs(
                opening="min(struct(tick, attacker_steamid, player_steamid))"
            )
        )
        .selectExpr("match_id", unpivot_roles_expr)
        .groupBy("match_id", "steamid")
        .agg(
            *aliased_exprs(
                opening_kills="count_if(won)", opening_deaths="count_if(NOT won)"
            )
        )
        .selectExpr(
            "*", "opening_kills / (opening_kills + opening_deaths) AS success_rate"
        )
    )


def multi_kill_rounds(
    deaths: DataFrame, roster: DataFrame, rounds: DataFrame, markers: DataFrame
) -> DataFrame:
    """Count the rounds in which each player killed 1, 2, 3, 4 or 5+ distinct enemies, across all matches."""
    exact_count_exprs = {
        f"rounds_{count}k": f"count_if(victims = {count})" for count in range(1, 5)
    }
    return (
        filter_enemy_kills(
            filter_in_round_events(deaths.select(*_KILL_COLUMNS), rounds, markers),
            roster,
        )
        .groupBy("match_id", "end_tick", *aliased_exprs(steamid="attacker_steamid"))
        .agg(*aliased_exprs(victims="count(DISTINCT player_steamid)"))
        .groupBy("steamid")
        .agg(*aliased_exprs(**exact_count_exprs, rounds_5k="count_if(victims >= 5)"))
    )


def _flag_trades(
    deaths: DataFrame, partition_keys: Sequence[str], window_ticks: int
) -> DataFrame:
    """Unpivot each death into an attacker row and a victim row, and flag trades within ``window_ticks``.

    On the attacker row (``as_attacker``), ``avenged`` means an enemy killed the attacker shortly afterwards.
    On the victim row, ``avenges`` means the victim had killed an enemy shortly before.
    """
    role_rows = deaths.selectExpr(
        "*",
        "attacker_side != player_side AS hostile",
        "stack(2, attacker_steamid, true, player_steamid, false) AS (owner, as_attacker)",
    )
    return flag_nearby(
        role_rows,
        [*partition_keys, "owner"],
        avenged=TickRangeSearch("hostile AND NOT as_attacker", 1, window_ticks),
        avenges=TickRangeSearch("hostile AND as_attacker", -window_ticks, -1),
    )


def trade_kills(
    deaths: DataFrame,
    roster: DataFrame,
    markers: DataFrame,
    window_ticks: int = TRADE_TICKS,
) -> DataFrame:
    """Count post-warm-up trade kills and traded deaths per player and match, using a five-second window by default."""
    kills = filter_enemy_kills(
        after_warmup(deaths.select(*_KILL_COLUMNS), markers), roster
    ).distinct()
    return (
        _flag_trades(kills, ["match_id"], window_ticks)
        .groupBy(
            "match_id",
            *aliased_exprs(steamid="if(as_attacker, player_steamid, attacker_steamid)"),
        )
        .agg(
            *aliased_exprs(
                enemy_kills="count_if(NOT as_attacker)",
                trade_kills="count_if(NOT as_attacker AND avenges)",
                enemy_deaths="count_if(as_attacker)",
                traded_deaths="count_if(as_attacker AND avenged)",
            )
        )
    )


def kast_rounds(
    deaths: DataFrame,
    roster: DataFrame,
    rounds: DataFrame,
    markers: DataFrame,
    window_ticks: int = TRADE_TICKS,
) -> DataFrame:
    """Compute KAST: the share of a match's rounds in which a player got a kill or assist, survived, or was traded.

    Rounds in which a player died without a kill, assist or trade are subtracted from the match's round count.
    This avoids materializing a row for every player in every round.
    """
    round_deaths = filter_in_round_events(
        deaths.select(*_KILL_COLUMNS, "assister"), rounds, markers
    )
    flagged = _flag_trades(
        attach_sides(round_deaths, roster), ["match_id", "end_tick"], window_ticks
    ).filter("as_attacker")
    unpivot_roles_expr = """stack(3,
        attacker_steamid, false, hostile,
        assister_steamid, false, true,
        player_steamid, true, hostile AND avenged
    ) AS (steamid, died, useful)"""
    non_kast_counts = (
        attach_assister(flagged, roster)
        .selectExpr("match_id", "end_tick", unpivot_roles_expr)
        .filter("died OR useful")
        .groupBy("match_id", "steamid", "end_tick")
        .agg(*aliased_exprs(in_vain="count_if(useful) = 0"))
        .groupBy("match_id", "steamid")
        .agg(*aliased_exprs(wasted="count_if(in_vain)"))
    )
    players = get_player_sides(roster).filter("steamid != 0 AND side IS NOT NULL")
    round_counts = rounds.groupBy("match_id").agg(
        *aliased_exprs(rounds="count(DISTINCT tick)")
    )
    return (
        lookup(
            players.join(non_kast_counts, ["match_id", "steamid"], "left"),
            round_counts,
            ["match_id"],
            "inner",
        )
        .selectExpr(
            "match_id",
            "steamid",
            "rounds",
            "rounds - coalesce(wasted, 0) AS kast_rounds",
        )
        .selectExpr("*", "kast_rounds / rounds AS kast")
    )


def head_to_head(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the all-time record for each player pair with at least one kill; player ``a`` has the lower ID."""
    return (
        after_warmup(filter_player_vs_player(deaths), markers)
        .groupBy(
            *aliased_exprs(
                steamid_a="least(attacker_steamid, player_steamid)",
                steamid_b="greatest(attacker_steamid, player_steamid)",
            )
        )
        .agg(
            *aliased_exprs(
                a_kills="count_if(attacker_steamid < player_steamid)",
                b_kills="count_if(attacker_steamid > player_steamid)",
                matches="count(DISTINCT match_id)",
            )
        )
    )


def opening_duels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`opening_duels` on the tables in ``data_dir``."""
    return opening_duels(*read_tables(spark, data_dir, *_ROUND_INPUTS))


def multi_kill_rounds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`multi_kill_rounds` on the tables in ``data_dir``."""
    return multi_kill_rounds(*read_tables(spark, data_dir, *_ROUND_INPUTS))


def trade_kills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`trade_kills` on the tables in ``data_dir``."""
    return trade_kills(
        *read_tables(spark, data_dir, "player_death", "parse_players", "round_markers")
    )


def kast_rounds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`kast_rounds` on the tables in ``data_dir``."""
    return kast_rounds(*read_tables(spark, data_dir, *_ROUND_INPUTS))


def head_to_head_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`head_to_head` on the tables in ``data_dir``."""
    return head_to_head(*read_tables(spark, data_dir, "player_death", "round_markers"))
