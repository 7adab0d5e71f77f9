"""Resolve player sides and team membership.

The roster's ``starting_side`` distinguishes teammates from enemies, but it often records the side after the swap.
A player's actual side at a given tick is derived from the ``player_team`` events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.functions.rules import CT, T
from tickbook.operators.joins import lookup
from tickbook.operators.ordered import asof_join_backward


def get_player_sides(roster: DataFrame) -> DataFrame:
    """Return one ``side`` per match and steamid, so that reconnected players do not cause join fan-out.

    Uses the row with the lowest ``user_id``. For rosters read from files, ``seq`` breaks any remaining ties.
    """
    sort_keys = [
        "user_id IS NULL",
        "user_id",
        *(["seq"] if "seq" in roster.columns else []),
    ]
    return roster.groupBy("match_id", "steamid").agg(
        *aliased_exprs(side=f"min_by(starting_side, struct({', '.join(sort_keys)}))")
    )


def get_roster_players(roster: DataFrame) -> DataFrame:
    """Return the distinct ``match_id, steamid`` pairs of human players on the roster."""
    return roster.filter("steamid != 0").select("match_id", "steamid").distinct()


def _attach_side(events: DataFrame, roster: DataFrame, role: str) -> DataFrame:
    sides = get_player_sides(roster).toDF("match_id", f"{role}_steamid", f"{role}_side")
    return lookup(events, sides, ["match_id", f"{role}_steamid"]).select(
        *events.columns, f"{role}_side"
    )


def attach_attacker_side(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``attacker_side``, null for an attacker who is not on the roster."""
    return _attach_side(events, roster, "attacker")


def attach_victim_side(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``player_side``, null for a ``player_steamid`` that is not on the roster."""
    return _attach_side(events, roster, "player")


def attach_sides(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Add both ``attacker_side`` and ``player_side``."""
    return attach_victim_side(attach_attacker_side(events, roster), roster)


def filter_same_side(events: DataFrame) -> DataFrame:
    """Keep friendly-fire events, including self-inflicted ones. Rows with a null side are dropped."""
    return events.filter("attacker_side = player_side")


def filter_enemy_kills(deaths: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep the deaths whose attacker and victim are known to be on different sides, and add those sides."""
    return attach_sides(deaths, roster).filter("attacker_side != player_side")


def team_changes(player_events: DataFrame) -> DataFrame:
    """Return the events in which human players joined T or CT, as ``match_id, steamid, tick, mark``.

    The maximum ``mark`` identifies the effective change: the latest one, with T taking precedence on the same tick.
    """
    team_events = player_events.filter(
        f"event_name = 'player_team' AND team IN ({T}, {CT}) AND player_steamid != 0"
    )
    return team_events.selectExpr(
        "match_id",
        "player_steamid AS steamid",
        "tick",
        f"struct(tick, team = {T} AS prevails, team) AS mark",
    )


def attach_team(
    events: DataFrame, player_events: DataFrame, keep_block: bool = False
) -> DataFrame:
    """Add ``team``, the team code of ``steamid`` as of the row's tick, or null if they have not joined one yet.

    With ``keep_block``, a window over ``match_id, steamid, block`` can follow without another shuffle.
    """
    joined = asof_join_backward(
        events, team_changes(player_events), ["match_id", "steamid"], keep_block
    )
    return joined.withColumn("team", F.col("mark.team")).drop("mark")


def get_start_and_end_teams(
    player_events: DataFrame, match_starts: DataFrame
) -> DataFrame:
    """Return each player's team code at match start (``team_at_start``) and match end (``team_at_end``)."""
    return (
        lookup(team_changes(player_events), match_starts, ["match_id"])
        .groupBy("match_id", "steamid")
        .agg(
            *aliased_exprs(
                team_at_start="max(if(tick <= start_tick, mark, NULL)).team",
                team_at_end="max(mark).team",
            )
        )
    )
