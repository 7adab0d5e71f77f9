"""Detect clutch situations: rounds in which a team was down to its last player.

Expanding team membership for every round would produce players x rounds rows for a long recording. Each team is
instead represented by two running totals: its player count and the sum of its player IDs. When one player is left
alive, subtracting the dead players' IDs from that sum gives the survivor's ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.functions.rules import CT, T
from tickbook.operators.joins import union_all
from tickbook.operators.ordered import (
    Timeline,
    add_lag_lead_values,
    add_running_totals,
    tick_block_sql,
)
from tickbook.operators.rounds import filter_in_round_events
from tickbook.operators.sides import attach_team, team_changes
from tickbook.sources.tables import read_tables
from tickbook.storage import checkpoint

_ROUND_KEYS = ["match_id", "end_tick"]


def _team_membership_exprs(team: str) -> dict[str, str]:
    """Build SQL for a player's contribution to each side's count and ID sum, given the team code column ``team``."""
    steamid = "cast(steamid AS decimal(20,0))"
    return {
        "t_players": f"if({team} = {T}, 1, 0)",
        "ct_players": f"if({team} = {CT}, 1, 0)",
        "t_ids": f"if({team} = {T}, {steamid}, 0)",
        "ct_ids": f"if({team} = {CT}, {steamid}, 0)",
    }


def _aggregate_round_lineups(player_events: DataFrame, rounds: DataFrame) -> DataFrame:
    """Compute each side's player count and ID sum at the end of each round."""
    changes = (
        team_changes(player_events)
        .groupBy("match_id", "steamid", "tick")
        .agg(*aliased_exprs(team="min(mark.team)"))
    )
    transitions = add_lag_lead_values(
        changes, Timeline(["match_id", "steamid"], "tick"), old_team=("team", -1)
    )
    round_ends = rounds.selectExpr("match_id", "tick", "tick AS end_tick").distinct()
    new_team_exprs = _team_membership_exprs("team")
    old_team_exprs = _team_membership_exprs("old_team")
    running_totals = add_running_totals(
        checkpoint(union_all(transitions, round_ends)),
        Timeline(["match_id"], "tick, end_tick NULLS FIRST"),
        **{
            name: f"{new_team_exprs[name]} - {old_team_exprs[name]}"
            for name in new_team_exprs
        },
    )
    return running_totals.filter("end_tick IS NOT NULL").select(
        *_ROUND_KEYS, *new_team_exprs
    )


def _first_deaths_per_round(
    deaths: DataFrame, player_events: DataFrame, rounds: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return each team member's first death per round, with their team as of the end of the round."""
    victims = deaths.filter("player_steamid != 0").selectExpr(
        "match_id", "tick", "player_steamid AS steamid"
    )
    round_deaths = checkpoint(
        filter_in_round_events(victims, rounds, markers)
    ).withColumnRenamed("tick", "death_tick")
    # Pre-aggregate only the deaths before a round's last tick block, so a very long round cannot overload one task.
    in_last_block = F.expr(
        f"{tick_block_sql('death_tick')} <=> {tick_block_sql('end_tick')}"
    )
    earlier_deaths = round_deaths.filter(~in_last_block).groupBy(
        *_ROUND_KEYS, "winner", "steamid"
    )
    candidates = union_all(
        round_deaths.filter(in_last_block),
        earlier_deaths.agg(*aliased_exprs(death_tick="min(death_tick)")),
    )
    # Reuse the team lookup's partitioning and ordering, so deduplication needs no extra shuffle or sort.
    player_partition = "PARTITION BY match_id, steamid, block"
    return (
        attach_team(
            candidates.withColumnRenamed("end_tick", "tick"),
            player_events,
            keep_block=True,
        )
        .filter("team IS NOT NULL")
        .withColumn(
            "death_tick", F.expr(f"min(death_tick) OVER ({player_partition}, tick)")
        )
        .withColumn(
            "repeated",
            F.expr(f"lag(tick) OVER ({player_partition} ORDER BY tick) <=> tick"),
        )
        .filter("NOT repeated")
        .selectExpr(
            "match_id", "tick AS end_tick", "winner", "steamid", "team", "death_tick"
        )
    )


def clutch_situations(
    deaths: DataFrame, player_events: DataFrame, rounds: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return the last player alive, start tick, opponent count and outcome of each clutch, by round and team."""
    membership_exprs = _team_membership_exprs("team")
    # A round of any length has at most one row per player here, so one shuffle by round covers all later steps.
    round_timeline = Timeline(_ROUND_KEYS, "death_tick, steamid", block=None)
    # Deaths on the same tick are simultaneous. The struct distinguishes a null tick from the end of the partition.
    last_of_tick = f"lead(struct(death_tick)) OVER ({round_timeline.window()}) IS DISTINCT FROM struct(death_tick)"
    cumulative_deaths = add_running_totals(
        _first_deaths_per_round(deaths, player_events, rounds, markers).selectExpr(
            "*", f"{last_of_tick} AS last_of_tick"
        ),
        round_timeline,
        **{f"lost_{name}": expr for name, expr in membership_exprs.items()},
    ).filter("last_of_tick")
    alive_exprs = (f"{name} - lost_{name} AS {name}" for name in membership_exprs)
    unpivot_teams_expr = f"""stack(2,
        {T}, t_players, t_ids, ct_players,
        {CT}, ct_players, ct_ids, t_players
    ) AS (team, players, ids, opponents)"""
    return (
        cumulative_deaths.join(
            _aggregate_round_lineups(player_events, rounds), _ROUND_KEYS
        )
        .selectExpr(*_ROUND_KEYS, "winner", "death_tick", *alive_exprs)
        .selectExpr(*_ROUND_KEYS, "winner", "death_tick", unpivot_teams_expr)
        .filter("players = 1 AND opponents > 0")
        .groupBy(*_ROUND_KEYS, "team")
        .agg(
            *aliased_exprs(
                steamid="min(cast(ids AS bigint))",
                clutch_tick="min(death_tick)",
                opponents="max(opponents)",
                won="bool_or(winner <=> team)",
            )
        )
    )


def clutch_situations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`clutch_situations` on the tables in ``data_dir``."""
    table_names = ("player_death", "player_events", "round_end", "round_markers")
    return clutch_situations(*read_tables(spark, data_dir, *table_names))
