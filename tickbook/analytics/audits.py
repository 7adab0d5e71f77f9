"""Data quality checks for gaps in stored matches that would make their statistics empty or misleading."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.rules import CT, T
from tickbook.operators.filters import match_start_tick
from tickbook.operators.joins import lookup, union_all
from tickbook.operators.ordered import asof_join_backward
from tickbook.operators.sides import get_start_and_end_teams
from tickbook.schemas import MATCH_START
from tickbook.sources.tables import read_tables

_AUDIT_COUNTS = (
    "roster_rows",
    "repeated_steamids",
    "starts",
    "rounds",
    "odd_winners",
    "deaths",
    "warmup_deaths",
    "unlisted_attackers",
)


def match_quality_audit(
    header: DataFrame,
    roster: DataFrame,
    deaths: DataFrame,
    rounds: DataFrame,
    markers: DataFrame,
) -> DataFrame:
    """Return record and anomaly counts for each match that appears in any input table.

    A match is ``usable`` if it has a header, a roster, a round and a death after the warm-up.
    """
    attackers = lookup(deaths, match_start_tick(markers), ["match_id"]).selectExpr(
        "match_id",
        "attacker_steamid AS steamid",
        "1 AS deaths",
        "if(tick > start_tick, 0, 1) AS warmup_deaths",
    )
    player_counts = (
        union_all(
            roster.selectExpr("match_id", "steamid", "1 AS roster_rows"), attackers
        )
        .groupBy("match_id", "steamid")
        .agg(*sum_columns("roster_rows", "deaths", "warmup_deaths"))
        .selectExpr(
            "*",
            "if(roster_rows > 1, 1, 0) AS repeated_steamids",
            "if(roster_rows = 0 AND steamid != 0, 1, 0) AS unlisted_attackers",
        )
    )
    audit_metrics = union_all(
        player_counts,
        header.selectExpr("match_id", "true AS is_header"),
        markers.selectExpr(
            "match_id", f"if(event_name = '{MATCH_START}', 1, 0) AS starts"
        ),
        rounds.selectExpr(
            "match_id", "1 AS rounds", f"if(winner IN ({T}, {CT}), 0, 1) AS odd_winners"
        ),
    )
    return (
        audit_metrics.groupBy("match_id")
        .agg(
            *aliased_exprs(has_header="count(is_header) > 0"),
            *sum_columns(*_AUDIT_COUNTS),
        )
        .selectExpr(
            "*",
            "has_header AND roster_rows > 0 AND rounds > 0 AND deaths > warmup_deaths AS usable",
        )
    )


def roster_side_audit(
    roster: DataFrame, player_events: DataFrame, markers: DataFrame
) -> DataFrame:
    """Check whether each roster row matches the player's starting side, their side after the swap, or neither."""
    side_cases = f"WHEN {T} THEN 'T' WHEN {CT} THEN 'CT'"
    side_exprs = (
        f"CASE team_at_{phase} {side_cases} END AS side_at_{phase}"
        for phase in ("start", "end")
    )
    verdict_expr = """CASE WHEN starting_side IS NULL OR side_at_start IS NULL THEN 'unknown'
                      WHEN starting_side = side_at_start THEN 'start'
                      WHEN starting_side = side_at_end THEN 'after_swap'
                      ELSE 'wrong' END AS verdict"""
    return (
        roster.filter("steamid != 0")
        .join(
            get_start_and_end_teams(player_events, match_start_tick(markers)),
            ["match_id", "steamid"],
            "left",
        )
        .selectExpr("match_id", "user_id", "steamid", "starting_side", *side_exprs)
        .selectExpr("*", verdict_expr)
    )


def deaths_without_hits(deaths: DataFrame, hits: DataFrame) -> DataFrame:
    """Return deaths of human players whose fatal hit is missing, with the tick of the last recorded hit."""
    join_keys = ["match_id", "player_steamid"]
    human_deaths = deaths.filter("player_steamid != 0").select(*join_keys, "tick")
    human_hits = hits.filter("player_steamid != 0").selectExpr(
        *join_keys, "tick", "tick AS mark"
    )
    return (
        asof_join_backward(human_deaths, human_hits, join_keys)
        .filter("mark IS DISTINCT FROM tick")
        .selectExpr("match_id", "tick", "player_steamid", "mark AS last_hit_tick")
        .distinct()
    )


def match_quality_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`match_quality_audit` on the tables in ``data_dir``."""
    table_names = (
        "parse_header",
        "parse_players",
        "player_death",
        "round_end",
        "round_markers",
    )
    return match_quality_audit(*read_tables(spark, data_dir, *table_names))


def roster_side_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`roster_side_audit` on the tables in ``data_dir``."""
    return roster_side_audit(
        *read_tables(spark, data_dir, "parse_players", "player_events", "round_markers")
    )


def deaths_without_hits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`deaths_without_hits` on the tables in ``data_dir``."""
    return deaths_without_hits(
        *read_tables(spark, data_dir, "player_death", "player_hurt")
    )
