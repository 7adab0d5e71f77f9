"""Per-match reports, with each statistic serialized as a JSON array of records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.damage import damage_totals
from tickbook.analytics.scoreboard import (
    SCOREBOARD_FIELDS,
    scoreboard,
    with_scoreboard_stats,
)
from tickbook.analytics.scores import half_scores
from tickbook.analytics.weapons import weapon_kills
from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.columns import json_array_sql, aggregate_json_records
from tickbook.operators.headers import match_map
from tickbook.operators.rounds import STORED_ORDER
from tickbook.sources.tables import read_tables

REPORTS = ("scoreboard", "health_damage", "armor_damage")
KDA_FIELDS = ("steamid", "name", "user_id", "kills", "death", "assist")
_CONTEXT_COLUMNS = ("score_first_half", "score_second_half", "match_map", "match_date")


class MatchTables(NamedTuple):
    """Input tables for reports, from any source. ``matches`` has columns ``match_id, match_map, match_date``."""

    matches: DataFrame
    roster: DataFrame
    deaths: DataFrame
    hits: DataFrame
    rounds: DataFrame
    markers: DataFrame
    round_order: str = STORED_ORDER


def read_match_tables(spark: SparkSession, data_dir: str) -> MatchTables:
    """Read the report input tables from ``data_dir``."""
    table_names = (
        "parse_header",
        "parse_players",
        "player_death",
        "player_hurt",
        "round_end",
        "round_markers",
    )
    header, *tables = read_tables(spark, data_dir, *table_names)
    return MatchTables(match_map(header), *tables)


def match_report(tables: MatchTables, *statistics: DataFrame) -> DataFrame:
    """Return one row per match with its half scores, map, date and the JSON columns of the given statistics.

    Each statistic must have one row per match, as produced by
    :func:`tickbook.operators.columns.aggregate_json_records`. Missing scores and statistics default to an empty
    array, so incomplete matches still get a report.
    """
    score_fields = ("winner_starting_side", "rounds")
    halves = (
        half_scores(tables.rounds, order=tables.round_order)
        .groupBy("match_id")
        .agg(
            *aliased_exprs(
                score_first_half=json_array_sql(score_fields, ["winner"], "half = 1"),
                score_second_half=json_array_sql(score_fields, ["winner"], "half = 2"),
            )
        )
    )
    report = tables.matches.selectExpr(
        "match_id", "match_map", "string(match_date) AS match_date"
    )
    for df in (halves, *statistics):
        report = report.join(df, "match_id", "left").fillna("[]", df.columns[1:])
    return report.select(
        "match_id",
        *_CONTEXT_COLUMNS,
        *(name for df in statistics for name in df.columns[1:]),
    )


def standard_reports(tables: MatchTables) -> DataFrame:
    """Build three reports per match: ``scoreboard``, ``health_damage`` and ``armor_damage``."""
    roster_order = [
        name for name in ("steamid", "user_id", "seq") if name in tables.roster.columns
    ]
    # The scoreboard aggregation groups by every roster column, so Spark cannot prune unused columns automatically.
    roster = tables.roster.select("match_id", *roster_order, "name", "starting_side")
    scoreboard_json = aggregate_json_records(
        with_scoreboard_stats(tables.deaths, roster, tables.markers),
        roster_order,
        SCOREBOARD_FIELDS,
    )
    damage_json = (
        damage_totals(tables.hits, tables.markers)
        .groupBy("match_id")
        .agg(
            *aliased_exprs(
                health_damage=json_array_sql(
                    ["attacker_steamid", "tot_dmg_health"], ["attacker_steamid"]
                ),
                armor_damage=json_array_sql(
                    ["attacker_steamid", "tot_dmg_armor"], ["attacker_steamid"]
                ),
            )
        )
    )
    stack_args = ", ".join(f"'{report}', {report}" for report in REPORTS)
    return (
        match_report(
            tables, scoreboard_json.withColumnRenamed("data", "scoreboard"), damage_json
        )
        .selectExpr(
            "match_id",
            *_CONTEXT_COLUMNS,
            f"stack({len(REPORTS)}, {stack_args}) AS (report, data)",
        )
        .select("match_id", "report", *_CONTEXT_COLUMNS, "data")
    )


def kda_documents(tables: MatchTables) -> DataFrame:
    """Build a compact scoreboard report with the match date and each player's kills, deaths and assists."""
    kda_json = aggregate_json_records(
        scoreboard(tables.deaths, tables.roster, tables.markers),
        ["steamid", "user_id"],
        KDA_FIELDS,
    )
    return tables.matches.join(kda_json, "match_id", "left").selectExpr(
        "match_id", "match_date", "coalesce(data, '[]') AS data"
    )


def match_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`match_report` on ``data_dir``, with kills per player and weapon as the statistic."""
    tables = read_match_tables(spark, data_dir)
    kills = weapon_kills(tables.deaths, tables.markers)
    return match_report(
        tables, aggregate_json_records(kills, ["attacker_steamid", "weapon"])
    )
