"""Player population metrics: name history, active players, retention and connection sessions."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.careers import CAREER_TIMELINE
from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.headers import (
    attach_map_and_month,
    filter_dated_matches,
    aggregate_with_subtotals,
)
from tickbook.operators.joins import lookup
from tickbook.operators.ordered import (
    Timeline,
    add_lag_lead_values,
    distinct_by_block,
    add_running_totals,
)
from tickbook.sinks.tables import write_table
from tickbook.sources.tables import read_tables
from tickbook.storage import new_scratch_path

# HyperLogLog precision: at most 8 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
_INPUTS = ("parse_players", "parse_header")


def player_name_history(roster: DataFrame, header: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of player names, with each numbered version valid until the next begins.

    Reverting to an earlier name starts a new version. Matches without a date cannot be ordered and are excluded.
    """
    player_timeline = CAREER_TIMELINE._replace(
        order=f"{CAREER_TIMELINE.order}, user_id"
    )
    name_records = filter_dated_matches(
        roster.filter("steamid != 0 AND name IS NOT NULL"), header
    ).select("steamid", "match_date", "match_id", "user_id", "name")
    flagged_records = add_lag_lead_values(
        name_records, player_timeline, previous=("struct(name, match_id)", -1)
    ).selectExpr("*", "name IS DISTINCT FROM previous.name AS renamed")
    # Each record also emits a row for the previous version, which supplies that version's ``valid_to``.
    unpivot_versions_expr = """stack(2,
        version, name, match_date, NULL, renamed OR match_id != previous.match_id,
        version - 1, previous.name, NULL, match_date, false
    ) AS (version, name, seen, superseded, new_match)"""
    return (
        add_running_totals(flagged_records, player_timeline, version="int(renamed)")
        .selectExpr("steamid", "renamed", unpivot_versions_expr)
        .filter("seen IS NOT NULL OR (renamed AND version > 0)")
        .groupBy("steamid", *aliased_exprs(version="int(version)"), "name")
        .agg(
            *aliased_exprs(
                valid_from="min(seen)",
                valid_to="min(superseded)",
                matches="count_if(new_match)",
            )
        )
    )


def player_retention(roster: DataFrame, header: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping players by the month of their first match."""
    return (
        filter_dated_matches(roster.filter("steamid != 0"), header)
        .selectExpr("steamid", "trunc(match_date, 'month') AS month")
        .distinct()
        # In both windows, each partition holds at most one row per calendar month.
        .selectExpr("month", "min(month) OVER (PARTITION BY steamid) AS first_month")
        .groupBy(
            *aliased_exprs(
                cohort="left(string(first_month), 7)",
                months_later="int(months_between(month, first_month))",
            )
        )
        .agg(*aliased_exprs(players="count(*)"))
        .selectExpr(
            "*",
            "first(players) OVER (PARTITION BY cohort ORDER BY months_later) AS cohort_size",
        )
        .selectExpr("*", "players / cohort_size AS retention")
    )


def player_sketches(roster: DataFrame, header: DataFrame) -> DataFrame:
    """Count roster rows and build a HyperLogLog sketch of player IDs per map and month.

    Sketches for new matches can be appended incrementally, since :func:`active_players` merges its input sketches.
    """
    return (
        attach_map_and_month(roster.filter("steamid != 0"), header)
        .groupBy("map_name", "month")
        .agg(
            *aliased_exprs(
                roster_rows="count(*)", sketch=f"hll_sketch_agg(steamid, {SKETCH_BITS})"
            )
        )
    )


def active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players by map and month, with subtotals, using only the output of :func:`player_sketches`."""
    return aggregate_with_subtotals(
        sketches,
        roster_rows="sum(roster_rows)",
        players="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def connection_sessions(player_events: DataFrame, rounds: DataFrame) -> DataFrame:
    """Pair connect and disconnect events into sessions, flagging disconnects before the final round ended."""
    player_timeline = Timeline(["match_id", "steamid"], "tick, connects", "block")
    events = (
        player_events.filter(
            "event_name IN ('player_connect_full', 'player_disconnect') AND player_steamid != 0"
        )
        .selectExpr(
            "match_id",
            "player_steamid AS steamid",
            "tick",
            "event_name = 'player_connect_full' AS connects",
        )
        .transform(distinct_by_block, player_timeline.keys)
    )
    session_events = add_running_totals(
        events, player_timeline, session_no="int(connects)"
    )
    sessions = add_lag_lead_values(
        session_events, player_timeline, disconnect_tick=("if(connects, NULL, tick)", 1)
    ).filter("connects")
    final_ticks = rounds.groupBy("match_id").agg(*aliased_exprs(final_tick="max(tick)"))
    return lookup(sessions, final_ticks, ["match_id"]).selectExpr(
        *player_timeline.keys,
        "session_no",
        "tick AS connect_tick",
        "disconnect_tick",
        "(disconnect_tick < final_tick) IS TRUE AS left_early",
    )


def publish_name_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Build the player name history and overwrite the ``player_name_history`` table."""
    history = player_name_history(*read_tables(spark, data_dir, *_INPUTS))
    return write_table(history, output_dir, "player_name_history")


def publish_active_players(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the ``player_sketches`` table and estimate active players from it."""
    sketches = player_sketches(*read_tables(spark, data_dir, *_INPUTS))
    return active_players(write_table(sketches, output_dir, "player_sketches"))


def player_name_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`publish_name_history`, writing to a new scratch directory."""
    return publish_name_history(spark, data_dir, new_scratch_path(spark, "names"))


def active_players_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`publish_active_players`, writing to a new scratch directory."""
    return publish_active_players(spark, data_dir, new_scratch_path(spark, "sketches"))


def player_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`player_retention` on the tables in ``data_dir``."""
    return player_retention(*read_tables(spark, data_dir, *_INPUTS))


def connection_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`connection_sessions` on the tables in ``data_dir``."""
    return connection_sessions(
        *read_tables(spark, data_dir, "player_events", "round_end")
    )
