"""Upsert newly decoded matches into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.parsing import cast_fields
from tickbook.operators.joins import lookup, union_all
from tickbook.plans.extract import sift_lines
from tickbook.schemas import EVENT_FIELDS, HEADER, ROSTER, TABLE_FIELDS
from tickbook.session import run_concurrently, temporary_settings
from tickbook.sinks.tables import write_table
from tickbook.sources.admission import IS_ACCEPTED, admitted_logs
from tickbook.sources.logs import prefilter_lines
from tickbook.sources.tables import read_table
from tickbook.storage import (
    checkpoint,
    new_scratch_path,
    require_different_dirs,
    scratch_folder,
    stage,
)

# Maps each merged table to its row count column in the summary.
_ROW_COUNT_COLUMNS = {
    HEADER: "header_rows",
    ROSTER: "roster_rows",
    "player_death": "death_rows",
    "player_hurt": "hurt_rows",
    "round_end": "round_rows",
}
# Use a shuffled hash join when there are too many accepted IDs to broadcast, to avoid sorting the stored rows.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def match_upsert(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert a data folder's accepted logs into its header, roster, death, hit and round tables, writing to ``output_dir``.

    An accepted match replaces its stored rows in all five tables, even those for which its log has no rows, so
    two extractions are never mixed. The inputs are not modified, so an interrupted merge is safe to rerun.
    Returns each match's action (``inserted``, ``replaced`` or ``kept``) and its row count in each table.
    """
    require_different_dirs(spark, data_dir, output_dir)
    existing_tables = {
        name: read_table(spark, data_dir, name) for name in _ROW_COUNT_COLUMNS
    }
    with admitted_logs(spark, data_dir) as (lines, log_statuses), scratch_folder(
        spark, "decoded"
    ) as staging_dir:
        accepted_ids = checkpoint(log_statuses.filter(IS_ACCEPTED).select("match_id"))
        parsed_events = (
            sift_lines(prefilter_lines(lines, _ROW_COUNT_COLUMNS))
            .filter(f"reason IS NULL AND event_name IN {tuple(_ROW_COUNT_COLUMNS)}")
            .selectExpr(
                "match_id", "string(match_date) AS match_date", "fields", "event_name"
            )
        )
        events = stage(parsed_events, staging_dir, "event_name")

        def upsert_table(name: str) -> DataFrame:
            table_events = events.filter(f"event_name = '{name}'")
            new_rows = table_events.selectExpr(
                "match_id", "match_date", *cast_fields(EVENT_FIELDS[name])
            )
            unchanged_rows = lookup(
                existing_tables[name], accepted_ids, ["match_id"], "left_anti"
            )
            merged = write_table(
                unchanged_rows.unionByName(new_rows.select(*TABLE_FIELDS[name])),
                output_dir,
                name,
            )
            return merged.selectExpr("match_id", f"1 AS {_ROW_COUNT_COLUMNS[name]}")

        with temporary_settings(spark, _HASH_JOIN_CONF):
            upsert_results = run_concurrently(spark, upsert_table, _ROW_COUNT_COLUMNS)

    existing_ids = [
        table.selectExpr("match_id", "true AS was_stored")
        for table in existing_tables.values()
    ]
    action_expr = """CASE WHEN count(is_accepted) = 0 THEN 'kept'
                     WHEN count(was_stored) = 0 THEN 'inserted'
                     ELSE 'replaced' END"""
    return (
        union_all(
            accepted_ids.selectExpr("match_id", "true AS is_accepted"),
            *existing_ids,
            *upsert_results,
        )
        .groupBy("match_id")
        .agg(
            *aliased_exprs(action=action_expr),
            *sum_columns(*_ROW_COUNT_COLUMNS.values()),
        )
    )


def match_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`match_upsert`, writing to a new scratch folder."""
    return match_upsert(spark, data_dir, new_scratch_path(spark, "merged"))
