"""Extract decoded logs into stored tables.

An input folder contains either the ``event_log`` and ``recordings`` tables, or raw ``.dem`` and ``.jsonl`` files.
"""

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.profiles import field_verdicts
from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import union_all
from tickbook.sinks.event_store import EventStore
from tickbook.sinks.match_folders import ROWS_PER_FILE, write_match_folders
from tickbook.sources.admission import IS_ACCEPTED, admitted_logs
from tickbook.sources.logs import parse_lines
from tickbook.storage import new_scratch_path, scratch_folder, stage


def open_log_store(spark: SparkSession, output_dir: str) -> EventStore:
    """Open the store of event tables extracted from logs into ``output_dir``."""
    return EventStore(
        spark,
        output_dir,
        {"file_name": "string", "match_id": "string", "match_date": "date"},
    )


def sift_lines(tagged: DataFrame) -> DataFrame:
    """Parse tagged lines into store records, setting a rejection ``reason`` on invalid lines and rejected logs' lines."""
    return parse_lines(tagged).selectExpr(
        "*",
        "event_name AS table_name",
        f"""CASE WHEN NOT {IS_ACCEPTED} THEN status
                 WHEN fields IS NULL THEN 'not_a_json_object'
                 WHEN event_name IS NULL THEN 'no_event_name' END AS reason""",
    )


def build_log_sources(log_statuses: DataFrame) -> DataFrame:
    """Build the store's source record for each log. Rejected logs get a null ``match_id``."""
    return log_statuses.selectExpr(
        "file_name", f"if({IS_ACCEPTED}, match_id, NULL) AS match_id"
    )


def store_logs(store: EventStore, input_dir: str) -> str:
    """Ingest a folder's logs, replacing all existing rows for the same logs or matches. Returns the new load ID."""
    store.recover()
    with admitted_logs(store.spark, input_dir) as (lines, log_statuses):
        new_sources = build_log_sources(log_statuses)
        existing_sources = store.sources()
        store.remove(
            union_all(
                *(
                    existing_sources.join(new_sources, key, "left_semi")
                    for key in ("file_name", "match_id")
                )
            )
        )
        return store.append(sift_lines(lines), new_sources)


def extract_event_tables(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Split logs into one typed table per event type, including roster and header, and quarantine rejected lines.

    A rerun overwrites only the matches in its input. Returns the row count and tick range written per match
    and table.
    """
    store = open_log_store(spark, output_dir)
    load_id = store_logs(store, input_dir)
    return (
        store.all_rows([load_id])
        .groupBy("match_id", "table_name")
        .agg(
            *aliased_exprs(
                row_count="count(*)", first_tick="min(tick)", last_tick="max(tick)"
            )
        )
    )


def compact_event_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact the small loads created by frequent runs into one load per day.

    This rewrites the whole store, so run it only occasionally. Returns the row count per table and day.
    """
    store = open_log_store(spark, store_dir)
    store.recover()
    store.compact()
    return (
        store.all_rows()
        .groupBy("table_name", "load")
        .agg(*aliased_exprs(row_count="count(*)"))
    )


def export_match_csv(
    spark: SparkSession, input_dir: str, output_dir: str, file_rows: int = ROWS_PER_FILE
) -> DataFrame:
    """Export each accepted log as a folder of CSV tables under ``<output_dir>/matches``, overwriting its last export.

    For each match and table, drops the columns that contain only empty or zero values and adds ``match_id``.
    Returns the row count and column names written per match and table.
    """
    retained_fields_expr = "sort_array(collect_list(field) FILTER (WHERE verdict = 'keep' AND field != 'match_id'))"
    with admitted_logs(spark, input_dir) as (lines, _), scratch_folder(
        spark, "records"
    ) as staging_dir:
        events = sift_lines(lines).filter("reason IS NULL")
        records = stage(
            events.select("match_id", "table_name", "seq", "fields"), staging_dir
        )
        table_columns = (
            field_verdicts(records, "match_id", "table_name")
            .groupBy("match_id", "table_name")
            .agg(
                *aliased_exprs(
                    columns=f"array_append({retained_fields_expr}, 'match_id')"
                )
            )
        )
        write_summary = write_match_folders(
            records, table_columns, f"{output_dir}/matches", file_rows
        )
    column_names_expr = "array_join(sort_array(columns), ',') AS column_names"
    return write_summary.selectExpr(
        "match_id", "table_name", "row_count", column_names_expr
    )


def extract_event_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`extract_event_tables`, writing to a new scratch folder."""
    return extract_event_tables(spark, data_dir, new_scratch_path(spark, "events"))


def export_match_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`export_match_csv`, writing to a new scratch folder."""
    return export_match_csv(spark, data_dir, new_scratch_path(spark, "export"))
