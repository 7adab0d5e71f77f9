"""Profile raw logs and CSV exports to help decide how to ingest them."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs
from tickbook.functions.parsing import is_zero_literal
from tickbook.operators.joins import lookup
from tickbook.schemas import HEADER, ROSTER
from tickbook.session import ensure_parallelism
from tickbook.sources.csv_folders import read_csv_folders
from tickbook.sources.logs import (
    LINE_COLUMNS,
    TICK,
    parse_lines,
    read_log_lines,
    select_events,
)
from tickbook.storage import checkpoint


def event_log_scan(lines: DataFrame) -> DataFrame:
    """Return each log line's position, validity, event name, tick and non-null field count, deduplicated."""
    parsed_lines = parse_lines(
        ensure_parallelism(lines.select(*LINE_COLUMNS))
    ).selectExpr(
        "file_name",
        "seq",
        "event_name IS NOT NULL AS is_valid",
        "event_name",
        f"if(event_name IS NULL, NULL, {TICK}) AS tick",
        "if(event_name IS NULL, NULL, size(array_compact(map_values(fields))) - 1) AS field_count",
    )
    return parsed_lines.distinct()


def event_types(lines: DataFrame) -> DataFrame:
    """Count events per log file and event type, numbering the types in order of first occurrence."""
    return (
        select_events(lines, only=[])
        .filter(f"event_name NOT IN ('{ROSTER}', '{HEADER}')")
        .groupBy("file_name", "event_name")
        .agg(*aliased_exprs(first_seq="min(seq)", events="count(*)"))
        .selectExpr(
            "file_name",
            "event_name",
            "row_number() OVER (PARTITION BY file_name ORDER BY first_seq) AS type_no",
            "first_seq",
            "events",
        )
    )


def field_verdicts(events: DataFrame, *table_keys: str) -> DataFrame:
    """Count non-null and zero values for each field of each event table, and decide whether to prune the field.

    A field is marked for dropping if it is all null or all zero. A field with a mix of zeros and nulls is kept.
    """
    pruning_expr = """CASE WHEN filled_rows = 0 THEN 'drop_null'
                      WHEN zero_rows = row_count THEN 'drop_zero'
                      ELSE 'keep' END AS verdict"""
    # ``event_name`` is never null, so its count equals the table's row count.
    row_count_expr = f"max(if(field = 'event_name', filled_rows, 0)) OVER (PARTITION BY {', '.join(table_keys)}) AS row_count"
    return (
        events.selectExpr(*table_keys, "explode(fields) AS (field, value)")
        .groupBy(*table_keys, "field")
        .agg(
            *aliased_exprs(
                filled_rows="count(value)",
                zero_rows=f"count_if({is_zero_literal('value')})",
            )
        )
        .selectExpr(*table_keys, "field", row_count_expr, "filled_rows", "zero_rows")
        .selectExpr("*", pruning_expr)
    )


def event_field_profile(lines: DataFrame) -> DataFrame:
    """Compute :func:`field_verdicts` per event type across all logs."""
    return field_verdicts(select_events(lines), "event_name").filter(
        "field != 'event_name'"
    )


def csv_schema_drift(files: DataFrame) -> DataFrame:
    """List each table's distinct CSV headers and the columns each one lacks compared with their union."""
    header_variants = checkpoint(
        files.filter("header IS NOT NULL")
        .groupBy("table_name", "header")
        .agg(*aliased_exprs(files="count(*)", first_folder="min(folder)"))
    )
    table_columns = (
        header_variants.selectExpr("table_name", "explode(split(header, ',')) AS name")
        .groupBy("table_name")
        .agg(*aliased_exprs(names="sort_array(collect_set(name))"))
    )
    return lookup(header_variants, table_columns, ["table_name"]).selectExpr(
        "* EXCEPT (names)",
        "array_join(array_except(names, split(header, ',')), ',') AS missing_columns",
    )


def event_log_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`event_log_scan` on the logs in ``data_dir``."""
    return event_log_scan(read_log_lines(spark, data_dir))


def event_types_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`event_types` on the logs in ``data_dir``."""
    return event_types(read_log_lines(spark, data_dir))


def event_field_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`event_field_profile` on the logs in ``data_dir``."""
    return event_field_profile(read_log_lines(spark, data_dir))


def csv_schema_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`csv_schema_drift` on the CSV exports in ``data_dir``."""
    return csv_schema_drift(read_csv_folders(spark, data_dir).files)
