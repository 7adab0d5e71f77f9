"""Jobs that generate JSON reports from stored tables, CSV folders or logs.

Reports are written to ``<output_dir>/reports/<report>/<match>.json``. A rerun overwrites only the reports it generates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.analytics.reports import (
    REPORTS,
    MatchTables,
    kda_documents,
    standard_reports,
    read_match_tables,
)
from tickbook.functions.parsing import cast_fields
from tickbook.operators.headers import attach_match_dates
from tickbook.operators.rounds import LOGGED_ORDER, STORED_ORDER
from tickbook.plans.extract import open_log_store, store_logs
from tickbook.schemas import EVENT_FIELDS, HEADER, MATCH_START, ROSTER
from tickbook.sinks.documents import deliver_documents, read_documents
from tickbook.sinks.tables import write_table
from tickbook.sources.csv_folders import folder_matches, read_csv_folders, sift_rows
from tickbook.sources.logs import first_header
from tickbook.storage import new_scratch_path, scratch_folder, stage

REPORT_SCHEMA = """match_id string, report string, score_first_half string, score_second_half string,
                   match_map string, match_date string, data string"""
_KDA_SCHEMA = "match_id string, match_date date, data string"
_KDA_DATA = "array<struct<steamid bigint, name string, user_id bigint, kills bigint, death bigint, assist bigint>>"
_REPORTED_TABLES = (ROSTER, "player_death", "player_hurt", "round_end", MATCH_START)


def read_reports(
    matches: DataFrame, output_dir: str, key_col: str = "match_id"
) -> DataFrame:
    """Read the published reports for the given matches or CSV folders."""
    schema = (
        REPORT_SCHEMA if key_col == "match_id" else f"{key_col} string, {REPORT_SCHEMA}"
    )
    keys = matches.selectExpr(f"explode(array{REPORTS}) AS report", key_col)
    return read_documents(keys, f"{output_dir}/reports", schema)


def deliver_reports(
    reports: DataFrame, output_dir: str, key_col: str = "match_id"
) -> None:
    """Write one document per match and report, with the scores and data as JSON strings."""
    deliver_documents(reports, f"{output_dir}/reports", ["report", key_col])


def _publish_reports(tables: MatchTables, output_dir: str) -> DataFrame:
    deliver_reports(standard_reports(tables), output_dir)
    return read_reports(tables.matches, output_dir)


def _build_match_tables(
    matches: DataFrame, load_table: Callable[[str], DataFrame], round_order: str
) -> MatchTables:
    *event_tables, match_starts = map(load_table, _REPORTED_TABLES)
    return MatchTables(
        matches,
        *event_tables,
        match_starts.withColumn("event_name", F.lit(MATCH_START)),
        round_order,
    )


def load_logged_matches(load_table: Callable[[str], DataFrame]) -> MatchTables:
    """Load the match tables extracted from logs, using ``load_table`` to read each one by name."""
    headers = first_header(load_table(HEADER), "match_id", ["map_name", "match_date"])
    return _build_match_tables(
        headers.withColumnRenamed("map_name", "match_map"), load_table, LOGGED_ORDER
    )


def analyze_matches(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the three reports for every stored match that has a header, then read them back and return them."""
    return _publish_reports(read_match_tables(spark, data_dir), output_dir)


def logs_to_reports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Identify matches by their recordings, store their logs as tables, and write the three reports for each.

    Matches without a header get no reports. Any other missing data only leaves part of a report empty.
    """
    store = open_log_store(spark, output_dir)
    load_id = store_logs(store, input_dir)
    return _publish_reports(
        load_logged_matches(lambda name: store.table(name, [load_id])), output_dir
    )


def analyze_csv_folders(
    spark: SparkSession, input_dir: str, output_dir: str, dates: DataFrame | None = None
) -> DataFrame:
    """Write the three reports for every CSV folder whose header identifies a match, using only that folder's files.

    Rows that are malformed or left over from another match are quarantined in the ``set_aside`` table. The
    ``folders`` table lists the processed folders. CSV exports contain no date, so reports have one only if
    ``dates`` provides a ``match_date`` for their ``match_id``.
    """
    folders = read_csv_folders(spark, input_dir)
    matches = write_table(folder_matches(folders), output_dir, "folders")
    rows = sift_rows(
        folders.of_matches(matches).lines(HEADER, *_REPORTED_TABLES)
    ).selectExpr(
        "folder",
        "table_name",
        "seq",
        "fields",
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
        "if(reason IS NULL, table_name, 'set_aside') AS destination",
    )
    dated_matches = attach_match_dates(matches, dates)

    with scratch_folder(spark, "rows") as staging_dir:
        staged = stage(rows, staging_dir, "destination")

        # Two folders may have the same match ID, so use the folder as the match key until the reports are built.
        def load_table(name: str) -> DataFrame:
            columns = cast_fields(EVENT_FIELDS[name], from_csv=True)
            return staged.filter(f"destination = '{name}'").selectExpr(
                "folder AS match_id", "seq", *columns
            )

        tables = _build_match_tables(
            dated_matches.selectExpr("folder AS match_id", "match_map", "match_date"),
            load_table,
            STORED_ORDER,
        )
        reports = standard_reports(tables).withColumnRenamed("match_id", "folder")
        deliver_reports(
            matches.select("folder", "match_id").join(reports, "folder"),
            output_dir,
            "folder",
        )
        rejected_rows = staged.filter("destination = 'set_aside'").select(
            "folder", "table_name", "seq", "line", "reason"
        )
        write_table(rejected_rows, output_dir, "set_aside")
    return read_reports(matches, output_dir, "folder")


def kda_report_delivery(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write each match's kills, deaths and assists to ``<output_dir>/kda/<match>.json``.

    Reads the documents back as a consumer would and returns one row per player in each.
    """
    tables = read_match_tables(spark, data_dir)
    kda_dir = f"{output_dir}/kda"
    deliver_documents(kda_documents(tables), kda_dir, ["match_id"])
    documents = read_documents(tables.matches.select("match_id"), kda_dir, _KDA_SCHEMA)
    return documents.selectExpr(
        "match_id", "match_date", f"inline(from_json(data, '{_KDA_DATA}'))"
    )


def analyze_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`analyze_matches`, writing to a new scratch folder."""
    return analyze_matches(spark, data_dir, new_scratch_path(spark, "reports"))


def logs_to_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`logs_to_reports`, writing to a new scratch folder."""
    return logs_to_reports(spark, data_dir, new_scratch_path(spark, "reports"))


def analyze_csv_folders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`analyze_csv_folders`, writing to a new scratch folder."""
    return analyze_csv_folders(spark, data_dir, new_scratch_path(spark, "reports"))


def kda_report_delivery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`kda_report_delivery`, writing to a new scratch folder."""
    return kda_report_delivery(spark, data_dir, new_scratch_path(spark, "kda"))
