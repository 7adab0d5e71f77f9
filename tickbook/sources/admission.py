"""Validate logs for ingestion and assign their match ids."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.dates import match_date
from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import lookup
from tickbook.sources.logs import (
    LINE_COLUMNS,
    LOG_SUFFIX,
    LogSource,
    find_logs,
    logs_from_table,
)
from tickbook.sources.recordings import read_fingerprints
from tickbook.storage import checkpoint, scratch_folder, stage

IS_ACCEPTED = "status = 'accepted'"
ADMISSION_FIELDS = {
    "file_name": "string",
    "match_id": "string",
    "match_date": "date",
    "status": "string",
}


def log_admission(
    logs_df: DataFrame, fingerprints_df: DataFrame, staging_dir: str | None = None
) -> DataFrame:
    """Assign each ``file_name`` in ``logs_df`` its recording's match id and date, and a ``status``.

    A log is rejected as ``no_recording`` if it has no recording, as ``collision`` if recordings with different
    content share its id, or as ``duplicate`` if an older copy of its recording also has a log. At most one log per
    id is ``accepted``. The recording hashes are materialized in ``staging_dir`` if given, or checkpointed otherwise.
    """
    recordings_df = fingerprints_df.select(
        "match_id",
        "sha256",
        match_date("file_name").alias("match_date"),
        *aliased_exprs(
            age="struct(modified_at, file_name)",
            file_name=f"concat(file_name, '{LOG_SUFFIX}')",
        ),
    )
    files_df = (
        logs_df.selectExpr("file_name", "true AS has_log")
        .distinct()
        .join(recordings_df, "file_name", "full")
    )
    # Materialize once, or both uses below would read and hash the whole archive.
    files_df = stage(files_df, staging_dir) if staging_dir else checkpoint(files_df)
    match_summary_df = files_df.groupBy("match_id").agg(
        *aliased_exprs(
            collides="min(sha256) != max(sha256)",
            oldest="min(age) FILTER (WHERE has_log)",
        )
    )
    status_sql = """CASE WHEN match_id IS NULL THEN 'no_recording'
                     WHEN collides THEN 'collision'
                     WHEN age != oldest THEN 'duplicate'
                     ELSE 'accepted' END AS status"""
    joined_df = lookup(files_df.filter("has_log"), match_summary_df, ["match_id"])
    return joined_df.selectExpr("file_name", "match_id", "match_date", status_sql)


def read_tagged_lines(logs: LogSource, admission_df: DataFrame) -> DataFrame:
    """Read each distinct line with its log's ``match_id``, ``match_date`` and ``status``.

    Files that are not listed in ``admission_df`` are not read.
    """
    tagged_df = logs.read(lookup(logs.parts, admission_df, ["file_name"], "inner"))
    return tagged_df.select(*LINE_COLUMNS, "match_id", "match_date", "status")


def tag_match_id(
    lines_df: DataFrame,
    admission_df: DataFrame,
    ranges_df: DataFrame | None = None,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`read_tagged_lines` to a table of lines.

    ``ranges_df`` and ``existing_df`` are forwarded to :func:`logs_from_table`.
    """
    return read_tagged_lines(
        logs_from_table(lines_df, ranges_df, existing_df), admission_df
    )


@contextmanager
def admitted_logs(
    spark: SparkSession, input_dir: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield an input folder's tagged lines and log admission results, valid only within the ``with`` block.

    Admission needs only the log file names, so plain files are read once and a table is shuffled once.
    """
    logs = find_logs(spark, input_dir)
    with scratch_folder(spark, "admission") as staging_dir:
        logs = replace(logs, parts=stage(logs.parts, f"{staging_dir}/logs"))
        admission_df = log_admission(
            logs.parts, read_fingerprints(spark, input_dir), f"{staging_dir}/claims"
        )
        admission_df = stage(admission_df, f"{staging_dir}/admission")
        yield read_tagged_lines(logs, admission_df), admission_df


def log_admission_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`log_admission` on the logs and recordings in ``data_dir``."""
    return log_admission(
        find_logs(spark, data_dir).parts, read_fingerprints(spark, data_dir)
    )
