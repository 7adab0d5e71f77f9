"""Incremental log ingestion into the same tables and reports as the batch job."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.reports import standard_reports
from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import lookup, union_all
from tickbook.plans.extract import build_log_sources, open_log_store, sift_lines
from tickbook.plans.reporting import deliver_reports, load_logged_matches, read_reports
from tickbook.schemas import HEADER
from tickbook.sinks.keyed_table import KeyedTable
from tickbook.sources.admission import (
    ADMISSION_FIELDS,
    log_admission,
    read_tagged_lines,
    tag_match_id,
)
from tickbook.sources.logs import LOG_SUFFIX, summarize_log_chunks, logs_from_folder
from tickbook.sources.recordings import (
    FINGERPRINT_FIELDS,
    read_archive,
    read_fingerprints,
)
from tickbook.sources.tables import has_table, read_table, stream_table
from tickbook.storage import scratch_folder, stage
from tickbook.streaming.runner import process_available_batches

FINGERPRINTS = KeyedTable("fingerprints", FINGERPRINT_FIELDS, keys=["file_name"])
LOGS = KeyedTable(
    "logs",
    {**ADMISSION_FIELDS, "event_rows": "bigint", "has_header": "boolean"},
    keys=["file_name"],
)
LANDED_FILES = KeyedTable(
    "landed_files",
    {"file_name": "string", "size_bytes": "bigint", "modified_at": "timestamp"},
    keys=["file_name"],
)

_LOG_NAME = f"concat(file_name, '{LOG_SUFFIX}') AS file_name"


def _filter_by_logs(df: DataFrame, logs: DataFrame) -> DataFrame:
    return lookup(df, logs.select("file_name"), ["file_name"], "left_semi")


class _Batch(NamedTuple):
    """Log lines plus staged chunk statistics, which provide log names and sizes without another scan."""

    lines: DataFrame
    stretches: DataFrame


def _build_batch(lines: DataFrame, scratch_dir: str) -> _Batch:
    return _Batch(lines, stage(summarize_log_chunks(lines), f"{scratch_dir}/stretches"))


class _IngestRun:
    """The steps of one ingestion run. Each step commits its progress last, so it is safe to retry after a failure."""

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.output_dir = output_dir
        self.store = open_log_store(spark, output_dir)
        self.from_table = has_table(spark, landing_dir, "event_log")

    def notice_recordings(self, archive_dir: str) -> None:
        """Fingerprint new or modified recordings, and re-evaluate the admission of the affected logs."""
        version_keys = ["file_name", "modified_at"]
        existing = FINGERPRINTS.read(self.spark, self.output_dir)
        unprocessed = read_archive(self.spark, archive_dir).join(
            existing, version_keys, "left_anti"
        )
        since_micros = unprocessed.selectExpr("min(unix_micros(modified_at))").first()[
            0
        ]
        if since_micros is None:
            return
        with scratch_folder(self.spark, "recordings") as scratch_dir:
            recent = read_fingerprints(
                self.spark,
                archive_dir,
                f"modified_at >= timestamp_micros({since_micros})",
            )
            updates = stage(
                recent.join(existing, version_keys, "left_anti"), scratch_dir
            )
            if LOGS.manifest(self.spark, self.output_dir).parts:
                changed = updates.unionByName(
                    existing.join(updates, "file_name", "left_semi")
                )
                current = updates.unionByName(
                    existing.join(updates, "file_name", "left_anti")
                )
                self._take_in(
                    changed.selectExpr(_LOG_NAME, "match_id", "false AS arrived"),
                    current,
                )
            FINGERPRINTS.merge(updates, None, self.output_dir)

    def take_in_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch from the landing table."""
        with scratch_folder(self.spark, "batch") as scratch_dir:
            batch = _build_batch(lines, scratch_dir)
            self._take_in_arrivals(batch.stretches.select("file_name"), batch)

    def take_in_files(self) -> None:
        """Ingest new files from the landing folder, and re-ingest modified ones."""
        processed_files = LANDED_FILES.read(self.spark, self.output_dir)
        listed_files = logs_from_folder(self.spark, self.landing_dir).parts
        with scratch_folder(self.spark, "landed") as scratch_dir:
            pending_files = stage(
                listed_files.select(*processed_files.columns).join(
                    processed_files, processed_files.columns, "left_anti"
                ),
                scratch_dir,
            )
            if not pending_files.isEmpty():
                self._take_in_arrivals(pending_files.select("file_name"))
                LANDED_FILES.merge(pending_files, None, self.output_dir)

    def _take_in_arrivals(self, names: DataFrame, batch: _Batch | None = None) -> None:
        fingerprints = FINGERPRINTS.read(self.spark, self.output_dir)
        incoming_logs = names.join(
            fingerprints.selectExpr(_LOG_NAME, "match_id"), "file_name", "left"
        )
        self._take_in(
            incoming_logs.selectExpr("*", "true AS arrived"), fingerprints, batch
        )

    def _touched_logs(
        self, changes: DataFrame, fingerprints: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Return admission records for logs with new data (``arrived``) or a changed admission (``revised``).

        Only logs that share a file name or match id with ``changes`` are re-evaluated. ``changes`` may contain
        several rows for the same log.
        """
        changes, existing_logs = stage(changes, f"{scratch_dir}/news"), LOGS.read(
            self.spark, self.output_dir
        )
        candidates = union_all(
            changes.filter("arrived").select("file_name", "arrived"),
            *(
                existing_logs.join(changes, join_key, "left_semi")
                for join_key in ("file_name", "match_id")
            ),
        )
        agg_exprs = aliased_exprs(
            arrived="count(arrived) > 0", before="max(struct(status, match_id))"
        )
        logs = stage(
            candidates.groupBy("file_name").agg(*agg_exprs), f"{scratch_dir}/logs"
        )
        admission = log_admission(
            logs,
            fingerprints.join(changes, "match_id", "left_semi"),
            f"{scratch_dir}/claims",
        )
        revised_expr = "before.status IS NOT NULL AND before != struct(status, match_id) AS revised"
        affected_logs = (
            admission.join(logs, "file_name")
            .selectExpr("*", revised_expr)
            .filter("arrived OR revised")
        )
        return stage(
            affected_logs.select(*ADMISSION_FIELDS, "revised"), f"{scratch_dir}/touched"
        )

    def _take_in(
        self, changes: DataFrame, fingerprints: DataFrame, batch: _Batch | None = None
    ) -> None:
        with scratch_folder(self.spark, "ingest") as scratch_dir:
            affected_logs = self._touched_logs(changes, fingerprints, scratch_dir)
            if affected_logs.isEmpty():
                return
            loads = (
                self._store_lines(affected_logs, batch, scratch_dir)
                if self.from_table
                else self._store_files(affected_logs)
            )
            matches = load_logged_matches(
                lambda table_name: _filter_by_logs(
                    self.store.table(table_name, loads), affected_logs
                )
            )
            deliver_reports(standard_reports(matches), self.output_dir)
            agg_exprs = aliased_exprs(
                event_rows="count(*)", has_header=f"bool_or(table_name = '{HEADER}')"
            )
            log_stats = (
                _filter_by_logs(self.store.all_rows(loads), affected_logs)
                .groupBy("file_name")
                .agg(*agg_exprs)
            )
            LOGS.merge(
                affected_logs.join(log_stats, "file_name", "left"),
                None,
                self.output_dir,
            )

    def _forget(self, logs: DataFrame) -> None:
        self.store.remove(self.store.sources().join(logs, "file_name", "left_semi"))

    def _store_files(self, affected_logs: DataFrame) -> list[str]:
        self._forget(affected_logs)
        tagged_lines = read_tagged_lines(
            logs_from_folder(self.spark, self.landing_dir), affected_logs
        )
        return [
            self.store.append(
                sift_lines(tagged_lines), build_log_sources(affected_logs)
            )
        ]

    def _store_lines(
        self, affected_logs: DataFrame, batch: _Batch | None, scratch_dir: str
    ) -> list[str]:
        """Append the lines that are not stored yet, and return all loads containing rows of the affected logs."""
        revised_logs = affected_logs.filter("revised")
        if not revised_logs.isEmpty():
            self._forget(revised_logs)
            reloaded_lines = _filter_by_logs(
                read_table(self.spark, self.landing_dir, "event_log"), revised_logs
            )
            batch = _build_batch(
                (
                    reloaded_lines
                    if batch is None
                    else batch.lines.unionByName(reloaded_lines)
                ),
                scratch_dir,
            )
        loads = self.store.loads_of(affected_logs)
        key_columns = ["file_name", "seq"]
        existing_keys = None
        if loads:
            existing_keys = union_all(
                self.store.all_rows(loads).select(*key_columns),
                self.store.quarantine(loads).select(*key_columns),
            )
        new_lines = tag_match_id(
            batch.lines, affected_logs, batch.stretches, existing_keys
        )
        return [
            *loads,
            self.store.append(sift_lines(new_lines), build_log_sources(affected_logs)),
        ]


def incremental_ingest(
    spark: SparkSession, landing_dir: str, archive_dir: str, output_dir: str
) -> DataFrame:
    """Ingest new ``event_log`` rows or log files, and refresh the reports of the affected matches.

    Ingestion is idempotent: lines are deduplicated against the store, so a redelivered line or a micro-batch
    replayed after a restart adds nothing. A log's admission can change: a duplicate is superseded when the
    original's log arrives, and an orphaned log's recording may arrive late. Such logs are re-ingested from the
    landing folder. Removing a recording from the archive does not remove its match. A run reads only the loads
    that contain affected logs.

    Returns all current reports, each with the number of rows stored for its match.
    """
    ingest = _IngestRun(spark, landing_dir, output_dir)
    ingest.store.recover()
    ingest.notice_recordings(archive_dir)
    if ingest.from_table:
        process_available_batches(
            stream_table(spark, landing_dir, "event_log"),
            ingest.take_in_lines,
            output_dir,
            "ingest",
        )
    else:
        ingest.take_in_files()
    row_counts = (
        LOGS.read(spark, output_dir)
        .filter("has_header")
        .select("match_id", "event_rows")
    )
    return read_reports(row_counts, output_dir).join(row_counts, "match_id")
