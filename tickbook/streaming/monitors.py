"""Streaming monitors for the ingestion pipeline: fetch queue, decoder output volume and decode backlog.

Sources can deliver duplicate rows, so these streams use stateful deduplication. Log lines are tracked in a bitmap
with one bit per line: 64 consecutive lines share a word, and setting a bit is idempotent. Words are partially
aggregated before the shuffle, so the lines themselves need not be shuffled.
"""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.operators.joins import lookup, salted_lookup, union_all
from tickbook.session import ensure_parallelism
from tickbook.sinks.keyed_table import KeyedTable
from tickbook.sources.logs import LOG_SUFFIX, RECORDING_NAME, parse_lines
from tickbook.sources.recordings import IS_RECORDING, read_archive
from tickbook.sources.tables import read_table, stream_table
from tickbook.storage import new_scratch_path
from tickbook.streaming.runner import upsert_aggregate, roll_up

# Time arithmetic uses epoch microseconds to stay independent of the session time zone.
MICROS_PER_HOUR = 3_600_000_000
# How long before and after its recording was stored a line may arrive and still count as on time.
EARLIEST = MICROS_PER_HOUR
LATEST = 24 * MICROS_PER_HOUR

_BITMAP_WORD_INDEX = "shiftright(seq, 6)"

FETCH_QUEUE = KeyedTable(
    "fetch_queue",
    {
        "server_name": "string",
        "file_name": "string",
        "polls": "bigint",
        "last_listed_at": "timestamp",
        "size_bytes": "bigint",
        "settled": "boolean",
    },
    keys=["file_name", "server_name"],
)
INGEST_VOLUME = KeyedTable(
    "ingest_volume",
    {
        "hour_start": "timestamp",
        "lines": "bigint",
        "invalid_lines": "bigint",
        "logs": "bigint",
    },
    keys=["hour_start"],
)
DECODE_BACKLOG = KeyedTable(
    "decode_backlog",
    {
        "file_name": "string",
        "modified_at": "timestamp",
        "timely_lines": "bigint",
        "first_line_at": "timestamp",
        "overdue": "boolean",
    },
    keys=["file_name"],
    derive={"overdue": "timely_lines = 0"},
)


def _count_distinct_lines(condition: str = "true") -> str:
    return f"bit_count(bit_or(if({condition}, shiftleft(1L, int(seq & 63)), 0)))"


def stream_fetch_queue(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update the ``fetch_queue`` table with the recordings listed on each server but missing from the archive.

    A recording grows while its match is in progress. It is ``settled``, and safe to fetch, once two different polls
    have reported its maximum size.
    """
    listings = stream_table(spark, data_dir, "server_listing").filter(IS_RECORDING)
    # Streaming does not support distinct counts. Add a null-size copy of each row; deduplication leaves one per poll.
    observations = (
        salted_lookup(
            listings, read_archive(spark, data_dir), ["file_name"], "left_anti"
        )
        .selectExpr(
            "server_name",
            "file_name",
            "listed_at",
            "explode(array(size_bytes, NULL)) AS size_bytes",
        )
        .dropDuplicates()
    )
    first_poll_at_max_size = (
        "max(struct(size_bytes, -unix_micros(listed_at), listed_at)).listed_at"
    )
    last_poll_at_max_size = "max(struct(size_bytes, listed_at)).listed_at"
    queue = observations.groupBy("server_name", "file_name").agg(
        *aliased_exprs(
            polls="count_if(size_bytes IS NULL)",
            last_listed_at="max(listed_at)",
            size_bytes="max(size_bytes)",
            settled=f"max(size_bytes) IS NOT NULL AND {first_poll_at_max_size} < {last_poll_at_max_size}",
        )
    )
    return upsert_aggregate(queue, FETCH_QUEUE, output_dir)


def _recount_hours(ledger: DataFrame, changed: DataFrame) -> DataFrame:
    since_micros = changed.selectExpr(
        "coalesce(min(unix_micros(hour_start)), 0)"
    ).first()[0]
    recent = ledger.filter(f"hour_start >= timestamp_micros({since_micros})")
    return (
        lookup(
            recent, changed.select("hour_start").distinct(), ["hour_start"], "left_semi"
        )
        .groupBy("hour_start", "file_name", "word")
        .agg(*aliased_exprs(lines="max(lines)", invalid_lines="max(invalid_lines)"))
        .groupBy("hour_start")
        .agg(
            *sum_columns("lines", "invalid_lines"),
            *aliased_exprs(logs="count(DISTINCT file_name)"),
        )
    )


def stream_ingest_volume(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update the ``ingest_volume`` table with counts of lines, invalid lines and active logs per UTC arrival hour."""
    hour_start = f"timestamp_micros(unix_micros(landed_at) - pmod(unix_micros(landed_at), {MICROS_PER_HOUR}))"
    lines = ensure_parallelism(
        stream_table(spark, data_dir, "event_log"),
        read_table(spark, data_dir, "event_log"),
    )
    partial_counts = (
        parse_lines(lines, only=[])
        .groupBy(
            *aliased_exprs(hour_start=hour_start, word=_BITMAP_WORD_INDEX), "file_name"
        )
        .agg(
            *aliased_exprs(
                lines=_count_distinct_lines(),
                invalid_lines=_count_distinct_lines("event_name IS NULL"),
            )
        )
    )
    return roll_up(
        partial_counts,
        ["hour_start", "file_name", "word"],
        _recount_hours,
        INGEST_VOLUME,
        output_dir,
    )


def _recount_recordings(ledger: DataFrame, changed: DataFrame) -> DataFrame:
    # Recordings modified before this cutoff are not new and cannot have gained an on-time line.
    cutoff_expr = (
        f"coalesce(unix_micros(modified_at), unix_micros(landed_at) - {LATEST})"
    )
    since_micros = changed.selectExpr(f"coalesce(min({cutoff_expr}), 0)").first()[0]
    recordings = (
        ledger.filter(f"modified_at >= timestamp_micros({since_micros})")
        .select("file_name", "modified_at")
        .join(changed.select("file_name").distinct(), "file_name", "left_semi")
    )
    on_time_counts = (
        ledger.filter(f"landed_at >= timestamp_micros({since_micros - EARLIEST})")
        .drop("modified_at")
        .transform(lookup, recordings, ["file_name"], "inner")
        .filter(
            f"unix_micros(landed_at) - unix_micros(modified_at) BETWEEN {-EARLIEST} AND {LATEST}"
        )
        .groupBy(*recordings.columns, "landed_at", "word")
        .agg(*aliased_exprs(lines="max(lines)"))
    )
    return (
        union_all(recordings, on_time_counts)
        .groupBy(*recordings.columns)
        .agg(
            *aliased_exprs(
                timely_lines="coalesce(sum(lines), 0)", first_line_at="min(landed_at)"
            )
        )
    )


def stream_decode_backlog(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update the ``decode_backlog`` table with the number of on-time log lines for each recording.

    A line is on time if it arrives between one hour before and one day after the recording was stored. A recording
    with no such lines is ``overdue``. Either stream may be ahead of the other. A stream-stream join without a
    watermark would keep every line in state indefinitely, so both streams are aggregated before they are joined.
    """
    recordings = stream_table(spark, data_dir, "recordings").select(
        "file_name", "modified_at"
    )
    lines = (
        stream_table(spark, data_dir, "event_log")
        .filter(f"endswith(file_name, '{LOG_SUFFIX}')")
        .selectExpr(f"{RECORDING_NAME} AS file_name", "seq", "landed_at")
    )
    partial_counts = (
        union_all(recordings, lines)
        .filter(IS_RECORDING)
        .groupBy(
            "file_name",
            "modified_at",
            "landed_at",
            *aliased_exprs(word=_BITMAP_WORD_INDEX),
        )
        .agg(*aliased_exprs(lines=_count_distinct_lines()))
    )
    group_keys = ["file_name", "modified_at", "landed_at", "word"]
    return roll_up(
        partial_counts, group_keys, _recount_recordings, DECODE_BACKLOG, output_dir
    )


def stream_fetch_queue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stream_fetch_queue`, writing to a new scratch folder."""
    return stream_fetch_queue(spark, data_dir, new_scratch_path(spark, "queue"))


def stream_ingest_volume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stream_ingest_volume`, writing to a new scratch folder."""
    return stream_ingest_volume(spark, data_dir, new_scratch_path(spark, "volume"))


def stream_decode_backlog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stream_decode_backlog`, writing to a new scratch folder."""
    return stream_decode_backlog(spark, data_dir, new_scratch_path(spark, "backlog"))
