"""Readers and parsers for decoded logs: JSON Lines files named ``<recording>.jsonl``.

Line DataFrames have the columns ``file_name, seq, line``. Event DataFrames replace ``line`` with ``event_name`` and
the string map ``fields``.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.functions.parsing import (
    parse_json_objects,
    extract_single_object,
    cast_fields,
    try_cast_value,
)
from tickbook.operators.columns import drop_null_columns, drop_zero_columns
from tickbook.operators.joins import lookup, union_all
from tickbook.operators.sizing import WEIGHT_COLUMN, row_bytes_sql, estimate_task_count
from tickbook.schemas import EVENT_FIELDS, HEADER, ROSTER, Fields, to_ddl
from tickbook.session import ensure_parallelism
from tickbook.sources.files import list_folder, read_lines
from tickbook.sources.tables import has_table, read_table
from tickbook.storage import stage

LOG_SUFFIX = ".jsonl"
LINE_COLUMNS = ("file_name", "seq", "line")
RECORDING_NAME = f"left(file_name, length(file_name) - {len(LOG_SUFFIX)})"
TICK = try_cast_value("fields['tick']", "bigint")
# Logs are split into chunks of at most 65,536 lines.
_CHUNK_BITS = 16
_CHUNK_KEYS = ["file_name", "_stretch"]


@dataclass(frozen=True)
class LogSource:
    """A lazily read set of logs. ``parts`` has one row, with a ``file_name``, per log or per chunk of a long log.

    ``read`` expands each of those rows into one row per distinct ``seq, line``, preserving any joined columns.
    """

    parts: DataFrame
    read: Callable[[DataFrame], DataFrame]


def _with_chunk_id(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*columns, f"shiftright(seq, {_CHUNK_BITS}) AS _stretch")


def summarize_log_chunks(lines: DataFrame) -> DataFrame:
    """Return one row per log chunk with its ``first_seq``, ``last_seq`` and estimated size in bytes."""
    chunked_lines = _with_chunk_id(lines, *LINE_COLUMNS)
    agg_exprs = {
        "first_seq": "min(seq)",
        "last_seq": "max(seq)",
        WEIGHT_COLUMN: f"sum({row_bytes_sql(chunked_lines)})",
    }
    return chunked_lines.groupBy(*_CHUNK_KEYS).agg(*aliased_exprs(**agg_exprs))


def _deduplicate_new_lines(
    chunked_lines: DataFrame, chunk_stats: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Deduplicate lines and drop those whose ``file_name`` and ``seq`` are in ``existing_keys``.

    Only keys within a chunk's ``seq`` range can match, which bounds the number of keys without running a count.
    """
    in_range = F.expr(
        "held.file_name = new.file_name AND held._stretch = new._stretch AND seq BETWEEN first_seq AND last_seq"
    )
    candidate_keys = _with_chunk_id(
        existing_keys, "file_name", "seq", "true AS _held"
    ).alias("held")
    candidate_keys = candidate_keys.join(
        chunk_stats.alias("new"), in_range, "left_semi"
    )
    chunk_sizes = chunk_stats.selectExpr(
        f"{WEIGHT_COLUMN} + (last_seq - first_seq + 1) * ({row_bytes_sql(candidate_keys)}) AS {WEIGHT_COLUMN}"
    )
    key_window = (
        "OVER (PARTITION BY file_name, _stretch, seq ORDER BY _held NULLS LAST, line)"
    )
    # Wrapping the line in a struct distinguishes a null line from a missing previous row.
    is_new = f"first(_held) {key_window} IS NULL AND lag(struct(line)) {key_window} IS DISTINCT FROM struct(line)"
    # Avoid an anti join: Spark would push it below this repartition and shuffle the lines a second time.
    return (
        union_all(chunked_lines, candidate_keys)
        .repartition(estimate_task_count(chunk_sizes), *_CHUNK_KEYS)
        .selectExpr("*", f"{is_new} AS _new")
        .filter("_new")
        .select(*chunked_lines.columns)
    )


def logs_from_table(
    lines: DataFrame,
    chunk_stats: DataFrame | None = None,
    existing_keys: DataFrame | None = None,
) -> LogSource:
    """Build a log source from lines that may contain duplicates, using a single shuffle by log chunk.

    The shuffle serves both the deduplication and the join. It keeps a typical match in one partition and spreads a
    very long one over several. The task count scales with the input, so task size stays bounded. Passing the
    materialized output of :func:`summarize_log_chunks` as ``chunk_stats`` also limits the lines to a single scan.
    Lines whose ``file_name`` and ``seq`` are in ``existing_keys`` are dropped in the same shuffle.
    """
    chunked_lines = _with_chunk_id(lines, *LINE_COLUMNS)
    summary = summarize_log_chunks(lines) if chunk_stats is None else chunk_stats

    def read(parts: DataFrame) -> DataFrame:
        if existing_keys is None:
            deduplicated = chunked_lines.repartition(
                estimate_task_count(
                    chunked_lines if chunk_stats is None else chunk_stats
                ),
                *_CHUNK_KEYS,
            ).distinct()
        else:
            deduplicated = _deduplicate_new_lines(chunked_lines, summary, existing_keys)
        # Use a left join: lines compress so well that Spark may pick them as the broadcast side of an inner join.
        return deduplicated.join(parts, _CHUNK_KEYS, "left")

    return LogSource(summary.select(*_CHUNK_KEYS), read)


def logs_from_folder(spark: SparkSession, folder: str) -> LogSource:
    """Build a log source from the non-empty log files directly in a folder. Their lines need no shuffle."""
    files = list_folder(spark, folder).filter(
        f"is_file AND size_bytes > 0 AND endswith(steps[0], '{LOG_SUFFIX}')"
    )
    return LogSource(
        files.selectExpr("steps[0] AS file_name", "* EXCEPT (steps)"),
        partial(read_lines, location=folder),
    )


def find_logs(spark: SparkSession, input_dir: str) -> LogSource:
    """Return a log source for a data folder's ``event_log`` table, falling back to the folder's log files."""
    if has_table(spark, input_dir, "event_log"):
        return logs_from_table(read_table(spark, input_dir, "event_log"))
    return logs_from_folder(spark, input_dir)


def read_log_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw lines from the same source as :func:`find_logs`, without deduplicating them."""
    if has_table(spark, input_dir, "event_log"):
        return read_table(spark, input_dir, "event_log")
    logs = logs_from_folder(spark, input_dir)
    return logs.read(logs.parts).select(*LINE_COLUMNS)


def parse_lines(lines: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """Parse each line as JSON, adding the columns ``fields`` and ``event_name``.

    ``fields`` is null unless the line is a single JSON object, and ``event_name`` is null unless that object names
    an event. Duplicate keys resolve to their last value. With ``only``, the whole line is still validated, but just
    the listed fields are kept, which is faster.
    """
    json_schema = (
        "map<string,string>"
        if only is None
        else f"struct<{to_ddl(dict.fromkeys(['event_name', *only], 'string'))}>"
    )
    # A generator blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
    return (
        lines.selectExpr("*", f"{parse_json_objects('line', json_schema)} AS _objects")
        .selectExpr(
            "* EXCEPT (_objects)",
            f"stack(1, {extract_single_object('_objects', only is None)}) AS fields",
        )
        .selectExpr("*", "nullif(fields['event_name'], '') AS event_name")
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions)


def prefilter_lines(lines: DataFrame, substrings: Iterable[str]) -> DataFrame:
    """Keep lines that contain any of the substrings, so that most lines skip the shuffle and parsing.

    Lines with a backslash are also kept, because a JSON escape could hide a matching name.
    """
    return lines.filter(
        _any_of(
            [F.col("line").contains(substring) for substring in (*substrings, "\\")]
        )
    )


def select_events(
    lines: DataFrame,
    *patterns: str,
    match: str = "exact",
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Select events whose name equals one of the patterns or, with ``match="contains"``, contains one.

    Passing no pattern, or an empty one, selects every event. Duplicate lines are dropped. ``only`` is
    forwarded to :func:`parse_lines`.
    """
    if match not in ("exact", "contains"):
        raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")
    event_name = F.col("event_name")
    predicate = event_name.isNotNull()
    if patterns and all(patterns):
        lines = prefilter_lines(lines, patterns)
        predicate = (
            event_name.isin(*patterns)
            if match == "exact"
            else _any_of([event_name.contains(pattern) for pattern in patterns])
        )
    lines = lines.select(*LINE_COLUMNS)
    if only is None:
        deduplicated = lines.repartition(
            estimate_task_count(lines), "file_name", "seq"
        ).distinct()
        return parse_lines(deduplicated).filter(predicate).drop("line")
    # Deduplicate after parsing here, since a few fields are much smaller to shuffle than the raw line.
    return (
        parse_lines(ensure_parallelism(lines), only)
        .filter(predicate)
        .drop("line")
        .distinct()
    )


def select_events_containing(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return, for each pattern, the events whose name contains it. ``is_exact`` flags exact name matches."""
    return (
        select_events(lines, *patterns, match="contains", only=["tick"])
        .selectExpr("file_name", "seq", "event_name", f"{TICK} AS tick")
        .select(F.explode(F.lit(list(dict.fromkeys(patterns)))).alias("pattern"), "*")
        .filter("contains(event_name, pattern)")
        .selectExpr("*", "event_name = pattern AS is_exact")
    )


def event_table(
    lines: DataFrame, event_name: str, schema: Fields | None = None
) -> DataFrame:
    """Extract one event type as a flat table, cast to ``schema`` or, by default, the event's built-in schema.

    Values that are missing or cannot be cast become null without affecting the rest of the row.
    """
    schema = schema or EVENT_FIELDS[event_name]
    return select_events(lines, event_name, only=schema).selectExpr(
        "file_name", "seq", *cast_fields(schema)
    )


def pruned_event_table(lines: DataFrame, event_name: str) -> DataFrame:
    """Return :func:`event_table` without the fields that are null, zero or false in all logs."""
    typed_events = stage(event_table(lines, event_name))
    pruned = drop_zero_columns(drop_null_columns(typed_events.drop("file_name", "seq")))
    return typed_events.select("file_name", "seq", *pruned.columns)


def first_header(headers: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the header record with the lowest ``seq`` for each key."""
    return headers.groupBy(key).agg(
        *aliased_exprs(**{name: f"min_by({name}, seq)" for name in columns})
    )


def header_table(lines: DataFrame) -> DataFrame:
    """Return the map and server of each log that has a header."""
    return first_header(event_table(lines, HEADER), "file_name", EVENT_FIELDS[HEADER])


def roster_table(lines: DataFrame) -> DataFrame:
    """Return the roster records of all logs, each joined to the map name from its log's header."""
    # Extract both record types in a single scan of the logs.
    records = stage(
        select_events(lines, ROSTER, HEADER, only=[*EVENT_FIELDS[ROSTER], "map_name"])
    )
    headers = records.filter(f"event_name = '{HEADER}'").selectExpr(
        "*", "fields.map_name AS match_map"
    )
    players = records.filter(f"event_name = '{ROSTER}'")
    typed_players = players.selectExpr(
        "file_name", "seq", *cast_fields(EVENT_FIELDS[ROSTER])
    )
    return lookup(
        typed_players, first_header(headers, "file_name", ["match_map"]), ["file_name"]
    )


def select_events_containing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`select_events_containing` with three patterns that each match multiple event types."""
    return select_events_containing(
        read_log_lines(spark, data_dir), ["round_start", "player_connect", "bomb_"]
    )


def death_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the :func:`event_table` of player deaths in a folder's logs."""
    return event_table(read_log_lines(spark, data_dir), "player_death")


def other_death_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the :func:`event_table` of destroyed objects in a folder's logs. Their item ids overflow a bigint."""
    return event_table(read_log_lines(spark, data_dir), "other_death")


def relay_status_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the :func:`pruned_event_table` of broadcast relay status messages, which have several unused counters."""
    return pruned_event_table(read_log_lines(spark, data_dir), "hltv_status")


def header_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`header_table` on a folder's logs."""
    return header_table(read_log_lines(spark, data_dir))


def roster_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`roster_table` on a folder's logs."""
    return roster_table(read_log_lines(spark, data_dir))
