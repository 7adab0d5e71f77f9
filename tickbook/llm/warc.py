"""Write pages to WARC archives and read them back, reassembling segmented records."""

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.llm.blocks import BLOCK_BYTES, SMALL_BATCH_CONF, arrow_schema
from tickbook.llm.corpus import read_table, settled
from tickbook.llm.warc_format import (
    WarcFormatError,
    format_record,
    format_response,
    parse_records,
    parse_response,
)
from tickbook.operators.joins import lookup, union_all
from tickbook.session import temporary_settings, ensure_parallelism
from tickbook.sources.files import open_location, replacing
from tickbook.storage import make_new_folder, scratch_folder

# Larger records would not fit in a row. They are flagged as too long, but read_segments still returns their segments.
MAX_RECORD_BYTES = 2**30

_SEGMENT_SCHEMA = (
    "archive string, ordinal bigint, headers map<string, string>, block binary"
)
_RECORD_SCHEMA = (
    "headers map<string, string>, block binary, n_segments bigint, problem string"
)
_HEADER_BYTES = 1024


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds, in bytes, for HTTP chunking, record segmentation and deduplication via revisit records."""

    chunk_bytes: int = 4 * 1024
    segment_bytes: int = 16 * 1024
    min_revisit_bytes: int = 1000
    gzip_level: int = 1


def _make_record_id(capture_id: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture_id}/{segment_number}').urn}>"


def _format_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    """Serialize a page as a revisit record, a single response record or a segmented response record."""
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
    }
    response_headers = common_headers | {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["capture"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(page['payload']).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        response_headers["WARC-Page-ID"] = page["page_id"]
    if page["original"] not in (None, page["capture"]):
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(page["original"]),
        }
        yield format_record(response_headers | revisit_headers, b"")
        return
    block = format_response(page["payload"], layout.chunk_bytes)
    head, *rest = (
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    )
    yield format_record(
        response_headers | ({"WARC-Segment-Number": 1} if rest else {}), head
    )
    for segment_number, segment in enumerate(rest, 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(page["capture"], segment_number),
            "WARC-Segment-Origin-ID": response_headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
        }
        last_segment_headers = (
            {"WARC-Segment-Total-Length": len(block)}
            if segment_number > len(rest)
            else {}
        )
        yield format_record(
            common_headers | continuation_headers | last_segment_headers, segment
        )


def write_archives(
    pages: DataFrame, location: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write ``page_id, url, html`` to ``*.warc.gz`` files in a new directory, one file per task.

    Identical payloads of at least ``layout.min_revisit_bytes`` are deduplicated: the page with the largest ID is
    stored and the others become revisit records. Null IDs sort lowest, and ties are broken by a hash of the URL.
    Null HTML is written as empty and a null URL as ``about:blank``. Rows that match on all three columns are
    treated as one capture and share a record ID.
    """
    spark = pages.sparkSession
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    output_dir = make_new_folder(spark, location)
    captures = (
        pages.selectExpr(
            "page_id", "url", "cast(coalesce(html, '') AS binary) AS payload"
        )
        .withColumn("content", F.sha2("payload", 256))
        .withColumn(
            "capture", F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        if first_row := next(rows, None):
            file_system, folder = open_location(output_dir)
            with replacing(
                file_system,
                f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz",
            ) as archive:
                for record in (
                    rec
                    for page in chain([first_row], rows)
                    for rec in _format_page_records(page, layout, date)
                ):
                    archive.write(gzip.compress(record, layout.gzip_level, mtime=0))
        yield from ()

    with scratch_folder(spark, "originals") as scratch_dir:
        payload_groups = captures.filter(
            F.length("payload") >= layout.min_revisit_bytes
        ).groupBy("content")
        payload_groups = payload_groups.agg(
            *aliased_exprs(
                copies="count(*)", original="max(struct(page_id, capture)).capture"
            )
        )
        originals = settled(
            payload_groups.filter("copies > 1").drop("copies"), scratch_dir
        )
        output_df = lookup(captures, originals, ["content"]).drop("content")
        with temporary_settings(spark, SMALL_BATCH_CONF):
            output_df.mapInArrow(write_partition, "written boolean").write.format(
                "noop"
            ).mode("append").save()


def _read_archive_rows(file: dict) -> Iterator[dict]:
    archive = file["path"]
    file_system, path = open_location(archive)
    with io.BufferedReader(file_system.open_input_file(path), BLOCK_BYTES) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb") if archive.endswith(".gz") else raw
        )
        try:
            for ordinal, (headers, block) in enumerate(parse_records(stream)):
                yield {
                    "archive": archive,
                    "ordinal": ordinal,
                    "headers": headers,
                    "block": block,
                }
        except (WarcFormatError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {
                "archive": archive,
                "headers": {},
                "problem": f"damaged archive {path.rpartition('/')[2]}",
            }


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each row and emit the flattened results in size-bounded batches."""
    schema = arrow_schema(ddl)

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in func(row)
        ):
            records.append(record)
            buffered_bytes += len(record.get("block") or b"") + _HEADER_BYTES
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return df.mapInArrow(flat_map_partition, ddl)


def _list_archives(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(location)
        .select("path")
    )


def _is_segment(record: dict) -> bool:
    return "warc-segment-number" in record["headers"]


def read_segments(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw segments of all segmented records in a directory of archives."""
    return _flat_map(
        _list_archives(spark, location),
        lambda file: filter(_is_segment, _read_archive_rows(file)),
        _SEGMENT_SCHEMA,
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct ``segment`` with its ``origin``, ``number`` and declared ``total`` length."""
    columns = aliased_exprs(
        origin="coalesce(headers['warc-segment-origin-id'], headers['warc-record-id'], place)",
        number="try_cast(headers['warc-segment-number'] AS bigint)",
        total="try_cast(headers['warc-segment-total-length'] AS bigint)",
        content="sha2(block, 256)",
        # A struct prevents column pruning, so validation and reassembly reuse one shuffle instead of rescanning files.
        segment="struct(headers, block)",
    )
    with_position = segments.withColumn("place", F.concat_ws("#", "archive", "ordinal"))
    return with_position.select(*columns).dropDuplicates(
        ["origin", "number", "total", "content"]
    )


def reassemble_segments(
    segments: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Reassemble segments, in any order and from any file, into ``headers, block, n_segments, problem`` records.

    Duplicate segments are dropped. A record gets a ``problem`` and a null block if its segments are not numbered
    1 to n, or if their lengths do not sum to the total declared in the last segment.

    Records are validated with partial aggregates, and only valid ones are concatenated. No task therefore holds
    more than ``max_record_bytes`` for one origin, however many segments reference it.
    """
    deduplicated = _deduplicate_segments(segments)
    summary_aggs = aliased_exprs(
        headers="min_by(segment.headers, struct(number, content))",
        n_segments="count(*)",
    )
    problem_expr = f"""
        CASE WHEN count(number) > count(DISTINCT number) THEN 'conflicting segments'
             WHEN count(number) < count(*) OR min(number) != 1 OR max(number) != count(*)
                  OR max_by(total, number) IS NULL THEN 'missing segments'
             WHEN max_by(total, number) != sum(length(segment.block)) THEN 'wrong total length'
             WHEN sum(length(segment.block)) > {max_record_bytes} THEN 'too long' END"""
    invalid_records = (
        deduplicated.groupBy("origin")
        .agg(*summary_aggs, *aliased_exprs(problem=problem_expr))
        .filter("problem IS NOT NULL")
    )
    # Avoid an anti join, which would be pushed below the shuffle that both sides share.
    valid_segments = lookup(
        deduplicated, invalid_records.select("origin", "problem"), ["origin"]
    ).filter("problem IS NULL")
    concat_aggs = aliased_exprs(
        block="listagg(segment.block) WITHIN GROUP (ORDER BY number)"
    )
    reassembled = valid_segments.groupBy("origin").agg(*summary_aggs, *concat_aggs)
    return union_all(reassembled, invalid_records).select(
        "headers", "block", "n_segments", "problem"
    )


def _extract_payload(record: dict) -> dict:
    """Return a complete record with its block replaced by its payload."""
    headers = dict(record["headers"])
    record_type = headers.get("warc-type")
    content_type = headers.get("content-type", "")
    if record.get("problem") or record_type == "revisit":
        return record | {"block": None}
    if record_type != "response" or not content_type.lower().startswith(
        "application/http"
    ):
        return record
    try:
        return record | {"block": parse_response(record["block"])}
    except WarcFormatError:
        return record | {"block": None, "problem": "broken HTTP framing"}


def _read_unsegmented_records(file: dict) -> Iterator[dict]:
    return (
        _extract_payload(record) | {"n_segments": 1}
        for record in _read_archive_rows(file)
        if not _is_segment(record)
    )


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read logical records from a directory's ``*.warc`` and ``*.warc.gz`` files, reporting errors in ``problem``.

    ``payload`` is the transfer-decoded body for HTTP responses, null for revisits and invalid records, and the raw
    block otherwise. Content encodings are not decoded. Files are streamed, and only segmented records are shuffled.
    A truncated or corrupt file yields the records before the error, followed by a row reporting it. A directory
    with no archives yields no rows.
    """
    unsegmented = _flat_map(
        _list_archives(spark, location), _read_unsegmented_records, _RECORD_SCHEMA
    )
    reassembled = _flat_map(
        reassemble_segments(read_segments(spark, location)),
        lambda record: [_extract_payload(record)],
        _RECORD_SCHEMA,
    )
    fields = aliased_exprs(
        record_id="headers['warc-record-id']",
        record_type="headers['warc-type']",
        url="headers['warc-target-uri']",
        page_id="try_cast(headers['warc-page-id'] AS bigint)",
        original_id="if(headers['warc-type'] = 'revisit', headers['warc-refers-to'], NULL)",
        payload="block",
    )
    return unsegmented.union(reassembled).select(
        *fields, "problem", "n_segments", "headers"
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill the given columns of revisit records, such as ``payload``, from the responses they reference.

    The response's page ID is added as ``refers_to``. Records are deduplicated by ID. A revisit with no matching
    response keeps its nulls.
    """
    null_id_records = records.filter("record_id IS NULL")
    records = (
        records.filter("record_id IS NOT NULL")
        .dropDuplicates(["record_id"])
        .union(null_id_records)
    )
    responses = records.filter("record_type = 'response'").select(
        *aliased_exprs(original_id="record_id", refers_to="page_id"),
        F.struct(*columns).alias("original"),
    )
    fill_exprs = {
        column: F.coalesce(F.col("original")[column], column) for column in columns
    }
    revisits = lookup(
        records.filter("original_id IS NOT NULL"), responses, ["original_id"]
    ).withColumns(fill_exprs)
    return records.filter("original_id IS NULL").unionByName(
        revisits.drop("original"), allowMissingColumns=True
    )


def warc_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and report each page's payload size and SHA-1."""
    digests = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    pages = ensure_parallelism(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    with scratch_folder(spark, "archives") as scratch_dir:
        write_archives(pages, f"{scratch_dir}/archives")
        records = (
            read_archives(spark, f"{scratch_dir}/archives")
            .withColumns(digests)
            .drop("payload", "headers", "url")
        )
        resolved = resolve_revisits(
            settled(records, f"{scratch_dir}/records"), *digests
        )
        return settled(
            resolved.select(
                "page_id", *digests, "record_type", "refers_to", "n_segments", "problem"
            )
        )
