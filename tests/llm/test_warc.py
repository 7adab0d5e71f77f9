"""Test WARC archives with round trips and hand-built records. The malformed records are synthetic."""

import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import write_corpus, generate_text, sample, table
from tests.support import assert_rows_equal
from tickbook.llm import warc
from tickbook.llm.warc_format import WarcFormatError, format_response, parse_response

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=x\r\nWiki\r\nB\r\npedia\r\n0\r\n!\r\n0\r\nExpires: never\r\n\r\n"
)


def segment(origin_id, segment_number, block, total=None):
    response_prefix = "WARC-Type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\nWARC-Record-ID"
    header_lines = (
        f"{response_prefix}: <{origin_id}>"
        if segment_number == 1
        else f"WARC-Type: continuation\r\nwarc-segment-origin-id: <{origin_id}>"
    )
    header_lines += f"\r\nWARC-Segment-Total-Length: {total}" if total else ""
    header = f"WARC/1.0\r\n{header_lines}\r\nWARC-Segment-Number: {segment_number}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_segments(origin_id, message=CHUNKED_RESPONSE, total=len(CHUNKED_RESPONSE)):
    *blocks, last_block = (
        message[start : start + 8] for start in range(0, len(message), 8)
    )
    return [
        *(
            segment(origin_id, *numbered_block)
            for numbered_block in enumerate(blocks, 1)
        ),
        segment(origin_id, len(blocks) + 1, last_block, total),
    ]


@settings(deadline=None, database=None)
@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunked_framing_round_trip(payload, chunk_bytes):
    assert parse_response(format_response(payload, chunk_bytes)) == payload


@pytest.mark.parametrize(
    "body",
    [b"", b"4\r\nWiki\r\n", b"9\r\nWiki\r\n0\r\n\r\n", b"-4\r\n", b"f" * 40 + b"\r\n"],
)
def test_malformed_chunks_raise_format_error(body):
    with pytest.raises(WarcFormatError):
        parse_response(CHUNKED_HEADERS + body)


def test_segments_are_ordered_by_number_across_files_and_validated(spark, tmp_path):
    valid_segments = make_segments("whole")
    gap_segments = make_segments("gap")
    invalid_segments = [
        *gap_segments[:2],
        *gap_segments[3:],
        *make_segments("unfinished")[:-1],
        *make_segments("headless")[1:],
        *make_segments("long", total=7),
    ]
    invalid_segments += [
        *make_segments("twice"),
        segment("twice", 2, b"another!"),
        *make_segments("cut", CHUNKED_RESPONSE[:70], 70),
    ]
    assert len(valid_segments) > 10
    (tmp_path / "a b%.warc").write_bytes(
        b"".join(valid_segments[::-2] + invalid_segments + valid_segments[:3])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_segments[-2::-2]))
    )
    (tmp_path / "notes.txt").write_text("no archive")
    expected = [
        ("<whole>", b"Wikipedia\r\n0\r\n!", None),
        ("<gap>", None, "missing segments"),
        ("<unfinished>", None, "missing segments"),
        (None, None, "missing segments"),
        ("<long>", None, "wrong total length"),
        ("<twice>", None, "conflicting segments"),
        ("<cut>", None, "broken HTTP framing"),
    ]
    assert_rows_equal(
        warc.read_archives(spark, str(tmp_path)).select(
            "record_id", "payload", "problem"
        ),
        expected,
    )
    size_limited_df = warc.reassemble_segments(
        warc.read_segments(spark, str(tmp_path)), max_record_bytes=80
    )
    assert_rows_equal(
        size_limited_df.filter("problem = 'too long'").selectExpr(
            "headers['warc-record-id']"
        ),
        [("<whole>",)],
    )


def test_oversized_record_is_rejected_without_being_materialized(spark, tmp_path):
    oversized_segments = make_segments("endless", bytes(80_000), 80_000)
    for index in range(4):
        (tmp_path / f"{index}.warc").write_bytes(
            b"".join(oversized_segments[index::4] + make_segments("whole"))
        )
    records_df = warc.reassemble_segments(
        warc.read_segments(spark, str(tmp_path)), max_record_bytes=1000
    )
    actual = [
        (row.headers["warc-record-id"], row.block, row.n_segments, row.problem)
        for row in records_df.collect()
    ]
    assert_rows_equal(
        actual,
        [
            ("<endless>", None, 10_000, "too long"),
            ("<whole>", CHUNKED_RESPONSE, len(make_segments("whole")), None),
        ],
    )
    plan = (
        records_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert "Window" not in plan and plan.count("MapInArrow") == 1


def test_corrupt_archive_returns_records_before_corruption(spark, tmp_path):
    record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\nsome text\r\n\r\n"
    )
    (tmp_path / "a.warc").write_bytes(record + record[:-8])
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:20]
    )
    (tmp_path / "c.warc.gz").write_bytes(b"not compressed")
    error_rows = [
        (None, f"damaged archive {name}")
        for name in ("a.warc", "b.warc.gz", "c.warc.gz")
    ]
    actual = warc.read_archives(spark, str(tmp_path)).select("payload", "problem")
    assert_rows_equal(actual, [(b"some text", None), (b"some text", None), *error_rows])


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    duplicate_text = generate_text(1, 400)
    adversarial_text = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00🙂" * 9
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/b c\r\nWARC-Type: é", adversarial_text),
        (4, "u", generate_text(2, 20_000)),
    ]
    rows += [
        (None, "u", duplicate_text),
        (5, "u", duplicate_text),
        (5, "v", duplicate_text),
        (6, "u", "one"),
        (6, "u", "two"),
    ]
    layout = warc.ArchiveLayout(chunk_bytes=7, segment_bytes=150)
    warc.write_archives(
        table(spark, rows + rows[2:4], "pages"), f"{tmp_path}/out", layout
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/out"), "payload"
    ).collect()
    assert_rows_equal(
        [(row.page_id, row.payload) for row in records],
        [(row[0], (row[2] or "").encode()) for row in rows],
    )
    assert_rows_equal(
        [
            (row.page_id, row.refers_to)
            for row in records
            if row.record_type == "revisit"
        ],
        [(None, 5), (5, 5)],
    )
    assert {"about:blank", "http://a/b%20c%0D%0AWARC-Type:%20%C3%A9"} < {
        row.url for row in records
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, [], "pages"), f"{tmp_path}/out")


def test_sample_pages_round_trip_with_duplicates_around_revisit_threshold(
    spark, tmp_path
):
    duplicates = (
        ["é" * 500] * 40 + ["x" * 999] * 2 + [None, ""] + [generate_text(3, 9000)] * 2
    )
    rows = sample("pages") + [
        (page_id, "u", html) for page_id, html in enumerate(duplicates, 10_000)
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if max_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    result = warc.warc_round_trip_query(spark, write_corpus(tmp_path, pages=rows))
    assert_rows_equal(result.drop("n_segments", "problem"), expected)
    assert result.selectExpr("max(n_segments) > 2", "count(problem)").first() == (
        True,
        0,
    )
