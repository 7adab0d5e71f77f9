"""Check that larger inputs increase partition count rather than partition size, using synthetic logs and hits."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    event,
    append_tables,
    make_recording_tables,
)
from tickbook import catalog
from tickbook.analytics import damage, profiles
from tickbook.operators import sizing
from tickbook.plans import extract, upsert
from tickbook.schemas import EVENTS_BY_TABLE, MATCH_START
from tickbook.streaming import ingest

MAX_PARTITION_ROWS = 400


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 24 * 1024)


@pytest.fixture(scope="module")
def many_logs():
    lines = [event("round_end", tick=tick, winner=2) for tick in range(9)] + [
        event("parse_header", map_name="dunes")
    ]
    logs = [
        make_recording_tables(f"{index}.dem", b"%d" % index, lines)
        for index in range(300)
    ]
    return {
        name: [row for log in logs for row in log[name]]
        for name in ("recordings", "event_log")
    }


def largest_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def spy_on_partition_sizes(monkeypatch, module, func_name):
    """Patch a function and return a list that records the row count of its largest input partition on each call."""
    original_func = getattr(module, func_name)
    sizes = []

    def spy(df, *args):
        sizes.append(largest_partition_size(df))
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return sizes


def assert_small_partitions(spark, query_name, data_dir, sizes):
    assert_matches_sql(
        catalog.discover_queries()[query_name](spark, data_dir), query_name, data_dir
    )
    assert 0 < max(sizes) < MAX_PARTITION_ROWS


def test_upsert_limits_partition_size(spark, many_logs, tmp_path, monkeypatch):
    sizes = spy_on_partition_sizes(monkeypatch, upsert, "sift_lines")
    append_tables(tmp_path, **dict.fromkeys(EVENTS_BY_TABLE, ()))
    assert_small_partitions(
        spark, "match_upsert", append_tables(tmp_path, **many_logs), sizes
    )


def test_ingest_deduplication_limits_partition_size(
    spark, many_logs, tmp_path, monkeypatch
):
    sizes = spy_on_partition_sizes(monkeypatch, ingest, "sift_lines")
    data_dir = append_tables(tmp_path, recordings=many_logs["recordings"])
    for lines in (many_logs["event_log"][::2], many_logs["event_log"]):
        reports = ingest.incremental_ingest(
            spark, append_tables(tmp_path, event_log=lines), data_dir, f"{tmp_path}/out"
        )
    assert reports.groupBy("event_rows").count().collect() == [(10, 900)]
    assert len(sizes) == 2 and max(sizes) < MAX_PARTITION_ROWS


def test_event_table_extraction_limits_partition_size(
    spark, many_logs, tmp_path, monkeypatch
):
    sizes = spy_on_partition_sizes(monkeypatch, extract, "sift_lines")
    assert_small_partitions(
        spark, "extract_event_tables", append_tables(tmp_path, **many_logs), sizes
    )


def test_logs_to_reports_limits_partition_size(spark, many_logs, tmp_path, monkeypatch):
    sizes = spy_on_partition_sizes(monkeypatch, extract, "sift_lines")
    reports = catalog.discover_queries()["logs_to_reports"](
        spark, append_tables(tmp_path, **many_logs)
    )
    assert reports.groupBy("match_map").count().collect() == [("dunes", 900)]
    assert 0 < max(sizes) < MAX_PARTITION_ROWS


def test_burst_merging_limits_partition_size(spark):
    key_exprs = (
        "'m' AS match_id",
        "id % 1500 + 2 AS attacker_steamid",
        "1L AS player_steamid",
    )
    hits = spark.range(3000).selectExpr(
        *key_exprs, "id + 1 AS tick", "10L AS dmg_health"
    )
    markers = spark.createDataFrame(
        [("m", MATCH_START, 0)], "match_id string, event_name string, tick bigint"
    )
    bursts = damage.engagements(hits, hits.filter("tick > 1500"), markers)
    assert sorted(bursts.groupBy("hits", "fatal").count().collect()) == [
        (1, False, 1500),
        (1, True, 1500),
    ]
    assert largest_partition_size(bursts) < MAX_PARTITION_ROWS


def test_field_profiling_limits_partition_size(spark, many_logs, tmp_path, monkeypatch):
    sizes = spy_on_partition_sizes(monkeypatch, profiles, "field_verdicts")
    assert_small_partitions(
        spark,
        "event_field_profile",
        append_tables(tmp_path, event_log=many_logs["event_log"] * 2),
        sizes,
    )


def test_csv_export_limits_partition_size(spark, many_logs, tmp_path, monkeypatch):
    sizes = spy_on_partition_sizes(monkeypatch, extract, "sift_lines")
    export_summary = extract.export_match_csv(
        spark, append_tables(tmp_path, **many_logs), f"{tmp_path}/out"
    )
    assert sorted(export_summary.groupBy("row_count").count().collect()) == [
        (1, 300),
        (9, 300),
    ]
    assert 0 < max(sizes) < MAX_PARTITION_ROWS
