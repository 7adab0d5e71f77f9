"""Check that streaming results match batch results regardless of input batching, restarts and replays."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.by_hand import reports_from_logs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    event,
    append_tables,
    make_recording_tables,
    compute_match_id,
    table,
)
from tickbook.plans.extract import open_log_store
from tickbook.session import temporary_settings
from tickbook.sinks import keyed_table
from tickbook.sinks.keyed_table import COMPACTION_THRESHOLD, KeyedTable, sum_combiner
from tickbook.storage import get_shared_folder, write_note
from tickbook.streaming import ingest, monitors, statistics

SUMS_TABLE = KeyedTable(
    "sums", {"id": "bigint", "total": "bigint"}, ["id"], sum_combiner("total")
)
STREAMS = [
    (statistics.stream_scoreboard, ["player_death"]),
    (statistics.stream_career_damage, ["player_hurt"]),
    (statistics.stream_match_score, ["round_end"]),
    (statistics.stream_player_directory, ["parse_players"]),
    (monitors.stream_fetch_queue, ["server_listing"]),
    (monitors.stream_ingest_volume, ["event_log"]),
    (monitors.stream_decode_backlog, ["event_log", "recordings"]),
]


def fail_after(func):
    def wrapper(*args):
        func(*args)
        raise OSError("stopped")

    return wrapper


def get_file_mtimes(directory: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if "_checkpoints" not in path.parts
    }


@pytest.mark.parametrize(("job", "streamed"), STREAMS)
def test_stream_recovers_from_failure_before_commit(
    spark, odd_rows, tmp_path, monkeypatch, job, streamed
):
    data_dir = append_tables(
        tmp_path,
        **{name: rows for name, rows in odd_rows.items() if name not in streamed},
    )
    output_dir = f"{tmp_path}/out"
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        for batch_index in range(3):
            append_tables(
                tmp_path, **{name: odd_rows[name][batch_index::3] for name in streamed}
            )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(KeyedTable, "merge", fail_after(KeyedTable.merge))
                    job(spark, data_dir, output_dir)
            else:
                result = job(spark, data_dir, output_dir)
        assert_matches_sql(result, job.__name__, data_dir)


def test_merge_limits_write_amplification_and_compacts_small_batches(spark, tmp_path):
    SUMS_TABLE.merge(
        spark.range(100_000).selectExpr("id", "1L AS total"), 0, str(tmp_path)
    )
    large_part_mtimes = get_file_mtimes(tmp_path / "sums" / "part-0")
    for batch_id in range(1, 15):
        files_before = set(tmp_path.rglob("*.parquet"))
        SUMS_TABLE.merge(
            spark.range(99_900, 100_100, 1, 1).selectExpr("id", "2L AS total"),
            batch_id,
            str(tmp_path),
        )
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in set(tmp_path.rglob("*.parquet")) - files_before
            )
            <= 2 * 200
        )

    assert get_file_mtimes(tmp_path / "sums" / "part-0") == large_part_mtimes
    assert len(list(tmp_path.glob("sums/part-*"))) <= COMPACTION_THRESHOLD + 2
    assert_rows_equal(
        SUMS_TABLE.read(spark, str(tmp_path)).groupBy("total").count(),
        [(1, 99_900), (29, 100), (28, 100)],
    )


@pytest.mark.parametrize("commits_before_the_stop", [0, 1])
def test_merge_recovers_from_partial_batch_or_compaction_commit(
    spark, tmp_path, monkeypatch, commits_before_the_stop
):
    batch_df = spark.range(0, 3, 1, 1).selectExpr("id", "1L AS total")
    commit_counter = count()
    for batch_id in range(COMPACTION_THRESHOLD - 1):
        SUMS_TABLE.merge(batch_df, batch_id, str(tmp_path))

    def inject_partial_write(session, path, text):
        if next(commit_counter) == commits_before_the_stop:
            fail_after(write_note)(session, path, text[:20])
        write_note(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(keyed_table, "write_note", inject_partial_write)
        SUMS_TABLE.merge(batch_df, COMPACTION_THRESHOLD - 1, str(tmp_path))
    for batch_id in (
        COMPACTION_THRESHOLD - 1,
        COMPACTION_THRESHOLD,
        COMPACTION_THRESHOLD,
    ):
        SUMS_TABLE.merge(batch_df, batch_id, str(tmp_path))
    assert_rows_equal(
        SUMS_TABLE.read(spark, str(tmp_path)),
        [(key, COMPACTION_THRESHOLD + 1) for key in range(3)],
    )


def test_incremental_ingest_matches_batch_job(
    spark, odd_rows, odd_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"

    def run_ingest(lines):
        return ingest.incremental_ingest(
            spark, append_tables(tmp_path, event_log=lines), odd_dir, str(output_dir)
        )

    # A duplicate recording's log is accepted first and must be superseded when the original's log arrives.
    original_lines = [row for row in odd_rows["event_log"] if row[0].startswith("cup")]
    other_lines = [row for row in odd_rows["event_log"] if not row[0].startswith("cup")]
    run_ingest(other_lines[::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(ingest, "deliver_reports", fail_after(lambda *_: None))
        run_ingest(other_lines[1::2] + other_lines[:50] + original_lines)
    expected = reports_from_logs(odd_dir)
    assert_rows_equal(
        ingest.incremental_ingest(spark, str(tmp_path), odd_dir, str(output_dir)),
        expected,
    )

    store = open_log_store(spark, str(output_dir))
    stored_keys = (
        store.all_rows()
        .select("file_name", "seq")
        .union(store.quarantine().select("file_name", "seq"))
    )
    assert_rows_equal(stored_keys, {row[:2] for row in odd_rows["event_log"]})

    mtimes_before = get_file_mtimes(output_dir)
    assert_rows_equal(
        ingest.incremental_ingest(spark, str(tmp_path), odd_dir, str(output_dir)),
        expected,
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_ingest_resolves_orphan_log_without_rewriting_unaffected_reports(
    spark, tmp_path
):
    def run_ingest():
        reports = ingest.incremental_ingest(
            spark, str(tmp_path), str(tmp_path), f"{tmp_path}/out"
        )
        return reports.filter("report = 'scoreboard'").select("match_id", "event_rows")

    late_tables = make_recording_tables(
        "late.dem", b"late", [event("parse_header"), event("round_end")]
    )
    append_tables(
        tmp_path, **make_recording_tables("a.dem", b"a", [event("parse_header")])
    )
    append_tables(tmp_path, event_log=late_tables["event_log"][:1])
    assert_rows_equal(run_ingest(), [(compute_match_id(b"a"), 1)])

    mtimes_before = get_file_mtimes(tmp_path / "out" / "reports" / "scoreboard")
    append_tables(
        tmp_path,
        recordings=late_tables["recordings"],
        event_log=late_tables["event_log"][1:],
    )
    assert_rows_equal(
        run_ingest(), [(compute_match_id(b"a"), 1), (compute_match_id(b"late"), 2)]
    )
    assert (
        mtimes_before.items()
        < get_file_mtimes(tmp_path / "out" / "reports" / "scoreboard").items()
    )


def get_ingested_event_counts(spark, data_dir):
    reports = ingest.incremental_ingest(
        spark, str(data_dir), str(data_dir), f"{data_dir}/out"
    )
    return dict(
        reports.filter("report = 'scoreboard'")
        .select("match_id", "event_rows")
        .collect()
    )


def test_ingest_resolves_orphan_log_without_new_lines_or_reading_other_matches(
    spark, tmp_path
):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    staging_dirs_before = set(shared_dir.glob("tickbook-*"))
    append_tables(
        tmp_path,
        **make_recording_tables(
            "a.dem", b"a", [event("parse_header"), event("round_end"), "junk"]
        ),
    )
    assert get_ingested_event_counts(spark, tmp_path) == {compute_match_id(b"a"): 2}
    for path in (
        *tmp_path.glob("out/tables/*/*/*.parquet"),
        *tmp_path.glob("out/quarantine/*/*.parquet"),
    ):
        path.write_bytes(b"spoilt on purpose, so that reading it fails")

    late_tables = make_recording_tables("late.dem", b"late", [event("parse_header")])
    append_tables(tmp_path, event_log=late_tables["event_log"])
    assert get_ingested_event_counts(spark, tmp_path) == {compute_match_id(b"a"): 2}
    append_tables(tmp_path, recordings=late_tables["recordings"])
    assert get_ingested_event_counts(spark, tmp_path) == {
        compute_match_id(b"a"): 2,
        compute_match_id(b"late"): 1,
    }
    assert set(shared_dir.glob("tickbook-*")) == staging_dirs_before


def test_ingest_reads_each_batch_twice_and_shuffles_once(
    spark, tmp_path, monkeypatch, capsys
):
    # The log is synthetic test data.
    log = make_recording_tables(
        "a.dem",
        b"a",
        [event("parse_header"), *(event("round_end", tick=tick) for tick in range(9))],
    )
    ingest_run = ingest._IngestRun(
        spark, append_tables(tmp_path, **log), f"{tmp_path}/out"
    )
    ingest_run.notice_recordings(str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    original_sift_lines = ingest.sift_lines

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_on_plan(tagged_df):
        tagged_df.explain()
        return original_sift_lines(tagged_df)

    monkeypatch.setattr(ingest, "sift_lines", spy_on_plan)
    for batch_id, rows in enumerate([log["event_log"][::2], log["event_log"]]):
        lines = table(spark, "event_log", rows)
        rows_read_before = rows_read.value
        ingest_run.take_in_lines(lines.mapInArrow(count_rows, lines.schema), batch_id)
        assert rows_read.value - rows_read_before == 2 * len(rows)
        assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 1
    assert_rows_equal(
        ingest_run.store.all_rows().select("seq"), [(seq,) for seq in range(10)]
    )


def test_ingest_skips_only_lines_with_already_stored_keys(spark, tmp_path):
    def ingest_lines(*lines):
        append_tables(
            tmp_path, event_log=[(*line, datetime(2024, 1, 1)) for line in lines]
        )
        return get_ingested_event_counts(spark, tmp_path)

    # These synthetic lines include sequence gaps and key conflicts.
    log_name = "a.dem.jsonl"
    large_seq = 2**40
    end_event = event("round_end")
    start_event = event("round_start")
    append_tables(
        tmp_path, **make_recording_tables("a.dem", b"a", [event("parse_header")])
    )
    null_key_lines = [(log_name, None, "junk"), (None, 1, "junk")]
    assert ingest_lines(
        (log_name, 2, end_event),
        (log_name, 5, None),
        (log_name, large_seq, end_event),
        *null_key_lines * 2,
    ) == {compute_match_id(b"a"): 3}
    existing_key_lines = [(log_name, seq, start_event) for seq in (2, 5, large_seq)]
    conflicting_lines = [(log_name, 3, line) for line in (end_event, start_event, None)]
    assert ingest_lines(
        *existing_key_lines, *conflicting_lines * 2, *null_key_lines
    ) == {compute_match_id(b"a"): 5}
    assert ingest_lines() == {compute_match_id(b"a"): 5}

    store = open_log_store(spark, f"{tmp_path}/out")
    assert_rows_equal(store.table("round_start").select("seq"), [(3,)])
    expected_quarantine = [
        (log_name, 3, None),
        (log_name, 5, None),
        *null_key_lines * 2,
    ]
    assert_rows_equal(
        store.quarantine().select("file_name", "seq", "line"), expected_quarantine
    )


def test_directory_ingest_picks_up_new_and_appended_files(spark, tmp_path):
    def write_log(name, text):
        (tmp_path / f"{name}.dem.jsonl").write_text(text)

    full_log = f"{event('parse_header')}\n{event('round_end', tick=4)}\n"
    (tmp_path / "a.dem").write_bytes(b"a")
    (tmp_path / "_b.dem").write_bytes(b"b")
    write_log("a", full_log[:-5])
    assert get_ingested_event_counts(spark, tmp_path) == {compute_match_id(b"a"): 1}
    write_log("a", full_log)
    write_log("_b", full_log)
    assert get_ingested_event_counts(spark, tmp_path) == {
        compute_match_id(b"a"): 2,
        compute_match_id(b"b"): 2,
    }
    assert open_log_store(spark, f"{tmp_path}/out").quarantine().isEmpty()
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        len(get_ingested_event_counts(spark, tmp_path)) == 2
        and get_file_mtimes(tmp_path) == mtimes_before
    )
