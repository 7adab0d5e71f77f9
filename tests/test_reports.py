"""Tests for report generation and delivery."""

import json
from datetime import date
from unittest.mock import Mock, call

import pytest

from tests.by_hand import reports_from_csv, reports_from_logs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_tables,
    sample_dir,
)
from tickbook.analytics.reports import standard_reports, read_match_tables
from tickbook.plans import reporting
from tickbook.plans.extract import extract_event_tables
from tickbook.schemas import EVENTS_BY_TABLE, MATCH_START
from tickbook.sinks import documents


def test_logs_to_reports(spark, data_dir):
    expected = [row[:-1] for row in reports_from_logs(data_dir)]
    assert expected
    assert_rows_equal(reporting.logs_to_reports_query(spark, data_dir), expected)


def test_reports_prune_unused_roster_columns(spark, odd_dir, capsys):
    standard_reports(read_match_tables(spark, odd_dir)).explain()
    plan = capsys.readouterr().out
    assert not [
        name
        for name in ("entity_id", "rank_id", "rank_name", "comp_wins", "crosshair_code")
        if name in plan
    ]


def test_reports_keep_roster_rows_differing_only_in_unused_columns(spark, tmp_path):
    tables = dict.fromkeys(EVENTS_BY_TABLE, ()) | {
        "parse_header": [("m",)],
        "parse_players": [
            ("m", 1, 11, None, "T", entity_id) for entity_id in (5, 5, 6, None)
        ]
        + [("m", None, None)],
        "player_death": [("m", 9, 1, 2)],
        "round_markers": [("m", 0, MATCH_START)],
    }
    (report,) = (
        standard_reports(read_match_tables(spark, append_tables(tmp_path, **tables)))
        .filter("data != '[]'")
        .collect()
    )
    assert [(row["steamid"], row["kills"]) for row in json.loads(report.data)] == [
        (1, 1)
    ] * 4 + [(None, None)]


def test_csv_folders_to_reports(spark, data_dir):
    expected = reports_from_csv(data_dir)
    assert expected
    assert_rows_equal(reporting.analyze_csv_folders_query(spark, data_dir), expected)


def test_csv_reports_use_supplied_dates_and_quarantine_invalid_rows(spark, tmp_path):
    files = [
        ("f", "parse_header.csv", "match_id,map_name\n01,dune\n"),
        ("f", "round_end.csv", "winner,match_id\n2,01\n3,02\n3\n"),
    ]
    dates = spark.createDataFrame(
        [("01", date(2024, 5, 19))], "match_id string, match_date date"
    )
    reports = reporting.analyze_csv_folders(
        spark, append_tables(tmp_path, csv_files=files), f"{tmp_path}/out", dates
    )
    score = '[{"winner_starting_side":"t","rounds":1}]'
    assert_rows_equal(
        reports.select("match_date", "score_first_half", "data"),
        [("2024-05-19", score, "[]")] * 3,
    )
    quarantined = spark.read.parquet(f"{tmp_path}/out/set_aside.parquet")
    assert_rows_equal(
        quarantined.select("line", "reason"), [("3,02", "foreign"), ("3", "malformed")]
    )


def test_single_match_run_overwrites_only_its_own_reports(
    spark, odd_rows, odd_dir, tmp_path
):
    output_dir = tmp_path / "out"
    reporting.analyze_matches(spark, odd_dir, str(output_dir))
    match_id = odd_rows["parse_header"][0][0]
    report_path = output_dir / "reports" / "scoreboard" / f"{match_id}.json"
    assert isinstance(json.loads(json.loads(report_path.read_bytes())["data"]), list)

    report_path.write_text("{}")
    single_match = {
        name: [row for row in rows if row[0] == match_id]
        for name, rows in odd_rows.items()
    }
    assert (
        reporting.analyze_matches(
            spark, append_tables(tmp_path / "alone", **single_match), str(output_dir)
        ).count()
        == 3
    )
    delivered = spark.read.schema(reporting.REPORT_SCHEMA).json(
        f"{output_dir}/reports/*"
    )
    assert_matches_sql(delivered, "analyze_matches", odd_dir)


def test_delivery_is_idempotent(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    reporting.kda_report_delivery(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        reporting.kda_report_delivery(spark, data_dir, str(tmp_path)),
        "kda_report_delivery",
        data_dir,
    )


def test_unsafe_names_cannot_escape_output_directory(spark, tmp_path):
    # These names are synthetic test data.
    names = [("../up",), ("_hidden",), (".",), ("",), ("a/b",), ("ab",), ("é" * 300,)]
    output_dir = tmp_path / "a folder"
    keys = spark.createDataFrame(names, "id string")
    assert documents.deliver_documents(keys, str(output_dir), ["id"]) == len(names)
    assert (
        len(list(output_dir.glob("*.json")))
        == len(list(tmp_path.rglob("*.*")))
        == len(names)
    )
    assert_rows_equal(
        documents.read_documents(keys, str(output_dir), "id string"), names
    )


def test_delivery_makes_three_attempts_with_one_second_delay(monkeypatch):
    monkeypatch.setattr(documents, "time", mock_time := Mock())
    flaky_write = Mock(side_effect=[OSError, OSError, None])
    documents.with_retries(
        flaky_write, documents.DELIVERY_TRIES, documents.DELIVERY_PAUSE_SECONDS
    )
    assert mock_time.sleep.mock_calls == [call(1.0), call(1.0)]

    failing_write = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        documents.with_retries(
            failing_write, documents.DELIVERY_TRIES, documents.DELIVERY_PAUSE_SECONDS
        )
    assert failing_write.call_count == 3
