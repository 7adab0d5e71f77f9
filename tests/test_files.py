"""Tests that reading raw files from a directory gives the same results as the equivalent tables."""

import os
from datetime import UTC

import pytest

from tests.by_hand import reports_from_csv, reports_from_logs
from tests.support import assert_matches_sql, assert_rows_equal
from tickbook.plans.reporting import analyze_csv_folders, logs_to_reports
from tickbook.plans.sync import recording_sync
from tickbook.sources.files import list_folder, read_lines
from tickbook.sources.recordings import recording_catalog_query


@pytest.fixture(scope="module")
def archive(odd_rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    for name, modified_at, content in odd_rows["recordings"]:
        (folder / name).write_bytes(content)
        os.utime(folder / name, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
    for name, _, line, _ in sorted(set(odd_rows["event_log"])):
        with (folder / name).open("a", encoding="utf-8") as log:
            print(line, file=log)
    (folder / "folder.dem").mkdir()
    (folder / "folder.dem" / "inner.dem").write_bytes(b"not listed")
    return str(folder)


@pytest.fixture(scope="module")
def csv_tree(odd_rows, tmp_path_factory):
    root = tmp_path_factory.mktemp("exports")
    for folder, name, body in odd_rows["csv_files"]:
        (root / folder).mkdir(exist_ok=True)
        (root / folder / name).write_bytes(body.encode())
    return str(root)


def test_catalog_lists_empty_and_hidden_files_but_skips_subfolders(
    spark, archive, odd_dir
):
    assert_matches_sql(
        recording_catalog_query(spark, archive), "recording_catalog", odd_dir
    )


def test_match_id_is_crc32_of_file_content(spark, tmp_path):
    (tmp_path / "a.dem").write_bytes(b"123456789")
    assert recording_catalog_query(spark, str(tmp_path)).first().match_id == "cbf43926"


def test_folder_sync_matches_reference_sql(spark, archive, odd_dir, tmp_path):
    assert_matches_sql(
        recording_sync(spark, odd_dir, archive, str(tmp_path)),
        "recording_sync",
        odd_dir,
    )


@pytest.mark.parametrize("split_bytes", [1, 4, 1000])
def test_read_lines_is_independent_of_split_size(spark, tmp_path, split_bytes):
    (tmp_path / "log").write_bytes("one\r\n\nzwéi\nlast".encode())
    lines = read_lines(list_folder(spark, str(tmp_path)), str(tmp_path), split_bytes)
    assert_rows_equal(
        lines.select("seq", "line"), [(0, "one"), (5, ""), (6, "zwéi"), (12, "last")]
    )


def test_read_lines_replaces_only_invalid_utf8_bytes(spark, tmp_path):
    (tmp_path / "log").write_bytes(b"a\xe2\n\xffb\r\r\nc\r")
    lines = read_lines(list_folder(spark, str(tmp_path)), str(tmp_path))
    assert_rows_equal(
        lines.select("seq", "line"), [(0, "a\ufffd"), (3, "\ufffdb\r"), (8, "c\r")]
    )


def test_reports_from_recordings_and_logs_match_reference(
    spark, archive, odd_dir, tmp_path
):
    assert_rows_equal(
        logs_to_reports(spark, archive, str(tmp_path)),
        [row[:-1] for row in reports_from_logs(odd_dir)],
    )


def test_reports_from_csv_folders_match_reference(spark, csv_tree, odd_dir, tmp_path):
    assert_rows_equal(
        analyze_csv_folders(spark, csv_tree, str(tmp_path)), reports_from_csv(odd_dir)
    )
