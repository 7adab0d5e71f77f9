"""Test batch job outputs and how reruns or interruptions affect them. The malformed lines are synthetic."""

import csv
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    event,
    append_tables,
    make_recording_tables,
    compute_match_id,
    sample_dir,
)
from tickbook.analytics import population
from tickbook.analytics.scoreboard import scoreboard_query
from tickbook.analytics.weapons import weapon_kills_pivot_query
from tickbook.plans import publish
from tickbook.plans.extract import (
    compact_event_tables,
    export_match_csv,
    extract_event_tables,
    open_log_store,
)
from tickbook.plans.sync import recording_sync
from tickbook.plans.upsert import match_upsert
from tickbook.sources.tables import read_table


def test_extract_writes_typed_tables_and_quarantines_invalid_lines(spark, tmp_path):
    lines = [
        event("round_end", tick="5.0", reason=7, lag=3, match_id="ignored"),
        event("player_disconnect", reason="left"),
        event("add-on/x", tick=9),
        "{cut",
        "{}",
    ]
    append_tables(tmp_path, **make_recording_tables("a.dem", b"a", lines))
    append_tables(
        tmp_path,
        event_log=make_recording_tables("orphan.dem", b"", [event("round_end")])[
            "event_log"
        ],
    )
    extract_event_tables(spark, str(tmp_path), f"{tmp_path}/out")

    store = open_log_store(spark, f"{tmp_path}/out")
    match_id = compute_match_id(b"a")
    assert store.table("round_end").select(
        "match_id", "tick", "reason", "extra"
    ).collect() == [(match_id, 5, 7, {"lag": "3"})]
    assert store.table("add-on/x").first().extra == {"tick": "9"}
    partition_df = spark.read.parquet(f"{tmp_path}/out/tables/event=player_disconnect")
    assert (
        partition_df.first().reason == "left" and "winner" not in partition_df.columns
    )
    expected_quarantine = [
        ("{cut", "not_a_json_object"),
        ("{}", "no_event_name"),
        (event("round_end"), "no_recording"),
    ]
    assert_rows_equal(store.quarantine().select("line", "reason"), expected_quarantine)


def test_compaction_merges_loads_by_day_and_keeps_matches_replaceable(spark, tmp_path):
    def extract(run_name, content, tick):
        tables = make_recording_tables(
            f"{content.decode()}.dem", content, [event("round_end", tick=tick), "junk"]
        )
        extract_event_tables(
            spark, append_tables(tmp_path / run_name, **tables), f"{tmp_path}/out"
        )

    extract("first", b"a", 1)
    extract("second", b"b", 2)
    assert (
        sum(
            row.row_count
            for row in compact_event_tables(spark, f"{tmp_path}/out").collect()
        )
        == 2
    )
    assert not list(tmp_path.glob("out/**/load=*T*"))
    extract("third", b"a", 3)
    store = open_log_store(spark, f"{tmp_path}/out")
    assert_rows_equal(
        store.table("round_end").select("file_name", "tick"),
        [("a.dem.jsonl", 3), ("b.dem.jsonl", 2)],
    )
    assert store.quarantine().count() == 2


def test_csv_export_preserves_order_and_text_and_overwrites_previous_export(
    spark, tmp_path
):
    def read_export(content, name):
        (part_path,) = tmp_path.glob(
            f"matches/match_id={compute_match_id(content)}/{name}/*"
        )
        with part_path.open(newline="", encoding="utf-8") as file:
            return list(csv.reader(file))

    names = [" a, b ", 'say "hi"', "two\nlines", "ｗ", ""]
    lines = [
        event("chat", name=name, id=18_000_000_000_000_000_001, zero=0, none=None)
        for name in names
    ]
    append_tables(
        tmp_path / "first", **make_recording_tables("b.dem", b"b", [event("chat")])
    )
    export_match_csv(
        spark,
        append_tables(
            tmp_path / "first", **make_recording_tables("a.dem", b"a", lines)
        ),
        str(tmp_path),
    )
    rows = [
        ["chat", "18000000000000000001", name, compute_match_id(b"a")] for name in names
    ]
    assert read_export(b"a", "chat.csv") == [
        ["event_name", "id", "name", "match_id"],
        *rows,
    ]

    export_match_csv(
        spark,
        append_tables(
            tmp_path / "second", **make_recording_tables("a.dem", b"a", [event("vote")])
        ),
        str(tmp_path),
    )
    remaining_exports = {
        (path.parent.name[-8:], path.name) for path in tmp_path.glob("matches/*/*.csv")
    }
    assert remaining_exports == {
        (compute_match_id(b"a"), "vote.csv"),
        (compute_match_id(b"b"), "chat.csv"),
    }


def test_csv_export_layout_is_size_independent_and_rerun_removes_stale_parts(
    spark, tmp_path
):
    def export(n_rows):
        lines = [event("round_end", tick=tick) for tick in range(n_rows)] + [
            event("chat")
        ]
        export_match_csv(
            spark,
            append_tables(
                tmp_path / str(n_rows), **make_recording_tables("a.dem", b"a", lines)
            ),
            str(tmp_path),
            file_rows=10,
        )
        match_dir = tmp_path / "matches" / f"match_id={compute_match_id(b'a')}"
        return {
            str(path.relative_to(match_dir))
            for path in match_dir.rglob("*")
            if path.is_file()
        }

    expected_parts = [
        "chat.csv/part-000000000.csv",
        *(f"round_end.csv/part-00000000{index}.csv" for index in range(3)),
    ]
    assert export(25) == export(26) == set(expected_parts)
    assert {name for name in export(5) if ".csv" in name} == set(expected_parts[:2])


def test_upsert_preserves_schemas_and_is_idempotent(spark, odd_dir, tmp_path):
    match_upsert(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        match_upsert(spark, odd_dir, str(tmp_path)), "match_upsert", odd_dir
    )
    for table_path in tmp_path.glob("*.parquet"):
        assert (
            spark.read.parquet(str(table_path)).dtypes
            == read_table(spark, odd_dir, table_path.stem).dtypes
        )
    with pytest.raises(ValueError, match="must differ"):
        match_upsert(spark, odd_dir, f"{odd_dir}/")


def test_fetch_list_is_deduplicated_by_file_name(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "not" / "there"
    recording_sync(spark, odd_dir, odd_dir, str(output_dir))
    fetch_list_df = recording_sync(spark, odd_dir, odd_dir, str(output_dir))
    assert_matches_sql(fetch_list_df, "recording_sync", odd_dir)
    assert (
        pq.read_table(output_dir / "fetch_list.parquet").num_rows
        == fetch_list_df.count()
    )


def test_fetch_list_drops_stored_recordings_and_uses_late_arriving_earlier_listing(
    spark, tmp_path
):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    data_dir = append_tables(
        tmp_path,
        server_listing=[("a.dem", "one", late), ("b.dem", "one", late)],
        recordings=[],
    )
    assert_rows_equal(
        recording_sync(spark, data_dir, data_dir, data_dir),
        [("a.dem", "one", late), ("b.dem", "one", late)],
    )
    append_tables(
        tmp_path,
        server_listing=[("b.dem", "two", early)],
        recordings=[("a.dem", late, b"")],
    )
    assert_rows_equal(
        recording_sync(spark, data_dir, data_dir, data_dir), [("b.dem", "two", early)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{data_dir}/fetch_list.parquet"), [("b.dem", "two", early)]
    )


def test_roster_csv_round_trips_edge_case_names(spark, tmp_path):
    names = ["a\nb", "a\r\nb", "a\rb", "\r", "\n", " ", "\t", "\ufeffa", "a\0b"]
    names += ['"', '""', '\\"', "a\\", "#a", "NA", "\\N"]
    data_dir = append_tables(
        tmp_path,
        parse_players=[
            (name, 1, index, name, *[None] * 5, name)
            for index, name in enumerate(names)
        ],
    )
    publish.publish_roster_csv(spark, data_dir, f"{tmp_path}/out")
    round_trip_df = publish.publish_roster_csv(spark, data_dir, f"{tmp_path}/out")
    assert_rows_equal(round_trip_df, read_table(spark, data_dir, "parse_players"))


def test_published_population_tables_are_overwritten_on_rerun(spark, odd_dir, tmp_path):
    for data_dir in (sample_dir("sf0.001"), odd_dir):
        history_df = population.publish_name_history(spark, data_dir, str(tmp_path))
        active_players_df = population.publish_active_players(
            spark, data_dir, str(tmp_path)
        )
    assert_matches_sql(history_df, "player_name_history", odd_dir)
    exact_counts = connect_duckdb(odd_dir).sql(
        "SELECT count(*), count(DISTINCT steamid) FROM parse_players WHERE steamid <> 0"
    )
    assert_rows_equal(
        active_players_df.filter("level = 'total'").select("roster_rows", "players"),
        exact_counts.fetchall(),
    )


def test_prefixed_tables_preserve_rows(spark, odd_dir, odd_rows, tmp_path):
    summary_df = publish.publish_prefixed_tables(spark, odd_dir, str(tmp_path))
    expected = [
        (
            name,
            f"{name}.{column}".upper(),
            position,
            len(rows),
            len(rows) - arrow_table(name, rows)[column].null_count,
        )
        for name, rows in odd_rows.items()
        if name in publish.COMBINED_TABLES
        for position, column in enumerate(
            read_table(spark, odd_dir, name).columns, start=1
        )
    ]
    assert_rows_equal(summary_df, expected)
    winners_df = spark.read.parquet(f"{tmp_path}/round_end.parquet").select(
        "`ROUND_END.WINNER`"
    )
    assert_rows_equal(winners_df, [row[2:3] for row in odd_rows["round_end"]])
