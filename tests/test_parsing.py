"""Tests for parsing values, JSON lines and CSV lines. All malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_rows_equal,
    event,
    append_tables,
    make_recording_tables,
    table,
)
from tickbook.analytics import profiles, steps
from tickbook.functions.dates import date_text, match_date
from tickbook.functions.parsing import parse_csv_line, try_cast_value
from tickbook.sources.logs import (
    TICK,
    event_table,
    parse_lines,
    pruned_event_table,
    select_events,
)


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", expression).collect())


def log(spark, lines):
    return table(
        spark, "event_log", [("log", seq, line) for seq, line in enumerate(lines)]
    )


@pytest.mark.parametrize("data_type", ["int", "bigint", "decimal(20,0)"])
def test_try_cast_integers(spark, data_type):
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "1 .0",
        "+1",
        "1.",
        "1.5",
        "1.0.0",
        ".0",
        "-",
        "1e3",
        "7.04e+16",
        "n/a",
        "9" * 21,
    ]
    expected = {
        "27": 27,
        "27.0": 27,
        "-3.0": -3,
        "007": 7,
        "0": 0,
        None: None,
    } | dict.fromkeys(invalid)
    assert evaluate(spark, try_cast_value("text", data_type), expected) == expected


def test_try_cast_booleans_and_doubles(spark):
    booleans = {"TRUE": True, "False": False, "1": None, "yes": None}
    assert evaluate(spark, try_cast_value("text", "boolean"), booleans) == booleans
    doubles = {"-1.5": -1.5, "2e3": 2000.0, "NaN": None, "1d": None}
    assert evaluate(spark, try_cast_value("text", "double"), doubles) == doubles


def test_parse_csv_line(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b"," ""c"" ",""': ["a,b", ' "c" ', ""],
        '"""",back\\slash,': ['"', "back\\slash", ""],
        '5" nail,x': ['5" nail', "x"],
        'a,"cut, off': None,
        '"a"b,c': None,
    }
    assert evaluate(spark, parse_csv_line("text"), expected) == expected


@pytest.mark.parametrize("only", [None, [], ["tick"]])
def test_event_requires_single_valid_json_object_with_event_name(spark, only):
    valid = [
        '{"event_name":"a"}',
        ' { "event_name" : "a", "tick": {"x": [1.5]} } ',
        '{"event_name":"a","k":1,"k":2}',
    ]
    invalid = [
        '{"event_name":"a"} junk',
        '{"event_name":"a"}{"event_name":"a"}',
        '{"event_name":"a"},{"event_name":"a"}',
        '{"event_name":"a"},null',
        '{"event_name":"a","tick":1},null] junk',
        '{"event_name":"a"},{"event_name":"end"}]',
        '[{"event_name":"a"}]',
        "{'event_name':'a'}",
        '{"event_name":"a","tick":NaN}',
        '{"event_name":"a","tick":01.5}',
        '{"event_name":"a","tick":"bad \\q escape"}',
        '{"event_name":"a","tick":1',
        '{"event_name":"a",}',
        '{"event_name":null}',
        "null",
    ]
    parsed = parse_lines(log(spark, valid + invalid), only).select("line", "event_name")
    assert dict(parsed.collect()) == dict.fromkeys(valid, "a") | dict.fromkeys(invalid)


@pytest.mark.parametrize("only", [None, ["tick", "name"]])
def test_parsing_keeps_scientific_notation_and_last_value_of_duplicate_key(spark, only):
    expected = {
        '{"event_name":"a","tick":1e3,"name":1e5}': (None, "1e5"),
        '{"event_name":"a","tick":1E3,"name":"v1.2"}': (None, "v1.2"),
        '{"event_name":"a","tick":1,"tick":2,"name":"x","name":null}': (2, None),
    }
    parsed = parse_lines(log(spark, expected), only).selectExpr(
        "line", f"struct({TICK}, fields['name'])"
    )
    assert dict(parsed.collect()) == expected


def test_duplicate_key_counts_as_one_field(spark):
    lines = log(spark, ['{"event_name":"b","event_name":"a","k":0,"k":0}'])
    assert_rows_equal(
        profiles.event_field_profile(lines), [("a", "k", 1, 1, 1, "drop_zero")]
    )
    assert_rows_equal(profiles.event_log_scan(lines), [("log", 0, True, "a", None, 1)])


def test_large_numbers_and_json_like_strings_are_parsed_losslessly(spark):
    text = r"x\":1.50, \\" * 5000
    line = f'{{"event_name":"e","text":"{text}","id":70400000000000001.0,"item":18000000000000000001}}'
    typed = event_table(
        log(spark, [line]),
        "e",
        {"text": "string", "id": "bigint", "item": "decimal(20,0)"},
    )
    assert_rows_equal(
        typed,
        [
            (
                "log",
                0,
                'x":1.50, \\' * 5000,
                70400000000000001,
                Decimal("18000000000000000001"),
            )
        ],
    )


def test_select_events_defaults_to_exact_match(spark):
    names = ["round_start", "cs_round_start_beep", "roundXstart", "round\\u005fstart"]
    lines = log(
        spark, [f'{{"event_name":"{name}"}}' for name in names] + ["round_start"]
    )
    assert_rows_equal(select_events(lines, "round_start").select("seq"), [(0,), (3,)])
    assert_rows_equal(
        select_events(lines, "round_start", match="contains").select("seq"),
        [(0,), (1,), (3,)],
    )
    assert select_events(lines, "").count() == 4
    with pytest.raises(ValueError, match="exact"):
        select_events(lines, "round", match="prefix")


def test_pruned_table_keeps_fields_with_mixed_zeros_and_nulls(spark):
    lines = [
        event("hltv_status", tick=4, clients=0, proxies=proxies, master="")
        for proxies in (0, None)
    ]
    pruned = pruned_event_table(
        log(spark, [*lines, event("hltv_chase", slots=1), "{"]), "hltv_status"
    )
    assert pruned.columns == ["file_name", "seq", "tick", "proxies", "master"]
    assert_rows_equal(pruned, [("log", 0, 4, 0, ""), ("log", 1, 4, None, "")])


def test_null_and_zero_columns_are_pruned_independently(spark, tmp_path):
    lines = [
        event("player_connect", tick=tick, player_steamid=0, address="")
        for tick in (0, "n/a")
    ]
    data_dir = append_tables(
        tmp_path, **make_recording_tables("a.dem", b"", [*lines, "{"])
    )
    non_null = steps.drop_null_columns_query(spark, data_dir).drop("file_name")
    assert_rows_equal(non_null, [(0, 0, 0, ""), (1, None, 0, "")])
    non_zero = steps.drop_zero_columns_query(spark, data_dir)
    assert non_zero.columns == [
        "file_name",
        "seq",
        "tick",
        "player_name",
        "index",
        "address",
        "name",
        "networkid",
    ]


def test_extracts_dates_from_file_names(spark):
    expected = [
        ("m_2023-05-19_01.dem", "2023-05-19", date(2023, 5, 19)),
        ("m_2023-02-29_01.dem", "2023-02-29", None),
        ("m_2023-5-1  _01.dem", "2023-5-1  ", None),
        ("abcdefgh.dem", "abcde", None),
        ("a.dem", "", None),
    ]
    names = spark.createDataFrame([row[:1] for row in expected], "name string")
    assert_rows_equal(
        names.select("name", date_text("name"), match_date("name")), expected
    )
