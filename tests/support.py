"""Helpers shared by the tests."""

import json
import math
import os
import zlib
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickbook import plain_sql
from tickbook.schemas import TABLE_FIELDS, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing trailing columns are filled with nulls."""
    fields = TABLE_FIELDS[table_name]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields.items()]
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows using :func:`arrow_table`."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), to_ddl(TABLE_FIELDS[table_name])
    )


def append_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named table in a data directory and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def event(event_name: str, **fields) -> str:
    """Serialize an event as one JSON line of a decoded log."""
    return json.dumps({"event_name": event_name, **fields})


def make_recording_tables(
    file_name: str, content: bytes, lines: Sequence[str]
) -> dict[str, list[tuple]]:
    """Build the rows for a recording and its event log, to pass to :func:`append_tables`."""
    timestamp = datetime(2024, 1, 1)
    return {
        "recordings": [(file_name, timestamp, content)],
        "event_log": [
            (f"{file_name}.jsonl", seq, line, timestamp)
            for seq, line in enumerate(lines)
        ],
    }


def compute_match_id(content: bytes) -> str:
    """Return the match id for a recording: the CRC-32 of its content in hex."""
    return f"{zlib.crc32(content):08x}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in a data directory."""
    connection = duckdb.connect()
    for table_name in TABLE_FIELDS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run the named reference SQL query against a data directory and return its rows."""
    return (
        connect_duckdb(data_dir)
        .execute(plain_sql.build_statement(query_name))
        .fetchall()
    )


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last. Timestamps are naive and in UTC."""
    if isinstance(result, DataFrame):
        columns = [
            (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for column in result.toArrow().columns
        ]
        result = zip(*(column.to_pylist() for column in columns))

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats within a tolerance."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the named reference SQL query."""
    expected = connect_duckdb(data_dir).execute(plain_sql.build_statement(query_name))
    assert result.columns == [column[0] for column in expected.description]
    assert_rows_equal(result, expected.fetchall())
