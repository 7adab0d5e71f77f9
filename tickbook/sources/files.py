"""List and read plain files on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and do not expose a line's
offset in its file. Archives contain such files, and the order of log lines matters.
"""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import batched
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbook.functions.expressions import aliased_exprs
from tickbook.storage import qualify_path

SPLIT_BYTES = 8 * 1024**2
READ_BUFFER_BYTES = 1024**2
_BATCH_ROWS = 10_000

Visitor = Callable[[fs.FileSystem, dict], Iterable[dict]]


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified location to a file system and a path within it. Safe to call on executors."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


@contextmanager
def replacing(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing. Move it to ``path`` on success, or delete it on failure."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin, since rows that reference files are tiny but expensive to process."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def flat_map_paths(
    paths_df: DataFrame, location: str, visitor: Visitor, schema: str
) -> DataFrame:
    """Apply ``visitor(file_system, row)`` in parallel to rows that reference files, and flatten the results."""
    root = qualify_path(paths_df.sparkSession, location)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = open_location(root)
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in visitor(file_system, row)
        )
        for chunk in batched(results, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return _repartition_evenly(paths_df).mapInArrow(map_partition, schema)


def _entries(file_system: fs.FileSystem, folder: dict) -> Iterator[dict]:
    for entry in file_system.get_file_info(fs.FileSelector(folder["path"])):
        yield {
            "steps": [*folder["steps"], entry.base_name],
            "path": entry.path,
            "is_file": entry.is_file,
            "size_bytes": entry.size,
            "modified_at": entry.mtime,
        }


def list_folder_children(folders_df: DataFrame, location: str) -> DataFrame:
    """List the direct children of each folder in an existing listing of ``location``."""
    schema = "steps array<string>, path string, is_file boolean, size_bytes bigint, modified_at timestamp"
    return flat_map_paths(
        folders_df.where("NOT is_file").select("steps", "path"),
        location,
        _entries,
        schema,
    )


def list_folder(spark: SparkSession, location: str) -> DataFrame:
    """List a folder non-recursively. ``steps`` holds each entry's path components relative to ``location``."""
    _, path = open_location(qualify_path(spark, location))
    root_columns = aliased_exprs(
        steps="cast(array() AS array<string>)", is_file="false"
    )
    root_df = spark.range(0, 1, 1, 1).select(F.lit(path).alias("path"), *root_columns)
    return list_folder_children(root_df, location)


def _read_split(
    file_system: fs.FileSystem, path: str, start: int, end: int
) -> tuple[int, bytes]:
    """Read the complete lines that start in the byte range ``[start, end)``. Return their start offset and bytes."""
    with io.BufferedReader(file_system.open_input_file(path)) as source:
        if start:
            source.seek(start - 1)
            start += len(source.readline()) - 1
        data = source.read(max(end - start, 0))
        return start, (
            data + source.readline() if data and not data.endswith(b"\n") else data
        )


def _read_first_line(file_system: fs.FileSystem, file: dict) -> Iterator[dict]:
    with io.BufferedReader(file_system.open_input_file(file["path"])) as source:
        offset = 0
        while (raw_line := source.readline()) in (b"\n", b"\r\n"):
            offset += len(raw_line)
    line = raw_line[:-2] if raw_line.endswith(b"\r\n") else raw_line.removesuffix(b"\n")
    yield file | (
        {"first_seq": offset, "first_line": line.decode(errors="replace")}
        if line
        else {}
    )


def with_first_lines(files: DataFrame, location: str) -> DataFrame:
    """Add each file's first non-empty line as ``first_line`` and its byte offset as ``first_seq``; null if absent."""
    return flat_map_paths(
        files,
        location,
        _read_first_line,
        f"{files.schema.toDDL()}, first_seq bigint, first_line string",
    )


def read_lines(
    files: DataFrame, location: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Explode a file listing into one row per ``line``, with its byte offset as ``seq``.

    Large files are read in parallel splits. Each split is sent to the JVM as one value and broken into lines there.
    """
    root = qualify_path(files.sparkSession, location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = open_location(root)
        for split in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            start, data = _read_split(
                file_system,
                *(split[name][0].as_py() for name in ("path", "_start", "_end")),
            )
            if data:
                offsets = (
                    np.append(
                        0,
                        np.flatnonzero(np.frombuffer(data, np.uint8)[:-1] == ord("\n"))
                        + 1,
                    )
                    + start
                )
                yield split.append_column("_data", pa.array([data])).append_column(
                    "_offsets", pa.array([offsets])
                )

    splits_df = (
        files.where("is_file AND size_bytes > 0")
        .selectExpr(
            "*", f"explode(sequence(0, size_bytes - 1, {split_bytes})) AS _start"
        )
        .selectExpr("*", f"least(_start + {split_bytes}, size_bytes) AS _end")
    )
    raw_df = _repartition_evenly(splits_df).mapInArrow(
        read_partition,
        f"{splits_df.schema.toDDL()}, _data binary, _offsets array<bigint>",
    )
    lines_sql = r"slice(split(replace(make_valid_utf8(string(_data)), '\r\n', '\n'), '\n'), 1, size(_offsets))"
    return raw_df.selectExpr(
        *files.columns, f"inline(arrays_zip(_offsets, {lines_sql})) AS (seq, line)"
    )
