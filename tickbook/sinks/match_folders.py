"""Export one folder of CSV tables per match, for tools that work on a single match."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.functions.formatting import csv_line, safe_name
from tickbook.operators.joins import lookup, union_all
from tickbook.sinks.documents import put_file
from tickbook.sources.files import open_location, flat_map_paths
from tickbook.storage import checkpoint, exists, qualify_path, scratch_folder, stage

ROWS_PER_FILE = 250_000
_TABLE_KEY = ["match_id", "table_name"]


def _plan_files(
    records_df: DataFrame, layouts_df: DataFrame, rows_per_file: int
) -> DataFrame:
    """Assign an output ``path`` to each block of each table. Adjacent blocks share a part file until it is full."""
    rows_before_sql = "sum(count(*)) OVER (PARTITION BY match_id, table_name ORDER BY block) - count(*)"
    format_args = f"{safe_name('match_id')}, {safe_name('table_name')}, rows_before DIV {rows_per_file}"
    path_sql = (
        f"format_string('match_id=%s/%s.csv/part-%09d.csv', {format_args}) AS path"
    )
    blocks_df = records_df.groupBy(*_TABLE_KEY, "block").agg(
        *aliased_exprs(rows_before=rows_before_sql)
    )
    return blocks_df.join(layouts_df, _TABLE_KEY).selectExpr(
        *_TABLE_KEY, "block", "columns", path_sql
    )


def _clear_stale_folders(files_df: DataFrame, folder: str) -> None:
    """Clear the folder of each exported match that contains part files the new export will not overwrite.

    The folder's contents are replaced with a JSON list of the stale files, so consumers can tell what was removed.
    """
    _, root = open_location(qualify_path(files_df.sparkSession, folder))

    def list_part_files(file_system: fs.FileSystem, match: dict) -> Iterator[dict]:
        selector = fs.FileSelector(
            f"{root}/match_id={match['match_id']}", allow_not_found=True, recursive=True
        )
        for entry in file_system.get_file_info(selector):
            if entry.is_file and entry.extension == "csv":
                yield match | {"path": entry.path.removeprefix(f"{root}/")}

    matches_df = files_df.selectExpr(f"{safe_name('match_id')} AS match_id").distinct()
    existing_df = flat_map_paths(
        matches_df, folder, list_part_files, "match_id string, path string"
    )
    stale_df = existing_df.join(files_df, "path", "left_anti").withColumnRenamed(
        "path", "withdrawn"
    )
    stale_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("match_id").json(folder)


def _write_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write lines to each ``path`` in ``seq`` order, one batch at a time. Return the line count per file."""
    location = qualify_path(lines_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_location(location)
        line_counts = Counter()

        def split_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
            path_runs = pc.run_end_encode(batch["path"])
            lines = batch["line"].to_numpy(zero_copy_only=False)
            run_ends = path_runs.run_ends.to_pylist()
            for path, start, end in zip(
                path_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                line_counts[path] += end - start
                yield path, b"".join(lines[start:end])

        for path, chunks in groupby(
            (chunk for batch in batches for chunk in split_by_path(batch)),
            itemgetter(0),
        ):
            put_file(file_system, f"{root}/{path}", map(itemgetter(1), chunks))
        if line_counts:
            yield pa.record_batch(
                {"path": list(line_counts), "lines": list(line_counts.values())}
            )

    # Per-file overhead dominates for small files, so set the partition count to stop AQE from coalescing by size.
    partitioned_df = lines_df.repartition(
        int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path"
    )
    # Paths share a common prefix, so sorting by hash first avoids most full-row comparisons.
    sorted_df = partitioned_df.sortWithinPartitions(
        F.xxhash64("path"), "path", "seq"
    ).selectExpr("path", "binary(line) AS line")
    return sorted_df.mapInArrow(write_partition, "path string, lines bigint")


def write_match_folders(
    records_df: DataFrame,
    layouts_df: DataFrame,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write ``<folder>/match_id=<id>/<table>.csv/part-<n>.csv``. Return each table's ``columns`` and ``row_count``.

    ``records_df`` has ``match_id, table_name, seq, fields``, and ``layouts_df`` has the ``columns`` of each match and
    table. Every table is a folder of part files, numbered in ``seq`` order and each with a header. Each file has
    fewer than ``2 * rows_per_file`` rows, so large tables are split across tasks.
    """
    records_df = records_df.selectExpr(
        "*", f"(seq - pmod(seq, {rows_per_file})) AS block"
    )
    with scratch_folder(records_df.sparkSession, "files") as staging_dir:
        files_df = stage(
            _plan_files(records_df, layouts_df, rows_per_file), staging_dir
        )
        if exists(records_df.sparkSession, folder):
            _clear_stale_folders(files_df, folder)
        data_df = lookup(records_df, files_df, [*_TABLE_KEY, "block"]).selectExpr(
            "path",
            "seq",
            "transform(columns, name -> if(name = 'match_id', match_id, fields[name])) AS cells",
        )
        # Headers have a null seq, so they sort first.
        headers_df = files_df.selectExpr(
            *_TABLE_KEY, "path", "columns AS cells"
        ).distinct()
        lines_df = union_all(data_df, headers_df).selectExpr(
            "path", "seq", f"{csv_line('cells')} AS line"
        )
        written_df = _write_lines(lines_df, folder).join(headers_df, "path")
        return checkpoint(
            written_df.groupBy(*_TABLE_KEY, *aliased_exprs(columns="cells")).agg(
                *aliased_exprs(row_count="sum(lines - 1)")
            )
        )
