"""Helpers for reading corpus tables and joining results back to their rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm.blocks import SMALL_BATCH_CONF, iter_blocks
from tickbook.session import temporary_settings, ensure_parallelism
from tickbook.sources.tables import table_path
from tickbook.storage import stage

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read document ids and texts, repartitioning if the table has too few splits for the available cores."""
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def revision() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return F.hash("text").alias("revision")


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Flag documents in the fold held out from training. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def row_key() -> Column:
    """Combine ``doc_id`` and ``revision`` into a null-safe join key."""
    return F.struct("doc_id", "revision").alias("name")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct next to the join key ``name``, avoiding collisions with result columns."""
    return docs.select(F.struct("*").alias("row"), "doc_id", revision()).select(
        "row", row_key()
    )


def _limit_output_partitions(df: DataFrame) -> DataFrame:
    """Repartition down to the estimated number of input splits when AQE does not coalesce small partitions."""
    spark = df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    if (
        sql_conf.adaptiveExecutionEnabled()
        and sql_conf.coalesceShufflePartitionsEnabled()
    ):
        return df
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    num_splits = max(
        input_bytes // sql_conf.filesMaxPartitionBytes(),
        spark.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_splits)
        if 2 * num_splits < sql_conf.numShufflePartitions()
        else df
    )


def settled(df: DataFrame, location: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, immediately cleaning up its shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
        return stage(_limit_output_partitions(df), location)


def count_features(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]]
) -> DataFrame:
    """Sum the labelled histograms that ``func`` computes for each block into ``label, bucket, count`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block in iter_blocks(batches):
            for label, histogram in func(block):
                totals[label] = totals.get(label, 0) + histogram.astype(np.int64)
        for label, histogram in totals.items():
            buckets = np.flatnonzero(histogram)
            labels = pa.repeat(label, len(buckets))
            yield pa.record_batch(
                {"label": labels, "bucket": buckets, "count": histogram[buckets]}
            )

    partial_counts = df.mapInArrow(
        count_partition, "label string, bucket bigint, count bigint"
    )
    return partial_counts.groupBy("label", "bucket").agg(F.sum("count").alias("count"))


def collect_histograms(
    counts: DataFrame, labels: list[str], num_buckets: int
) -> np.ndarray:
    """Collect the output of :func:`count_features` into a matrix with one row per label.

    Only the given labels are collected, which bounds driver memory use.
    """
    row_index = (
        F.array_position(F.lit(labels).cast("array<string>"), F.col("label")) - 1
    )
    table = (
        counts.select(row_index.alias("row"), "bucket", "count")
        .filter("row >= 0")
        .toArrow()
    )
    matrix = np.zeros((len(labels), num_buckets))
    matrix[table["row"].to_numpy(), table["bucket"].to_numpy()] = table[
        "count"
    ].to_numpy()
    return matrix
