"""Helpers for running vectorized code on Spark over size-bounded blocks of documents."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbook.llm.arrays import lengths_to_offsets

BLOCK_BYTES = 2 * 1024**2
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 32
# Small batches reuse their buffers, whereas large ones allocate new memory in both the JVM and Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES // 4)}


def _concat_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    return (
        pa.Table.from_batches(batches).combine_chunks().to_batches()
        if len(batches) > 1
        else batches
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks with less than ``block_bytes`` of ``text``, excluding each block's last row."""
    pending, bytes_left = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + max(bytes_left, 1))),
                len(batch),
            )
            pending.append(batch[start:end])
            bytes_left = bytes_left - (offsets[end] - offsets[start])
            start = end
            if bytes_left <= 0:
                yield from _concat_batches(pending)
                pending, bytes_left = [], block_bytes
    yield from _concat_batches(pending)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block. It must return a dictionary of the output columns declared in ``ddl``."""
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            yield pa.RecordBatch.from_pydict(func(block), schema)

    return df.mapInArrow(map_partition, ddl)


def apply_text_udf(
    func: Callable[[pa.Array], dict], ddl: str, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column in an Arrow UDF, returning a struct with schema ``ddl``."""
    schema = arrow_schema(ddl)

    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = iter_blocks([pa.record_batch({"text": texts})], block_bytes)
        results = [
            pa.RecordBatch.from_pydict(func(block["text"]), schema).to_struct_array()
            for block in blocks
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    return F.arrow_udf(process_batch, StructType.fromDDL(ddl))("text")


def estimate_text_bytes(df: DataFrame) -> int:
    """Return the total text size in bytes, including the per-row overhead used for block sizing."""
    return (
        df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[
            0
        ]
        or 0
    )


def shard_count(df: DataFrame, shard_bytes: int, total_bytes: int | None = None) -> int:
    """Return the shard count for at most ``shard_bytes`` of text each, with at least one per shuffle partition.

    Pass ``total_bytes`` to avoid a scan when the result of :func:`estimate_text_bytes` is already known.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        num_partitions,
        math.ceil(
            (estimate_text_bytes(df) if total_bytes is None else total_bytes)
            / shard_bytes
        ),
    )
