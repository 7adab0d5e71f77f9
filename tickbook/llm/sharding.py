"""Size-balanced sharding using longest-processing-time (LPT) scheduling, with identical texts co-located.

Scheduling is sequential but needs only a histogram of group sizes. A corpus of B bytes has fewer than
sqrt(2 * B) distinct sizes, and only that histogram is streamed through the single task that maintains the heap.
"""

import heapq
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.llm.blocks import arrow_schema
from tickbook.llm.corpus import read_table, revision, row_key, settled
from tickbook.operators.joins import lookup
from tickbook.storage import scratch_folder

SHARDS = 24
# Bytes per row in addition to its text.
ROW_OVERHEAD = 8
STRIPES = 1024

_QUOTA_SCHEMA = "weight bigint, shard int, first bigint, last bigint"


def allocate_groups(loads: list[int], weight: int, n_groups: int) -> list[int]:
    """Assign each equal-weight group to the least-loaded shard (lowest id on ties) and return the count per shard."""

    def count_groups_to_reach(target_load: int) -> list[int]:
        return [max(0, -((load - target_load) // weight)) for load in loads]

    allocations = [0] * len(loads)
    if n_groups > len(loads):
        # The heap would bring all shards to a common load before going beyond it, so allocate that portion in bulk.
        target_loads = range(min(loads), min(loads) + weight * n_groups + 1)
        allocations = count_groups_to_reach(
            target_loads[
                bisect_right(
                    target_loads,
                    n_groups,
                    key=lambda target: sum(count_groups_to_reach(target)),
                )
                - 1
            ]
        )
    heap = [
        (load + weight * allocations[shard], shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    for _ in range(n_groups - sum(allocations)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + weight, shard))
        allocations[shard] += 1
    return allocations


def _compute_shard_quotas(groups_df: DataFrame, shards: int) -> DataFrame:
    """Return the inclusive range of group numbers, ``first`` to ``last``, assigned to each shard for each weight."""
    schema = arrow_schema(_QUOTA_SCHEMA)

    def schedule_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = [0] * shards
        for batch in batches:
            quotas = []
            for weight, count in zip(
                batch["weight"].to_pylist(), batch["count"].to_pylist()
            ):
                first = 0
                for shard, n_assigned in enumerate(
                    allocate_groups(loads, weight, count)
                ):
                    if n_assigned:
                        quotas.append(
                            {
                                "weight": weight,
                                "shard": shard,
                                "first": first,
                                "last": first + n_assigned - 1,
                            }
                        )
                        loads[shard] += weight * n_assigned
                        first += n_assigned
            yield pa.RecordBatch.from_pylist(quotas, schema)

    histogram_df = groups_df.groupBy("weight").count()
    return (
        histogram_df.repartition(1)
        .sortWithinPartitions(F.desc("weight"))
        .mapInArrow(schedule_groups, _QUOTA_SCHEMA)
    )


def _add_row_numbers(
    df: DataFrame, key_col: str, output_col: str, *id_cols: str
) -> DataFrame:
    """Add zero-based row numbers per key in deterministic hash order, salting keys to spread them across tasks."""
    salted_df = df.withColumn("stripe", F.pmod(F.hash(*id_cols), STRIPES))
    stripe_offset = F.sum("count").over(
        Window.partitionBy(key_col).orderBy("stripe")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy(key_col, "stripe")
        .count()
        .select(key_col, "stripe", stripe_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_col, "stripe").orderBy(F.xxhash64(*id_cols), *id_cols)
    )
    return salted_df.join(offsets_df, [key_col, "stripe"]).select(
        *df.columns, (F.col("earlier") + row_number - 1).alias(output_col)
    )


def assign_shards(
    docs_df: DataFrame, shards: int = SHARDS, together: str = "text"
) -> DataFrame:
    """Assign each row a shard and slot, returning ``doc_id, revision, size, text_crc32, shard, slot``.

    Rows are grouped by the ``together`` column. In descending size order, each group is assigned to the shard with
    the fewest bytes, so shard sizes differ by at most the largest group. Ties between shards are broken by lowest
    id, and ties between groups by hash. Slots are numbered from 0 in a deterministic pseudo-random order.

    Null texts and grouping keys are treated as empty strings. Rows with null or duplicate ids each get their own
    slot. Empty input returns no rows.
    """
    text_bytes_sql = "cast(coalesce(text, '') AS binary)"
    metadata_cols = aliased_exprs(
        size=f"bigint(length({text_bytes_sql})) + {ROW_OVERHEAD}",
        text_crc32=f"crc32({text_bytes_sql})",
        group=f"unhex(sha2(coalesce(string(`{together}`), ''), 256))",
    )
    with scratch_folder(docs_df.sparkSession, "shards") as scratch_dir:
        metadata_df = settled(
            docs_df.select("doc_id", revision(), *metadata_cols), f"{scratch_dir}/rows"
        )
        groups_df = settled(
            metadata_df.groupBy("group").agg(F.sum("size").alias("weight")),
            f"{scratch_dir}/groups",
        )
        candidates_df = lookup(
            _add_row_numbers(groups_df, "weight", "number", "group"),
            _compute_shard_quotas(groups_df, shards),
            ["weight"],
            "inner",
        )
        assignments_df = candidates_df.filter("number BETWEEN first AND last").select(
            "group", "shard"
        )
        sharded_df = settled(
            lookup(metadata_df, assignments_df, ["group"], "inner").drop("group"),
            f"{scratch_dir}/sharded",
        )
        return settled(
            _add_row_numbers(sharded_df, "shard", "slot", "doc_id", "revision")
        )


def write_shards(
    docs_df: DataFrame, location: str, shards: int = SHARDS, together: str = "text"
) -> None:
    """Write ``slot, doc_id, text`` to a new Parquet dataset, partitioned by ``shard`` and sorted by ``slot``."""
    texts_df = (
        docs_df.select("doc_id", revision(), "text")
        .select(row_key(), "text")
        .dropDuplicates(["name"])
    )
    sharded_df = (
        assign_shards(docs_df, shards, together)
        .select(row_key(), "shard", "slot", "doc_id")
        .join(texts_df, "name")
    )
    sharded_df.drop("name").orderBy("shard", "slot").write.partitionBy("shard").parquet(
        location
    )


def sharding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards balanced by byte size."""
    return assign_shards(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
