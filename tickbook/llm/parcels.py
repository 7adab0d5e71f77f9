"""Shuffle large numbers of small values in parcels: rows that batch the values for one shard into arrays.

Shuffling a row costs far more than shuffling an array element, and adjacent values compress well. Partitioning a block
directly across millions of shards would leave one value per row, so each hop splits at most ``FAN_OUT`` ways:
first to groups of shards, then to progressively smaller groups.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickbook.llm.arrays import to_list_array, from_list_array, run_offsets
from tickbook.llm.blocks import arrow_schema

FAN_OUT = 1024
# With more shards than this, a task processes several shards sequentially.
MAX_TASKS = 2**17
# ``shard`` is the destination shard or shard group. For a group, ``targets`` holds each value's final shard.
ROUTING_SCHEMA = "shard int, targets array<int>"


def _compute_hop_group_sizes(shards: int) -> list[int]:
    """Return the number of shards per group at each shuffle hop."""
    sizes = [1]
    while sizes[0] * FAN_OUT < shards:
        sizes.insert(0, sizes[0] * FAN_OUT)
    return sizes


def _pack_by_shard_group(
    targets: np.ndarray, group_size: int, columns: dict[str, np.ndarray]
) -> dict:
    group_ids = targets // group_size
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(group_ids[order])
    final_targets = (
        to_list_array(offsets, targets[order])
        if group_size > 1
        else pa.nulls(len(offsets) - 1)
    )
    packed = {
        name: to_list_array(offsets, values[order]) for name, values in columns.items()
    }
    return {"shard": group_ids[order[offsets[:-1]]], "targets": final_targets} | packed


def parcels(targets: np.ndarray, shards: int, **columns: np.ndarray) -> dict:
    """Batch values into parcels routed to their target shards, returning the ``ROUTING_SCHEMA`` and array columns."""
    return _pack_by_shard_group(targets, _compute_hop_group_sizes(shards)[0], columns)


def unpack_parcels(batch: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """Flatten parcels into one array per value column, omitting the routing columns."""
    return {
        name: from_list_array(batch[name])[0]
        for name in batch.schema.names
        if name not in ("shard", "targets")
    }


def group_by_shard(df: DataFrame, shards: int) -> GroupedData:
    """Group rows by ``shard``, distributing the shards evenly across partitions."""
    return df.repartitionById(min(shards, MAX_TASKS), "shard").groupBy("shard")


def _route_to_subgroups(
    parcels_df: DataFrame, shards: int, group_size: int
) -> DataFrame:
    """Shuffle parcels by group, salting each across as many tasks as it has shards, and repack them by subgroup."""
    schema = arrow_schema(parcels_df.schema.toDDL())

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                _pack_by_shard_group(
                    from_list_array(batch["targets"])[0],
                    group_size,
                    unpack_parcels(batch),
                ),
                schema,
            )

    salted_df = parcels_df.withColumn(
        "lane", F.spark_partition_id() % (group_size * FAN_OUT)
    )
    partitioned_df = salted_df.repartition(
        min(shards, MAX_TASKS), "shard", "lane"
    ).drop("lane")
    return partitioned_df.sortWithinPartitions("shard").mapInArrow(
        repack, parcels_df.schema
    )


def shuffle_to_shards(parcels_df: DataFrame, shards: int) -> GroupedData:
    """Shuffle parcels through every hop and group them by destination shard."""
    for group_size in _compute_hop_group_sizes(shards)[1:]:
        parcels_df = _route_to_subgroups(parcels_df, shards, group_size)
    return group_by_shard(parcels_df, shards)


def map_shards(
    parcels_df: DataFrame, shards: int, func: Callable[..., dict], ddl: str
) -> DataFrame:
    """Shuffle parcels to their shards and apply ``func`` to each shard, passing its value columns as keyword arguments."""
    schema = arrow_schema(ddl)
    return shuffle_to_shards(parcels_df, shards).applyInArrow(
        lambda table: pa.table(func(**unpack_parcels(table)), schema), ddl
    )
