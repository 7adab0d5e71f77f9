"""Helpers for running streaming queries with the ``availableNow`` trigger.

Each job processes all available data and then exits, to be restarted by a scheduler. Progress is checkpointed
in ``<output_dir>/_checkpoints``. Late data is never dropped, so there are no watermarks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickbook.session import temporary_settings
from tickbook.sinks.keyed_table import KeyedTable

# State is unbounded without a watermark, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_dir: str,
    checkpoint_name: str,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each new micro-batch and its id.

    The handler must be idempotent, because the last batch may be replayed after a restart.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", f"{output_dir}/_checkpoints/{checkpoint_name}")
        .trigger(availableNow=True)
    )
    with temporary_settings(stream.sparkSession, _ROCKSDB_STATE_CONF):
        query = writer.start()
    query.awaitTermination()


def merge_batch_aggregates(
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    output_dir: str,
) -> DataFrame:
    """Aggregate each micro-batch to one row per key and merge it into the table, which is the job's only state."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(aggregate_batch(batch), batch_id, output_dir)

    process_available_batches(stream, merge_batch, output_dir, table.name)
    return table.read(stream.sparkSession, output_dir)


def upsert_aggregate(
    aggregate: DataFrame, table: KeyedTable, output_dir: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the table, and return the table."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, output_dir)

    process_available_batches(aggregate, merge_batch, output_dir, table.name, "update")
    return table.read(aggregate.sparkSession, output_dir)


def roll_up(
    aggregate: DataFrame,
    group_keys: Sequence[str],
    recompute: Callable[[DataFrame, DataFrame], DataFrame],
    table: KeyedTable,
    output_dir: str,
) -> DataFrame:
    """Roll up a streaming aggregate keyed by ``group_keys`` into a coarser-grained table, and return the table.

    The aggregate is mirrored in an intermediate ledger table. ``recompute(ledger, changed)`` returns the target
    rows affected by a batch's changes. The ledger holds multiple versions of a row until it is compacted; filtering
    on time lets the Parquet reader skip its old files.
    """
    spark = aggregate.sparkSession
    ledger = KeyedTable(f"{table.name}_ledger", dict(aggregate.dtypes), group_keys)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        ledger.merge(batch, batch_id, output_dir)
        versions = ledger.history(spark, output_dir)
        table.merge(
            recompute(versions, versions.filter(f"batch_id = {batch_id}")),
            batch_id,
            output_dir,
        )

    process_available_batches(aggregate, merge_batch, output_dir, table.name, "update")
    return table.read(spark, output_dir)
