"""Event store with one typed Parquet table per event type, each covering all matches.

Layout under the store's root::

    tables/event=<name>/load=<id>/   rows that one run appended to one table
    quarantine/load=<id>/            lines that the run quarantined, each with a reason
    sources/load=<id>/               logs or folders that the run ingested

Ingesting new matches only adds partitions. Re-ingesting a source first rewrites the partitions that contain
its old rows, which are looked up in ``sources`` without scanning the rest of the store. Compaction merges
each day's loads into a single load whose id is that date.
"""

import math
import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.formatting import PLAIN_NAME, safe_name
from tickbook.functions.parsing import cast_fields, try_cast_value
from tickbook.operators.joins import lookup, union_all
from tickbook.schemas import EVENT_FIELDS, Fields, to_ddl
from tickbook.session import run_concurrently, temporary_settings
from tickbook.sinks.journal import finish_rewrites_within, rewrite
from tickbook.storage import (
    glob_paths,
    empty_dataframe,
    read_parquet,
    scratch_folder,
    get_size_bytes,
)

# Use few tasks for rare event types, to avoid writing one small file per input partition.
MIN_TASK_BYTES = 512 * 1024
# Let each task keep a file open per output partition, so Spark does not have to sort its rows by partition first.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# Event types with identical fields share a layout and are written by one job. Undeclared types have no fields.
_LAYOUTS: list[Fields] = [
    {},
    *{to_ddl(fields): fields for fields in EVENT_FIELDS.values()}.values(),
]
_LOAD_DATE_SQL = "substring_index(load, 'T', 1)"
_QUARANTINE_LAYOUT_ID = len(_LAYOUTS)
_TABLE_LAYOUT_ENTRIES_SQL = ", ".join(
    f"'{name}', {_LAYOUTS.index(fields)}" for name, fields in EVENT_FIELDS.items()
)


class EventStore:
    """Read, write and maintain the event tables.

    Each row has the metadata columns in ``stamps``, ``table_name``, ``seq``, its declared fields, and any other
    fields as strings in ``extra``. The first metadata column identifies the row's source log or folder.
    """

    def __init__(
        self, spark: SparkSession, root: str, stamps: Fields, from_csv: bool = False
    ):
        self.spark = spark
        self.root = root
        self.stamps = stamps
        self.from_csv = from_csv
        self.source = next(iter(stamps))
        self._common = {**stamps, "table_name": "string", "seq": "bigint"}

    def table(self, name: str, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read one event table, optionally restricted to the given loads."""
        event_glob = name if re.fullmatch(PLAIN_NAME, name) else "*~*"
        fields = {
            **self._common,
            **EVENT_FIELDS.get(name, {}),
            "extra": "map<string,string>",
        }
        return self._read("tables", f"event={event_glob}/", fields, load_ids).filter(
            F.col("table_name") == name
        )

    def all_rows(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the common columns of all tables, plus ``tick`` from either the declared field or ``extra``."""
        fields = {**self._common, "tick": "bigint", "extra": "map<string,string>"}
        events_df = self._read("tables", "event=*/", fields, load_ids)
        return events_df.withColumn(
            "tick",
            F.coalesce("tick", F.expr(try_cast_value("extra['tick']", "bigint"))),
        )

    def quarantine(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the quarantined lines, each with its ``reason``."""
        return self._read(
            "quarantine",
            "",
            {**self._common, "line": "string", "reason": "string"},
            load_ids,
        )

    def sources(self) -> DataFrame:
        """Return each source and its match id for every load that may contain it: original or compacted daily."""
        sources_df = self._read(
            "sources", "", {self.source: "string", "match_id": "string"}, None
        )
        return sources_df.withColumn(
            "load", F.expr(f"explode(array_distinct(array(load, {_LOAD_DATE_SQL})))")
        )

    def loads_of(self, sources_df: DataFrame) -> list[str]:
        """Return the ids of the loads that may contain rows from the given sources."""
        return _collect_distinct_values(
            self.sources().join(sources_df, self.source, "left_semi"), "load"
        )

    def append(self, records_df: DataFrame, sources_df: DataFrame) -> str:
        """Append records as a new load and return its id.

        ``records_df`` has the metadata columns, ``table_name``, ``seq``, the string map ``fields``, the raw ``line``,
        and a ``reason`` for rows to quarantine. ``sources_df`` lists their sources, each with its ``match_id``.
        """
        load_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        # Write the sources first, so a rerun can find the partial output of an interrupted run.
        sources_df.select(self.source, "match_id").write.parquet(
            f"{self.root}/sources/load={load_id}"
        )
        routed_df = records_df.selectExpr(
            *self._common,
            "reason",
            "if(reason IS NULL, fields, NULL) AS fields",
            "if(reason IS NULL, NULL, line) AS line",
            f"if(reason IS NULL, coalesce(map({_TABLE_LAYOUT_ENTRIES_SQL})[table_name], 0), {_QUARANTINE_LAYOUT_ID}) AS layout",
        )
        # Parse the input once and stage it partitioned by layout, so each typed write reads only its own rows.
        with scratch_folder(self.spark, "fanout") as staging_dir:
            with temporary_settings(routed_df.sparkSession, _CONCURRENT_WRITERS_CONF):
                routed_df.write.partitionBy("layout").parquet(staging_dir)

            def write_layout(layout_id: int) -> None:
                folder = f"{staging_dir}/layout={layout_id}"
                if num_tasks := math.ceil(
                    get_size_bytes(self.spark, folder) / MIN_TASK_BYTES
                ):
                    self._write(
                        self.spark.read.schema(routed_df.schema)
                        .parquet(folder)
                        .coalesce(num_tasks),
                        layout_id,
                        load_id,
                    )

            with temporary_settings(self.spark, _CONCURRENT_WRITERS_CONF):
                run_concurrently(
                    self.spark, write_layout, range(_QUARANTINE_LAYOUT_ID + 1)
                )
        return load_id

    def remove(self, sources_df: DataFrame) -> None:
        """Delete only the rows that belong to the given entries of :meth:`sources`."""
        load_ids = _collect_distinct_values(sources_df, "load")
        if not load_ids:
            return
        columns = (
            self.source,
            "load",
            "regexp_replace(input_file_name(), '/[^/]*$', '') AS location",
        )
        existing_df = union_all(
            self.all_rows(load_ids).selectExpr(*columns),
            self.quarantine(load_ids).selectExpr(*columns),
        )

        def rewrite_partition(location: str) -> None:
            folder = unquote(location)
            stale_df = sources_df.filter(
                F.col("load") == folder.rpartition("=")[2]
            ).select(self.source)
            rewrite(
                lookup(
                    self.spark.read.parquet(folder),
                    stale_df,
                    [self.source],
                    "left_anti",
                ),
                folder,
            )

        affected_df = existing_df.distinct().join(
            sources_df, [self.source, "load"], "left_semi"
        )
        run_concurrently(
            self.spark,
            rewrite_partition,
            _collect_distinct_values(affected_df, "location"),
        )

    def compact(self) -> None:
        """Rewrite every table with one partition per day and evenly sized files."""

        def compact_table(folder: str) -> None:
            if sample_partition := next(
                glob_paths(self.spark, f"{folder}/load=*"), None
            ):
                schema = self.spark.read.parquet(sample_partition).schema.add(
                    "load", "string"
                )
                df = (
                    self.spark.read.schema(schema)
                    .parquet(folder)
                    .withColumn("load", F.expr(_LOAD_DATE_SQL))
                )
                rewrite(df.hint("rebalance", "load"), folder, "load")

        patterns = ("tables/event=*", "quarantine", "sources")
        folders = [
            folder
            for pattern in patterns
            for folder in glob_paths(self.spark, f"{self.root}/{pattern}")
        ]
        run_concurrently(self.spark, compact_table, folders)

    def recover(self) -> None:
        """Complete the pending rewrites of an interrupted run. Call this before modifying the store."""
        for parent in ("", "/tables", "/tables/event=*", "/quarantine"):
            finish_rewrites_within(self.spark, self.root + parent)

    def _write(self, records_df: DataFrame, layout_id: int, load_id: str) -> None:
        if layout_id == _QUARANTINE_LAYOUT_ID:
            records_df.select(*self._common, "line", "reason").write.parquet(
                f"{self.root}/quarantine/load={load_id}"
            )
            return
        declared_fields = _LAYOUTS[layout_id]
        known_names_sql = ", ".join(
            f"'{name}'" for name in ("match_id", *declared_fields)
        )
        is_extra = f"name NOT IN ({known_names_sql}) AND NOT (name = 'event_name' AND value <=> table_name)"
        if self.from_csv:
            is_extra += " AND value != ''"
        typed_df = records_df.selectExpr(
            *self._common,
            *cast_fields(declared_fields, self.from_csv),
            f"map_filter(fields, (name, value) -> {is_extra}) AS extra",
            f"{'table_name' if declared_fields else safe_name('table_name')} AS event",
            f"'{load_id}' AS load",
        )
        # Dynamic partition overwrite stages each job's files separately, so concurrent jobs can share an output folder.
        writer = typed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("event", "load").parquet(f"{self.root}/tables")

    def _read(
        self,
        subdir: str,
        table_glob: str,
        fields: Fields,
        load_ids: Sequence[str] | None,
    ) -> DataFrame:
        schema = to_ddl({**fields, "load": "string"})
        if load_ids is not None and not load_ids:
            return empty_dataframe(self.spark, schema)
        load_glob = "" if load_ids is None else "load={" + ",".join(load_ids) + "}"
        base_path = f"{self.root}/{subdir}"
        return read_parquet(
            self.spark,
            f"{base_path}/{table_glob}{load_glob}",
            schema,
            basePath=base_path,
        ).drop("event")


def _collect_distinct_values(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct values. Used for folder names, so the result is no larger than Spark's file index."""
    return [row[0] for row in df.select(column).distinct().collect()]
