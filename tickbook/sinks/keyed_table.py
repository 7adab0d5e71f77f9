"""A merge-on-read table with one row per key, upserted by streaming micro-batches.

Each batch is written to its own Parquet folder (a part) and the parts are merged on read, so write cost is
proportional to batch size. Small parts are compacted periodically. A manifest lists the active parts; a batch or
compaction takes effect only when its manifest is committed, and unreferenced parts are overwritten later.
"""

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs
from tickbook.schemas import Fields, to_ddl
from tickbook.storage import empty_dataframe, read_marker, get_size_bytes, write_note

# Minimum number of parts to compact. The oldest of them must be no larger than the rest combined.
COMPACTION_THRESHOLD = 6


class Manifest(NamedTuple):
    """The id and size in bytes of each active part, oldest first, and the last committed micro-batch id."""

    version: int = 0
    batch_id: int = -1
    parts: Sequence[Sequence[int]] = ()

    def free_part(self) -> int:
        """Return the lowest part id that this manifest does not reference."""
        return next(part_id for part_id in count() if part_id not in dict(self.parts))


@dataclass(frozen=True)
class KeyedTable:
    """A table that merges rows by key.

    ``combine`` maps columns to the aggregate expressions that merge their values; other columns take the latest value.
    ``derive`` defines additional columns computed from the merged result.
    """

    name: str
    fields: Fields
    keys: Sequence[str]
    combine: dict[str, str] = field(default_factory=dict)
    derive: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the current snapshot of the table from ``output_dir``."""
        parts = self.manifest(spark, output_dir).parts
        df = self._read_parts(spark, output_dir, parts)
        columns = (
            f"cast({self.derive.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in self.fields.items()
        )
        return (self._combined(df) if len(parts) > 1 else df).selectExpr(*columns)

    def history(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the stored rows without merging them, each with the ``batch_id`` that last updated it."""
        return self._read_parts(
            spark, output_dir, self.manifest(spark, output_dir).parts
        )

    def manifest(self, spark: SparkSession, output_dir: str) -> Manifest:
        """Read the latest valid manifest. Commits alternate between two files, so one is always intact."""
        manifests = [Manifest()]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    Manifest(
                        **json.loads(
                            read_marker(
                                spark, f"{output_dir}/{self.name}/manifest-{slot}.json"
                            )
                        )
                    )
                )
        return max(manifests, key=lambda manifest: manifest.version)

    def merge(
        self, updates_df: DataFrame, batch_id: int | None, output_dir: str
    ) -> None:
        """Upsert a micro-batch with at most one row per key, unless it has already been committed.

        If ``batch_id`` is None, the next id is used.
        """
        spark = updates_df.sparkSession
        manifest = self.manifest(spark, output_dir)
        batch_id = manifest.batch_id + 1 if batch_id is None else batch_id
        # A replayed batch must still be evaluated, because that is what commits the stream's state.
        part = self._write_part(
            updates_df.selectExpr("*", f"{batch_id} AS batch_id"), output_dir, manifest
        )
        if batch_id > manifest.batch_id:
            manifest = Manifest(manifest.version + 1, batch_id, [*manifest.parts, part])
            self._commit(spark, output_dir, manifest)
            self._compact(spark, output_dir, manifest)

    def _compact(
        self, spark: SparkSession, output_dir: str, manifest: Manifest
    ) -> None:
        """Merge a part with all newer ones once they total at least its size, for logarithmic write amplification."""
        sizes = [size for _, size in manifest.parts]
        start = next(
            (
                i
                for i in range(len(sizes) - COMPACTION_THRESHOLD + 1)
                if sizes[i] <= sum(sizes[i + 1 :])
            ),
            None,
        )
        if start is not None:
            merged_df = self._combined(
                self._read_parts(spark, output_dir, manifest.parts[start:])
            )
            parts = [
                *manifest.parts[:start],
                self._write_part(merged_df, output_dir, manifest),
            ]
            self._commit(
                spark,
                output_dir,
                manifest._replace(version=manifest.version + 1, parts=parts),
            )

    @property
    def _stored(self) -> Fields:
        return {
            name: dtype
            for name, dtype in self.fields.items()
            if name not in self.derive
        } | {"batch_id": "bigint"}

    def _combined(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._stored if name not in self.keys]
        aggregations = {
            name: self.combine.get(name, f"max_by({name}, batch_id)")
            for name in value_columns
        }
        return df.groupBy(*self.keys).agg(*aliased_exprs(**aggregations))

    def _read_parts(
        self, spark: SparkSession, output_dir: str, parts: Sequence[Sequence[int]]
    ) -> DataFrame:
        folders = [f"{output_dir}/{self.name}/part-{part_id}" for part_id, _ in parts]
        schema = to_ddl(self._stored)
        return (
            spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_dataframe(spark, schema)
        )

    def _write_part(
        self, df: DataFrame, output_dir: str, manifest: Manifest
    ) -> tuple[int, int]:
        folder = f"{output_dir}/{self.name}/part-{manifest.free_part()}"
        typed_df = df.selectExpr(
            *(
                f"cast({name} AS {dtype}) AS {name}"
                for name, dtype in self._stored.items()
            )
        )
        typed_df.write.mode("overwrite").parquet(folder)
        return manifest.free_part(), get_size_bytes(df.sparkSession, folder)

    def _commit(self, spark: SparkSession, output_dir: str, manifest: Manifest) -> None:
        manifest_path = f"{output_dir}/{self.name}/manifest-{manifest.version % 2}.json"
        write_note(spark, manifest_path, json.dumps(manifest._asdict()))


def sum_combiner(*columns: str) -> dict[str, str]:
    """Build a ``combine`` mapping that sums the given columns across micro-batches."""
    return {name: f"sum({name})" for name in columns}
