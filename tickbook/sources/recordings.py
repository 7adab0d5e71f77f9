"""Read and fingerprint the archive of binary recordings. A match's id is the CRC-32 of its recording."""

import hashlib
import zlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.dates import date_text, match_date
from tickbook.schemas import to_ddl
from tickbook.sources.files import READ_BUFFER_BYTES, list_folder, flat_map_paths
from tickbook.sources.tables import has_table, read_table

RECORDING_SUFFIX = ".dem"
IS_RECORDING = f"endswith(file_name, '{RECORDING_SUFFIX}')"
FINGERPRINT_FIELDS = {
    "file_name": "string",
    "modified_at": "timestamp",
    "size_bytes": "bigint",
    "match_id": "string",
    "sha256": "string",
}


def match_fingerprint(recordings: DataFrame) -> DataFrame:
    """Replace each recording's content with its size, ``match_id`` and ``sha256``.

    CRC-32 collisions are expected among tens of thousands of matches, so duplicates are identified by SHA-256.
    """
    return recordings.filter(IS_RECORDING).selectExpr(
        "file_name",
        "modified_at",
        "bigint(length(content)) AS size_bytes",
        "format_string('%08x', crc32(content)) AS match_id",
        "sha2(content, 256) AS sha256",
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the recordings in a data folder's ``recordings`` table, falling back to files directly in the folder.

    Each row has ``file_name``, ``modified_at`` and either ``content`` or ``path``. File contents are not read yet.
    """
    if has_table(spark, archive_dir, "recordings"):
        return read_table(spark, archive_dir, "recordings").filter(IS_RECORDING)
    files = list_folder(spark, archive_dir).filter("is_file")
    return files.selectExpr("steps[0] AS file_name", "modified_at", "path").filter(
        IS_RECORDING
    )


def _fingerprint_file(file_system: fs.FileSystem, recording: dict) -> Iterator[dict]:
    checksum = 0
    digest = hashlib.sha256()
    size_bytes = 0
    with file_system.open_input_file(recording["path"]) as source:
        while data := source.read(READ_BUFFER_BYTES):
            checksum = zlib.crc32(data, checksum)
            digest.update(data)
            size_bytes += len(data)
    yield {
        **recording,
        "size_bytes": size_bytes,
        "match_id": f"{checksum:08x}",
        "sha256": digest.hexdigest(),
    }


def read_fingerprints(
    spark: SparkSession, archive_dir: str, predicate: str = "true"
) -> DataFrame:
    """Compute :func:`match_fingerprint` for an archive's recordings, optionally filtered by a SQL predicate.

    Plain files are hashed incrementally, so they may exceed the 2 GiB row size limit.
    """
    recordings = read_archive(spark, archive_dir).filter(predicate)
    if "content" in recordings.columns:
        return match_fingerprint(recordings)
    return flat_map_paths(
        recordings, archive_dir, _fingerprint_file, to_ddl(FINGERPRINT_FIELDS)
    )


def recording_catalog(fingerprints: DataFrame) -> DataFrame:
    """List each recording's size, hashes and the date in its file name, both raw and validated."""
    return fingerprints.select(
        "file_name",
        "size_bytes",
        "match_id",
        "sha256",
        date_text("file_name").alias("date_text"),
        match_date("file_name").alias("match_date"),
    )


def match_fingerprint_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`match_fingerprint` for a data folder or a folder of recordings."""
    return read_fingerprints(spark, data_dir)


def recording_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the :func:`recording_catalog` for a data folder or a folder of recordings."""
    return recording_catalog(read_fingerprints(spark, data_dir))
