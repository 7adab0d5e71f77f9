"""Detect missing, partially downloaded and duplicate recordings in the archive."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs
from tickbook.sources.recordings import IS_RECORDING, read_fingerprints
from tickbook.sources.tables import read_tables


def new_recordings(listing: DataFrame, archived: DataFrame) -> DataFrame:
    """Return listed recordings whose file name is not in the archive, with the server and time of the first listing."""
    return (
        listing.filter(IS_RECORDING)
        .groupBy("file_name")
        .agg(
            *aliased_exprs(
                server_name="min(struct(listed_at, server_name)).server_name",
                first_listed_at="min(listed_at)",
            )
        )
        .join(archived.select("file_name"), "file_name", "left_anti")
    )


def partial_downloads(recordings: DataFrame, listing: DataFrame) -> DataFrame:
    """Return archived recordings smaller than their latest listed size. Syncing by file name never repairs these."""
    latest_listings = (
        listing.filter(f"{IS_RECORDING} AND size_bytes IS NOT NULL")
        .groupBy("file_name")
        .agg(
            *aliased_exprs(
                offer="min(struct(-unix_micros(listed_at), -size_bytes, server_name, size_bytes))"
            )
        )
    )
    return (
        recordings.selectExpr("file_name", "bigint(length(content)) AS held_bytes")
        .join(latest_listings, "file_name")
        .filter("offer.size_bytes > held_bytes")
        .selectExpr(
            "file_name",
            "held_bytes",
            "offer.size_bytes AS offered_bytes",
            "offer.server_name",
        )
    )


def fingerprint_collisions(fingerprints: DataFrame) -> DataFrame:
    """Classify match IDs shared by several recordings as ``copies`` or a ``collision``, and sum the duplicate bytes."""
    return (
        fingerprints.groupBy("match_id", "sha256", "size_bytes")
        .agg(
            *aliased_exprs(
                copies="count(*)", oldest="min(struct(modified_at, file_name))"
            )
        )
        .groupBy("match_id")
        .agg(
            *aliased_exprs(
                files="sum(copies)",
                contents="count(*)",
                kind="if(count(*) = 1, 'copies', 'collision')",
                first_file="min(oldest).file_name",
                spare_bytes="sum((copies - 1) * size_bytes)",
            )
        )
        .filter("files > 1")
    )


def partial_downloads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`partial_downloads` on the tables in ``data_dir``."""
    return partial_downloads(
        *read_tables(spark, data_dir, "recordings", "server_listing")
    )


def fingerprint_collisions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`fingerprint_collisions` on the tables or recording files in ``data_dir``."""
    return fingerprint_collisions(read_fingerprints(spark, data_dir))
