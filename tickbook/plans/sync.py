"""Build the list of recordings to fetch. A separate tool downloads them; no server is contacted here."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.archive import new_recordings
from tickbook.sinks.tables import write_table
from tickbook.sources.recordings import read_archive
from tickbook.sources.tables import read_table
from tickbook.storage import new_scratch_path


def recording_sync(
    spark: SparkSession, listing_dir: str, archive_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``fetch_list`` table with the server recordings missing from the archive, and return it.

    ``listing_dir`` contains the ``server_listing`` table. A recording is dropped from the list once it is archived.
    """
    missing_recordings = new_recordings(
        read_table(spark, listing_dir, "server_listing"),
        read_archive(spark, archive_dir),
    )
    return write_table(missing_recordings, output_dir, "fetch_list")


def recording_sync_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`recording_sync` on a data folder, writing to a new scratch folder."""
    return recording_sync(spark, data_dir, data_dir, new_scratch_path(spark, "sync"))
