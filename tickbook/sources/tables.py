"""Readers for the tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.schemas import TABLE_FIELDS, to_ddl
from tickbook.storage import exists

# Approximate micro-batch size limit. A backlog is split into batches that are committed separately.
MICRO_BATCH_BYTES = 64 * 1024**3


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{table_name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in the data folder."""
    return exists(spark, table_path(data_dir, table_name))


def read_as(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read Parquet from any location using the named table's declared schema."""
    return spark.read.schema(to_ddl(TABLE_FIELDS[table_name])).parquet(location)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table from a data folder."""
    return read_as(spark, table_path(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(to_ddl(TABLE_FIELDS[table_name])).option(
        "maxBytesPerTrigger", MICRO_BATCH_BYTES
    )
    # By default, Spark ignores files whose timestamp is over a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a folder, while a glob pattern can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
