"""Helpers for the cluster's file system and for intermediate results that survive executor loss."""

import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickbook.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme of the file system that Spark would use for it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def require_different_dirs(
    spark: SparkSession, input_dir: str, output_dir: str
) -> None:
    """Raise ``ValueError`` if both folders resolve to the same path, so that a job cannot overwrite its input."""
    if qualify_path(spark, input_dir) == qualify_path(spark, output_dir):
        raise ValueError(
            f"the output folder must differ from the input folder {input_dir}"
        )


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the files and folders that match a glob pattern, using the same syntax as Spark's readers."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the path or glob pattern."""
    return any(glob_paths(spark, pattern))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a path, or 0 if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def make_new_folder(spark: SparkSession, location: str) -> str:
    """Create a folder that must not exist yet, and return its path as resolved by :func:`qualify_path`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    return qualify_path(spark, location)


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a marker file, overwriting any previous content."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as marker_file:
        marker_file.write(text.encode())


def read_marker(spark: SparkSession, location: str) -> str:
    """Read a marker file written by :func:`write_note`, or return an empty string if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as marker_file:
        return marker_file.readAllBytes().decode()


def read_parquet(
    spark: SparkSession, pattern: str, schema: str, **options: str
) -> DataFrame:
    """Read the Parquet paths that match a glob pattern, or return an empty DataFrame if there are none."""
    paths = list(glob_paths(spark, pattern))
    return (
        spark.read.schema(schema).options(**options).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        if not spark.sparkContext.master.startswith("local") and qualify_path(
            spark, folder
        ).startswith("file:"):
            warnings.warn(
                f"{folder} is a local path, so every machine must have the same volume mounted there"
            )
        return folder
    if not is_local(spark.sparkContext.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickbook-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tickbook-{label}-{uuid.uuid4().hex}"


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch folder path, and delete the folder when the ``with`` block exits."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        _remove_scratch_folder(spark, folder)


@contextmanager
def kept_on_failure(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique subfolder path, and delete the subfolder only if the ``with`` block succeeds."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    yield folder
    _remove_scratch_folder(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint in the shared folder."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def stage(
    rows: DataFrame, location: str | None = None, *partition_by: str
) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading it back, by default at a new path in the shared folder.

    Unlike a checkpoint, the staged table supports column and partition pruning, and Spark knows its actual size
    when deciding whether to broadcast it.
    """
    location = location or new_scratch_path(rows.sparkSession, "stage")
    rows.write.partitionBy(*partition_by).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
