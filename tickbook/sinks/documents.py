"""Write one JSON document per row to a deterministic path.

Tasks read and write the files directly. A partitioned write would create a folder per document and commit them
sequentially, and a file scan would list them all first. Neither scales to millions of matches.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tickbook.functions.formatting import safe_name
from tickbook.operators.columns import KEEP_NULLS_OPTIONS
from tickbook.sources.files import open_location, replacing, flat_map_paths
from tickbook.storage import qualify_path

DELIVERY_TRIES = 3
DELIVERY_PAUSE_SECONDS = 1.0


def put_file(file_system: fs.FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and move it into place, so readers never see a partial file.

    The write is idempotent: a retried task writes the same bytes to the same path.
    """
    file_system.create_dir(path.rpartition("/")[0])
    with replacing(file_system, path) as sink:
        for chunk in chunks:
            sink.write(chunk)


def with_retries(
    operation: Callable[[], object], max_attempts: int, retry_delay_seconds: float
) -> None:
    """Call ``operation``, retrying on ``OSError`` after a fixed delay. Re-raise if the last attempt fails."""
    for attempts_left in reversed(range(max_attempts)):
        try:
            operation()
            return
        except OSError:
            if not attempts_left:
                raise
            time.sleep(retry_delay_seconds)


def _file_name_sql(key_columns: Sequence[str]) -> str:
    return f"concat(concat_ws('/', {', '.join(map(safe_name, key_columns))}), '.json') AS name"


def deliver_documents(
    documents: DataFrame,
    folder: str,
    key_columns: Sequence[str],
    max_attempts: int = DELIVERY_TRIES,
    retry_delay_seconds: float = DELIVERY_PAUSE_SECONDS,
) -> int:
    """Write each row, including nulls, to ``<folder>/<value>/.../<value>.json`` using its ``key_columns`` values.

    Only existing documents with the same name are overwritten. Returns the number of documents written.
    """
    location = qualify_path(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_location(location)
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"].to_pylist()):
                write_document = partial(
                    put_file, file_system, f"{root}/{name}", [f"{text}\n".encode()]
                )
                with_retries(write_document, max_attempts, retry_delay_seconds)
            yield batch.select(["name"])

    files_df = documents.selectExpr(
        _file_name_sql(key_columns), f"to_json(struct(*), {KEEP_NULLS_OPTIONS}) AS text"
    )
    return files_df.mapInArrow(write_partition, "name string").count()


def read_documents(keys: DataFrame, folder: str, schema: str) -> DataFrame:
    """Read the document for each row of ``keys``. Fail if one is missing or does not match the schema."""
    _, root = open_location(qualify_path(keys.sparkSession, folder))

    def read_document(file_system: fs.FileSystem, document: dict) -> Iterator[dict]:
        with file_system.open_input_file(f"{root}/{document['name']}") as source:
            yield {"text": source.read()}

    json_df = flat_map_paths(
        keys.selectExpr(_file_name_sql(keys.columns)),
        folder,
        read_document,
        "text string",
    )
    return json_df.selectExpr(
        f"inline(array(from_json(text, '{schema}', map('mode', 'FAILFAST'))))"
    )
