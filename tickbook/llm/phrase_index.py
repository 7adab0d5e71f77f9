"""Positional inverted index with phrase and proximity search.

The index is partitioned by document. Each row is a segment containing the postings for a few megabytes of text, so
even the most frequent term's posting list is distributed across all tasks and is never shuffled to index or search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import arrays
from tickbook.llm.blocks import arrow_schema, map_blocks, estimate_text_bytes
from tickbook.llm.corpus import revision
from tickbook.llm.parcels import group_by_shard
from tickbook.llm.words import Words, byte_class, split_words
from tickbook.storage import new_scratch_path, read_parquet, scratch_folder, stage

SEGMENT_BYTES = 4 * 1024**2
# Approximate text size of each block of query phrases. Each block requires one scan of the index.
PHRASE_BYTES = 4 * 1024**2
CANDIDATE_BATCH_SIZE = 2**19

_TERM_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, revisions array<int>, lengths array<int>, "
    "terms array<binary>, frequencies array<int>, positions array<int>"
)
_PHRASE_SCHEMA = "block int, item_ids array<string>, counts array<bigint>, vocabulary array<binary>, codes array<int>"
_MATCH_SCHEMA = "segment bigint, ordinal int, doc_id bigint, item_id string, start bigint, `end` bigint"
# Segment rows are large, so the Parquet writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def _split_terms(texts: pa.Array) -> Words:
    """Split texts into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return split_words(texts, _TERM_BYTES, lower=True)


def _index_block(block: pa.RecordBatch) -> dict:
    words = _split_terms(block["text"])
    postings = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    columns = {
        "doc_ids": block["doc_id"],
        "revisions": block["revision"],
        "lengths": words.counts,
        "terms": words.vocabulary,
        "frequencies": np.bincount(words.codes),
        "positions": postings.astype(np.int32),
    }
    return {
        name: arrays.to_list_array([0, len(values)], values)
        for name, values in columns.items()
    }


def build_index(
    docs_df: DataFrame, location: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write a positional index of all rows to a new Parquet directory and return it.

    Each segment stores ``positions`` grouped in ``terms`` order, numbered consecutively across its documents.
    """
    segments_df = map_blocks(
        docs_df.select("doc_id", revision(), "text"),
        _index_block,
        _SEGMENT_SCHEMA,
        segment_bytes,
    )
    segments_df.withColumn("segment", F.monotonically_increasing_id()).write.options(
        **_PARQUET_OPTIONS
    ).parquet(location)
    return open_index(docs_df.sparkSession, location)


def open_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the segments of a stored index."""
    return spark.read.schema(f"segment bigint, {_SEGMENT_SCHEMA}").parquet(location)


def list_indexed_documents(index_df: DataFrame) -> DataFrame:
    """List indexed rows with their word counts. ``(segment, ordinal)`` is a unique key even if ``doc_id`` is not."""
    entries_df = index_df.selectExpr(
        "segment",
        "posexplode(arrays_zip(doc_ids, revisions, lengths)) AS (ordinal, entry)",
    )
    return entries_df.selectExpr(
        "segment",
        "ordinal",
        "entry.doc_ids doc_id",
        "entry.revisions revision",
        "bigint(entry.lengths) n_words",
    )


class _Segment:
    """Posting lists for one segment, with vectorized lookup of term windows."""

    def __init__(self, row: pa.RecordBatch):
        self.terms = row["terms"].flatten()
        self.frequencies = row["frequencies"].flatten().to_numpy()
        self.positions = row["positions"].flatten().to_numpy()
        self.documents = arrays.lengths_to_offsets(row["lengths"].flatten().to_numpy())
        self._lists = arrays.lengths_to_offsets(self.frequencies)
        postings = (
            arrays.parent_indices(self._lists).astype(np.int64) << 32 | self.positions
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def _next(self, term_ids: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past all positions if none."""
        term_keys = term_ids << 32
        return (
            self._postings[
                np.searchsorted(
                    self._postings, term_keys + np.maximum(min_positions, 0)
                )
            ]
            - term_keys
        )

    def _intersect(
        self, windows: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect each window's posting lists, rarest first, subtracting each term's offset within the window."""
        frequency_order = np.argsort(self.frequencies[windows], axis=1)
        rarest = windows[np.arange(len(windows)), frequency_order[:, 0]]
        window_idx = np.repeat(np.arange(len(windows)), self.frequencies[rarest])
        start = (
            self.positions[
                arrays.concat_ranges(self._lists[rarest], self.frequencies[rarest])
            ]
            - frequency_order[window_idx, 0]
        )
        for offsets in frequency_order.T[1:]:
            expected = start + offsets[window_idx]
            within_slop = (
                self._next(windows[window_idx, offsets[window_idx]], expected - slop)
                <= expected + slop
            )
            window_idx = window_idx[within_slop]
            start = start[within_slop]
        return window_idx, start

    def occurrences(
        self, windows: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, start and end of every in-order match that lies within a single document."""
        window_idx, start = self._intersect(windows, slop)
        end = start + windows.shape[1]
        if slop:
            window_idx = np.repeat(window_idx, slop + 1)
            start = (start[:, None] - np.arange(slop + 1)).ravel()
            end = start
            for offset, term_ids in enumerate(windows.T):
                next_positions = self._next(term_ids[window_idx], end)
                within_slop = next_positions <= start + offset + (slop if offset else 0)
                window_idx = window_idx[within_slop]
                start = start[within_slop]
                end = next_positions[within_slop] + 1
        within_doc = (
            end <= self.documents[np.searchsorted(self.documents, start, "right")]
        )
        return window_idx[within_doc], start[within_doc], end[within_doc]


def _merge_overlaps(
    item_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans for each item."""
    order = np.lexsort((start, item_idx))
    item_idx, start, item_keys = (
        item_idx[order],
        start[order],
        item_idx[order].astype(np.int64) << 32,
    )
    running_max_end = np.maximum.accumulate(item_keys + end[order])
    group_starts = np.flatnonzero(
        item_keys + start >= np.append(0, running_max_end)[:-1]
    )
    return (
        item_idx[group_starts],
        start[group_starts],
        np.maximum.reduceat(end[order], group_starts),
    )


def _iter_term_windows(
    phrases: pa.RecordBatch, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the item indices and term codes of a block's sliding windows, grouped by window length."""
    codes, n_words = (
        arrays.from_list_array(phrases[name])[0] for name in ("codes", "counts")
    )
    lengths = np.minimum(n_words, window_size)
    offsets = arrays.lengths_to_offsets(n_words)
    for length in np.unique(lengths[lengths > 0]):
        item_idx = np.flatnonzero(lengths == length)
        window_counts = n_words[item_idx] - length + 1
        starts = arrays.concat_ranges(offsets[item_idx], window_counts)
        yield np.repeat(item_idx, window_counts), codes[
            starts[:, None] + np.arange(length)
        ]


def _search_segment(row: pa.RecordBatch, window_size: int, slop: int) -> Iterator[dict]:
    """Yield the matches for a row that pairs an index segment with a block of query items."""
    segment = _Segment(row)
    segment_term_ids = (
        pc.index_in(row["vocabulary"].flatten(), segment.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    for window_items, codes in _iter_term_windows(row, window_size):
        windows = segment_term_ids[codes]
        has_all_terms = (windows >= 0).all(axis=1)
        window_items = window_items[has_all_terms]
        windows = windows[has_all_terms]
        for chunk in arrays.stretches(
            segment.frequencies[windows].min(axis=1), CANDIDATE_BATCH_SIZE
        ):
            window_idx, start, end = segment.occurrences(windows[chunk], slop)
            item_idx, start, end = _merge_overlaps(
                window_items[chunk][window_idx], start, end
            )
            ordinal = np.searchsorted(segment.documents, start, "right") - 1
            yield {
                "segment": pa.repeat(row["segment"][0], len(item_idx)),
                "ordinal": ordinal,
                "doc_id": row["doc_ids"].flatten().take(ordinal),
                "item_id": row["item_ids"].flatten().take(item_idx),
                "start": start - segment.documents[ordinal],
                "end": end - segment.documents[ordinal],
            }


def _store_phrases(
    items_df: DataFrame, block_bytes: int, location: str
) -> list[DataFrame]:
    """Tokenize items on the executors and stage them in blocks. Return a DataFrame of at most one row per block."""
    texts_df = items_df.selectExpr("string(item_id) AS item_id", "text").filter(
        "text IS NOT NULL"
    )
    n_blocks = math.ceil(estimate_text_bytes(texts_df) / block_bytes)
    schema = arrow_schema(_PHRASE_SCHEMA)
    if not n_blocks:
        return []

    def encode_block(block: pa.Table) -> pa.Table:
        words = _split_terms(block["text"])
        item_ids = block["item_id"].combine_chunks()
        columns = {
            "item_ids": item_ids,
            "counts": words.counts,
            "vocabulary": words.vocabulary,
            "codes": words.codes,
        }
        list_columns = {
            name: arrays.to_list_array([0, len(values)], values)
            for name, values in columns.items()
        }
        return pa.table({"block": block["shard"][:1]} | list_columns, schema)

    sharded_df = texts_df.distinct().withColumn(
        "shard", F.pmod(F.hash("item_id", "text"), n_blocks)
    )
    staged_df = stage(
        group_by_shard(sharded_df, n_blocks).applyInArrow(encode_block, _PHRASE_SCHEMA),
        location,
        "block",
    )
    return [
        staged_df.filter(F.col("block") == block_id) for block_id in range(n_blocks)
    ]


def _write_matches(
    index_df: DataFrame,
    phrases_df: DataFrame,
    window_size: int,
    slop: int,
    location: str,
) -> None:
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            for matches in _search_segment(row, window_size, slop):
                yield pa.RecordBatch.from_pydict(matches, schema)

    # Each task reads the single-row phrase block directly; a broadcast join would first collect it on the driver.
    index_df.crossJoin(phrases_df.hint("shuffle_replicate_nl")).mapInArrow(
        search_partition, _MATCH_SCHEMA
    ).write.parquet(location)


def find_phrases(
    index_df: DataFrame,
    items_df: DataFrame,
    window_size: int,
    slop: int = 0,
    location: str | None = None,
    phrase_bytes: int = PHRASE_BYTES,
) -> DataFrame:
    """Return the word spans ``[start, end)`` where an indexed document matches a phrase from an item's ``text``.

    A phrase is any ``window_size`` consecutive words, or an entire shorter item with at least one word. ``slop`` is
    the total number of intervening words allowed. Overlapping matches for an item are usually merged into one
    span. Results are written to ``location``, which defaults to a new path in the shared scratch directory.
    """
    location = location or new_scratch_path(index_df.sparkSession, "matches")
    with scratch_folder(index_df.sparkSession, "phrases") as scratch_dir:
        for block_id, block_df in enumerate(
            _store_phrases(items_df, phrase_bytes, scratch_dir)
        ):
            _write_matches(
                index_df, block_df, window_size, slop, f"{location}/block-{block_id}"
            )
    return read_parquet(index_df.sparkSession, f"{location}/block-*", _MATCH_SCHEMA)
