"""Substring deduplication: remove passages found in an earlier document, using a count-min sketch prefilter.

The first pass shuffles a 32-bit sketch key per window. The second fingerprints and groups only the windows that the
sketch flags as candidates. A count-min sketch never underestimates, so there are no false negatives. To remain
selective, the sketch must grow with the corpus, so it is sharded by hash and never collected on a single node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import arrays
from tickbook.llm.blocks import map_blocks, shard_count
from tickbook.llm.corpus import read_documents, revision, row_key, settled
from tickbook.llm.parcels import ROUTING_SCHEMA, map_shards, parcels
from tickbook.llm.words import Words, split_words, hash_windows

WINDOW_WORDS = 13
SHARD_BYTES = 16 * 1024**2
SKETCH_DEPTH = 3
# At depth 3, this sketch width gives a false positive rate of about 1% for unique windows.
CELLS_PER_WINDOW = 4.0

_LOCATION_SCHEMA = (
    f"{ROUTING_SCHEMA}, doc_id array<bigint>, revision array<int>, position array<int>"
)
_RUN_SCHEMA = "doc_id bigint, revision int, starts array<int>, lengths array<int>"


def estimate_counts(
    keys: np.ndarray, counts: np.ndarray, width: int, depth: int = SKETCH_DEPTH
) -> np.ndarray:
    """Merge sparse sketches (keys and counts) into one count-min sketch and return each key's estimated count."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for row in range(depth):
        cells = arrays.hash_to_range(arrays.splitmix64(keys, row), width)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, counts.astype(np.uint32))
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _get_doc_shards(doc_ids: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard that aggregates the results for each document."""
    return arrays.hash_to_range(arrays.splitmix64(doc_ids), n_shards)


def _get_word_locations(
    block: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Map block-level word indices to document keys and positions within each document."""
    row_idx = arrays.parent_indices(words.offsets)[starts]
    doc_keys = {
        column: block[column].to_numpy()[row_idx] for column in ("doc_id", "revision")
    }
    return doc_keys | {"position": (starts - words.offsets[row_idx]).astype(np.int32)}


def _route_to_doc_shards(
    locations: dict[str, np.ndarray], mask: np.ndarray, n_shards: int
) -> dict:
    locations = {column: values[mask] for column, values in locations.items()}
    return parcels(
        _get_doc_shards(locations["doc_id"], n_shards), n_shards, **locations
    )


def _encode_position_runs(
    doc_id: np.ndarray, revision: np.ndarray, position: np.ndarray
) -> dict:
    """Run-length encode consecutive positions, returning one row per document."""
    order = np.lexsort((position, revision, doc_id))
    order = order[
        arrays.run_start_mask(doc_id[order], revision[order], position[order])
    ]
    doc_id = doc_id[order]
    revision = revision[order]
    position = position[order]
    run_offsets = arrays.run_offsets(doc_id, revision, position - np.arange(len(order)))
    run_starts = run_offsets[:-1]
    doc_offsets = arrays.run_offsets(doc_id[run_starts], revision[run_starts])
    return {
        "doc_id": doc_id[run_starts[doc_offsets[:-1]]],
        "revision": revision[run_starts[doc_offsets[:-1]]],
        "starts": arrays.to_list_array(doc_offsets, position[run_starts]),
        "lengths": arrays.to_list_array(doc_offsets, np.diff(run_offsets)),
    }


def _extract_block_runs(
    block: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs joined to a block, with starts as block-level word indices."""
    starts, offsets = arrays.from_list_array(block["starts"])
    return (
        starts + words.offsets[arrays.parent_indices(offsets)],
        arrays.from_list_array(block["lengths"])[0],
    )


def _join_runs(docs_df: DataFrame, runs_df: DataFrame, how: str) -> DataFrame:
    joined_df = docs_df.select(row_key(), "text").join(
        runs_df.select(row_key(), "starts", "lengths"), "name", how
    )
    return joined_df.select("name.*", "text", "starts", "lengths")


def _sort_deterministically(df: DataFrame) -> DataFrame:
    """Sort within partitions so task retries build the same blocks, since window routing depends on block contents."""
    return df.sortWithinPartitions("doc_id", "revision")


def find_candidate_windows(
    docs_df: DataFrame,
    window_size: int,
    n_shards: int,
    block_bytes: int,
    cells_per_window: float,
) -> DataFrame:
    """Return each document's runs of windows with an estimated corpus-wide count of at least two."""

    def sketch_block(block: pa.RecordBatch) -> dict:
        words = split_words(block["text"])
        starts, _ = arrays.sliding_windows(words.offsets, window_size)
        hashes = hash_windows(words.hashes(), window_size)[starts]
        locations = _get_word_locations(block, words, starts)
        order = np.argsort(hashes)
        run_offsets = arrays.run_offsets(hashes[order])
        # Send only a window's first occurrence in each block to its sketch shard, to limit skew from frequent windows.
        # Later occurrences are known duplicates and go directly to their document's shard with a count of zero.
        count = np.zeros(len(hashes), np.int8)
        count[np.minimum.reduceat(order, run_offsets[:-1])] = np.minimum(
            np.diff(run_offsets), 2
        )
        target_shards = np.where(
            count > 0,
            arrays.hash_to_range(hashes, n_shards),
            _get_doc_shards(locations["doc_id"], n_shards),
        )
        return parcels(
            target_shards,
            n_shards,
            **locations,
            key=hashes.astype(np.int32) * (count > 0),
            count=count,
        )

    def merge_sketches(
        key: np.ndarray, count: np.ndarray, **locations: np.ndarray
    ) -> dict:
        estimates = estimate_counts(key, count, int(cells_per_window * len(key)) + 1)
        return _route_to_doc_shards(locations, (count == 0) | (estimates > 1), n_shards)

    sketch_schema = f"{_LOCATION_SCHEMA}, key array<int>, count array<tinyint>"
    sketches_df = map_blocks(
        _sort_deterministically(docs_df), sketch_block, sketch_schema, block_bytes
    )
    return map_shards(
        map_shards(sketches_df, n_shards, merge_sketches, _LOCATION_SCHEMA),
        n_shards,
        _encode_position_runs,
        _RUN_SCHEMA,
    )


def _flag_duplicate_windows(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of windows whose fingerprint also occurs in a document with a smaller id."""
    order = np.lexsort((low, high))
    run_offsets = arrays.run_offsets(high[order], low[order])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids[order] > np.repeat(
        np.minimum.reduceat(doc_ids[order], run_offsets[:-1]), np.diff(run_offsets)
    )
    return is_duplicate


def _verify_candidate_windows(
    candidates_df: DataFrame, window_size: int, n_shards: int, block_bytes: int
) -> DataFrame:
    """Return each document's runs of candidate windows confirmed to occur in a document with a smaller id."""

    def fingerprint_block(block: pa.RecordBatch) -> dict:
        words = split_words(block["text"])
        starts = arrays.concat_ranges(*_extract_block_runs(block, words))
        high, low = (
            hash_windows(words.hashes(seed), window_size)[starts] for seed in (1, 2)
        )
        locations = _get_word_locations(block, words, starts)
        is_duplicate = _flag_duplicate_windows(high, low, locations["doc_id"])
        target_shards = np.where(
            is_duplicate,
            _get_doc_shards(locations["doc_id"], n_shards),
            arrays.hash_to_range(high, n_shards),
        )
        high, low = (half.view(np.int64) * ~is_duplicate for half in (high, low))
        return parcels(
            target_shards, n_shards, **locations, high=high, low=low, seen=is_duplicate
        )

    def confirm_duplicates(
        high: np.ndarray, low: np.ndarray, seen: np.ndarray, **locations: np.ndarray
    ) -> dict:
        return _route_to_doc_shards(
            locations,
            seen | _flag_duplicate_windows(high, low, locations["doc_id"]),
            n_shards,
        )

    fingerprint_schema = f"{_LOCATION_SCHEMA}, high array<bigint>, low array<bigint>, seen array<boolean>"
    fingerprints_df = map_blocks(
        _sort_deterministically(candidates_df),
        fingerprint_block,
        fingerprint_schema,
        block_bytes,
    )
    return map_shards(
        map_shards(fingerprints_df, n_shards, confirm_duplicates, _LOCATION_SCHEMA),
        n_shards,
        _encode_position_runs,
        _RUN_SCHEMA,
    )


def _remove_block_duplicates(block: pa.RecordBatch, window_size: int) -> dict:
    words = split_words(block["text"])
    data = np.frombuffer(words.data, np.uint8)
    starts, lengths = _extract_block_runs(block, words)
    ends = starts + lengths + window_size - 1
    text_ends = words.bounds[np.searchsorted(words.offsets, starts, "right")]
    removal_ends = np.minimum(np.append(words.starts, len(data))[ends], text_ends)
    keep_mask = ~arrays.interval_mask(words.starts[starts], removal_ends, len(data))
    return {
        "doc_id": block["doc_id"],
        "text": arrays.to_binary_array(
            data[keep_mask],
            arrays.lengths_to_offsets(arrays.sums(keep_mask, words.bounds)),
        ).view(pa.string()),
        "n_words": words.counts,
        "n_removed": arrays.sums(
            arrays.interval_mask(starts, ends, len(words.starts)), words.offsets
        ),
    }


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    cells_per_window: float = CELLS_PER_WINDOW,
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, text, n_words, n_removed`` for every row.

    A word and its trailing whitespace are removed if it is part of a sequence of ``window`` words that also occurs
    in a document with a smaller id. Sequences are compared by 128-bit fingerprints of the original input. Each task
    holds the windows for ``shard_bytes`` of text, or for one longer document. Neither ``shard_bytes`` nor the
    sketch width, set by ``cells_per_window``, affects the result.

    Null text is returned as an empty string. Rows with the same id are never deduplicated against each other, and
    rows with a null id are excluded from matching. Empty input returns no rows.
    """
    texts_df = docs_df.select("doc_id", revision(), "text")
    n_shards = shard_count(texts_df, shard_bytes)
    block_bytes = shard_bytes // 4
    non_null_id_df = texts_df.filter("doc_id IS NOT NULL")
    candidates_df = settled(
        find_candidate_windows(
            non_null_id_df, window, n_shards, block_bytes, cells_per_window
        )
    )
    # Both joins reuse the same shuffle of the texts.
    duplicates_df = _verify_candidate_windows(
        _join_runs(texts_df, candidates_df, "inner"), window, n_shards, block_bytes
    )
    output_schema = "doc_id bigint, text string, n_words bigint, n_removed bigint"
    return map_blocks(
        _join_runs(texts_df, duplicates_df, "left"),
        lambda block: _remove_block_duplicates(block, window),
        output_schema,
    )


def substring_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and the SHA-256 of its remaining words joined by spaces."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_repeated_passages(read_documents(spark, data_dir))
    return settled(
        deduplicated_df.select(
            "doc_id",
            "n_words",
            "n_removed",
            F.sha2(normalized_text, 256).alias("kept_sha256"),
        )
    )
