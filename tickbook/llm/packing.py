"""Pack documents into training sequences in order, with cut points chosen by dynamic programming."""

import json
import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickbook.functions.expressions import aliased_exprs
from tickbook.llm import arrays
from tickbook.llm.blocks import (
    ROW_BYTES,
    arrow_schema,
    iter_blocks,
    estimate_text_bytes,
)
from tickbook.llm.corpus import read_table, settled
from tickbook.llm.tokenization import (
    BlockTokenizer,
    read_tokenizer,
    supports_word_splitting,
)

# Target text size of the id range that each task packs. A small corpus uses smaller ranges for more parallelism.
RANGE_BYTES = 32 * 1024**2
SMALL_RANGE_BYTES, FEW_RANGES = 2 * 1024**2, 8
# Past this limit, ranges get larger instead, which bounds the size of the boundary list.
MAX_RANGES = 2**16
SAMPLES_PER_RANGE = 64
# Cuts are optimal within each chunk of this much text. Sequences never span chunks.
PACKING_CHUNK_BYTES = 4 * 1024**2

# Document sort order. The text checksum lets a range boundary fall between rows with duplicate or null ids.
_SORT_KEY = ("doc_id", "checksum")
_SENTENCE_ENDS = (".", "!", "?", '."', '!"', '?"')
_LINE_ENDS = ("\n", "。")
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and penalties for splitting a document, measured in padding tokens."""

    capacity: int = 1024
    end_id: int = 0
    between_sentences: int = 8
    inside_sentence: int = 40
    # Interval, in tokens, between candidate cuts within a long sentence.
    sentence_step: int = 32


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the sequence end positions that minimize padding plus penalties. The last position is always included.

    Positions must be positive and increase in steps of at most ``capacity``. Padding up to a cut equals the total
    sequence capacity minus its position, so the best predecessor is the lowest-cost cut within ``capacity``, which a
    monotonic queue keeps at its front. Ties go to the latest cut.
    """
    queue, predecessors = deque([(0, 0)]), {}
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - capacity:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += capacity + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [queue[-1][1]]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[-2::-1]


def _classify_tokens(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return three masks indexed by token id: may end a sentence, always ends a sentence, and starts with a space."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [
        tokenizer.decode([token_id])
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    token_flags = [
        (
            text.endswith(_SENTENCE_ENDS + _LINE_ENDS),
            text.endswith(_LINE_ENDS),
            text[:1] == " ",
        )
        for text in texts
    ]
    return tuple(np.array(token_flags).T.copy())


def _find_candidate_cuts(
    sentence_ends: np.ndarray, doc_offsets: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return cut positions and penalties for sentence ends, document ends, and fixed steps within long sentences."""
    penalty = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalty[sentence_ends], penalty[doc_offsets] = packing.between_sentences, 0
    ends = np.flatnonzero(penalty >= 0)
    step = min(packing.sentence_step, packing.capacity)
    step_counts = (np.diff(ends) - 1) // step
    penalty[
        np.repeat(ends[:-1], step_counts)
        + step * arrays.concat_ranges(np.ones_like(step_counts), step_counts)
    ] = packing.inside_sentence
    positions = np.flatnonzero(penalty >= 0)[1:]
    return positions.tolist(), penalty[positions].tolist()


def _pack_chunk(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    token_flags: tuple,
    packing: PackingConfig,
) -> dict:
    """Pack consecutive documents into sequences numbered from 0 and return their pieces as columns."""
    may_end, always_ends, starts_with_space = token_flags
    end_indices = np.flatnonzero(may_end[token_ids[:-1]])
    end_indices = end_indices[
        always_ends[token_ids[end_indices]]
        | starts_with_space[token_ids[end_indices + 1]]
    ]
    next_doc_indices = np.searchsorted(offsets, end_indices, "right")
    # Keep the end-of-document token with the document's last sentence.
    sentence_ends = (end_indices + next_doc_indices)[
        end_indices + 1 < offsets[next_doc_indices]
    ]
    token_stream = np.insert(token_ids, offsets[1:], packing.end_id)
    doc_offsets = offsets + np.arange(len(offsets))
    cuts = np.array(
        [
            0,
            *choose_cuts(
                *_find_candidate_cuts(sentence_ends, doc_offsets, packing),
                packing.capacity
            ),
        ]
    )
    piece_offsets = np.union1d(cuts, doc_offsets)
    doc_indices, sequence_ids = (
        np.searchsorted(starts, piece_offsets[:-1], "right") - 1
        for starts in (doc_offsets, cuts)
    )
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": piece_offsets[:-1] - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "ids": arrays.to_binary_array(
            token_stream.astype("<u4", copy=False), 4 * piece_offsets
        ),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": sequence_ids,
        "offset": piece_offsets[:-1] - cuts[sequence_ids],
    }


def _sample_range_boundaries(df: DataFrame, range_bytes: int) -> list[dict]:
    """Return keys that split the corpus into ranges of similar size. Sampling is hash-based and deterministic."""
    total_bytes = estimate_text_bytes(df)
    num_ranges = min(
        max(
            math.ceil(total_bytes / range_bytes),
            min(total_bytes // SMALL_RANGE_BYTES, FEW_RANGES),
        ),
        MAX_RANGES,
    )
    if num_ranges < 2:
        return []
    probability = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES) * (
        SAMPLES_PER_RANGE * num_ranges / total_bytes
    )
    sampled_keys = (
        df.filter(F.pmod(F.xxhash64(*_SORT_KEY), 2**53) < probability * 2**53)
        .select(*_SORT_KEY)
        .distinct()
    )
    sorted_keys = sampled_keys.toArrow().sort_by(
        [(column, "ascending") for column in _SORT_KEY], null_placement="at_start"
    )
    start_indices = np.unique(np.arange(num_ranges) * len(sorted_keys) // num_ranges)
    return sorted_keys.take(start_indices[1:]).to_pylist()


def _find_range_index(boundaries: list[dict]) -> Column:
    """Use binary search to count the sorted ``boundaries`` that are less than or equal to the row's key."""
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)), "array<struct<doc_id: bigint, checksum: bigint>>"
    )
    strides = F.lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= F.struct(*_SORT_KEY),
            index + stride,
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one row per packed document piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian uint32 values. Sorting by ``sequence_id`` (not contiguous)
    and ``offset`` reconstructs every document in id order, each followed by the end-of-document token.
    Texts are shuffled once and tokenized once, and each task processes one chunk at a time.

    Null or empty text produces only the end token, and long text spans as many sequences as needed. Null ids sort
    first. Rows with duplicate ids are all packed, ordered by the CRC-32 of their text, and are split across tasks if
    there are many. Empty input returns no rows.
    """
    df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "crc32(coalesce(text, '')) AS checksum"
    )
    schema = arrow_schema(_PIECE_SCHEMA)
    tokenizer_json = read_tokenizer(tokenizer_path)
    boundaries = _sample_range_boundaries(df, range_bytes)
    by_word = supports_word_splitting(tokenizer_json)
    token_flags = _classify_tokens(tokenizer_json)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def pack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the tokenizer there preserves its word cache.
        if "tokenizer" not in broadcast_state.value:
            broadcast_state.value["tokenizer"] = BlockTokenizer(
                broadcast_state.value["definition"], by_word
            )
        tokenizer = broadcast_state.value["tokenizer"]
        num_sequences = 0
        for block in iter_blocks(batches, PACKING_CHUNK_BYTES):
            pieces = _pack_chunk(
                block["doc_id"], *tokenizer.encode(block["text"]), token_flags, packing
            )
            local_sequence_ids = pieces["sequence_id"] + num_sequences
            num_sequences = local_sequence_ids[-1] + 1
            pieces["sequence_id"] = (
                block["range"][0].as_py() << 32
            ) + local_sequence_ids
            yield pa.RecordBatch.from_pydict(pieces, schema)

    partitioned_df = df.withColumn(
        "range", _find_range_index(boundaries)
    ).repartitionById(len(boundaries) + 1, "range")
    return partitioned_df.sortWithinPartitions(*_SORT_KEY, "text").mapInArrow(
        pack_range, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assemble pieces into training sequences with their ``ids``, unpadded ``length`` and piece start ``offsets``.

    A sequence is padded with the end-of-document token unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        *aliased_exprs(
            length="sum(length)",
            offsets="sort_array(collect_list(offset))",
            ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
        )
    )
    padded = F.rpad(
        "ids", 4 * packing.capacity, F.lit(packing.end_id.to_bytes(4, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("length") > 1, padded).otherwise(F.col("ids"))
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 checksum of each piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of at most 1024 tokens."""
    return settled(
        with_checksums(pack_documents(read_table(spark, data_dir, "documents"))).drop(
            "ids"
        )
    )
