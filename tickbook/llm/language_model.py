"""Score documents with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

The filter is sharded and grows with the corpus. A small filter is broadcast. For a larger one, each block of documents
shuffles its distinct n-grams to the shards instead, which reads the same bits and gives the same scores. The n-grams
are larger than the source text, so scoring runs in passes, and each pass frees its shuffle files before the next.

Training already shuffles the n-grams of the training documents to the shards. Each shard can look them up in the
filter it has just built, so scoring those documents needs no further transfer of the n-grams or the filter.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import arrays
from tickbook.llm.blocks import (
    arrow_schema,
    map_blocks,
    apply_text_udf,
    shard_count,
    estimate_text_bytes,
)
from tickbook.llm.corpus import held_out, read_documents, revision, row_key, settled
from tickbook.llm.frequency_filter import FrequencyFilter
from tickbook.llm.parcels import (
    ROUTING_SCHEMA,
    group_by_shard,
    shuffle_to_shards,
    parcels,
    unpack_parcels,
)
from tickbook.llm.word_counts import (
    WORD_COUNT_SCHEMA,
    WordCounts,
    count_words,
    compute_unigram_scores,
)
from tickbook.llm.words import split_words, hash_windows
from tickbook.operators.joins import lookup, union_all
from tickbook.sources.files import open_location
from tickbook.storage import read_marker, scratch_folder, write_note

ORDER = 3
SHARD_BYTES = 16 * 1024**2
MAX_BROADCAST_BYTES = 128 * 1024**2
# Maximum interpolation weight of a context against all lower orders, and the context count that gives half that weight.
CONTEXT_WEIGHT = 0.25
HALF_WEIGHT_COUNT = 10
# Each pass reads the whole filter, so the number of passes is capped regardless of corpus size. Small inputs use fewer.
SCORING_PASSES = 4

_BLOCKS_PER_SHARD = 4
_BEGIN, _END = arrays.splitmix64(np.arange(2), seed=1)
_FILTER_SCHEMA = "shard int, bits binary"
# A block's request to a shard is one byte string. The response keeps the same order, so n-grams need no identifiers.
_REQUEST_SCHEMA = f"{ROUTING_SCHEMA}, block array<int>, keys array<binary>"
_COUNT_SCHEMA = f"{_REQUEST_SCHEMA}, counts array<binary>"
_RESPONSE_SCHEMA = f"{ROUTING_SCHEMA}, origin array<int>, levels array<binary>"
_BUILD_RESULT_SCHEMA = f"{_FILTER_SCHEMA}, answers array<struct<{_RESPONSE_SCHEMA}>>"
_SCORE_SCHEMA = "doc_id bigint, revision int, score double"


@dataclass(frozen=True)
class Smoothing:
    """Converts filter counts to probabilities by interpolating all orders down to add-one smoothed unigrams."""

    order: int
    scheme: FrequencyFilter
    unigram_total: int

    def log_probabilities(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the log10 probability of each text. ``lookup_levels`` is called once, with all n-gram hashes."""
        hashes, ends_by_order, offsets = _hash_ngrams(texts, self.order)
        counts_by_order = np.split(
            self.scheme.counts(lookup_levels(hashes)),
            np.cumsum([len(ends) for ends in ends_by_order]),
        )
        lower_counts = counts_by_order[0]
        probability = (lower_counts + 1) / self.unigram_total
        for ends, counts in zip(ends_by_order[1:], counts_by_order[1:]):
            context_counts = lower_counts[ends - 1]
            ngram_counts = np.zeros(len(lower_counts))
            # An n-gram cannot be more frequent than its prefix or suffix, which removes most Bloom filter false positives.
            ngram_counts[ends] = np.minimum(
                counts, np.minimum(context_counts, lower_counts[ends])
            )
            weight = (
                CONTEXT_WEIGHT * context_counts / (context_counts + HALF_WEIGHT_COUNT)
            )
            probability[ends] = (1 - weight) * probability[
                ends
            ] + weight * ngram_counts[ends] / np.maximum(context_counts, 1)
            lower_counts = ngram_counts
        probability[offsets[:-1]] = 1
        return arrays.sums(np.log10(np.minimum(probability, 1)), offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A persisted filter (``shard, bits``), its smoothing parameters, and the exact word counts of the training corpus.

    ``own_scores`` holds the :func:`score_documents` result for that corpus if the model was trained with ``score_own``.
    """

    filters: DataFrame
    shards: int
    smoothing: Smoothing
    words: WordCounts
    own_scores: DataFrame | None = None


def _hash_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return n-gram hashes concatenated by order, their last-token indices per order, and per-text token offsets."""
    words = split_words(texts, lower=True)
    offsets = arrays.lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END)
    tokens[offsets[:-1]] = _BEGIN
    tokens[arrays.concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    starts_by_width = {
        width: arrays.sliding_windows(offsets, width)[0]
        for width in range(1, order + 1)
    }
    hashes = np.concatenate(
        [
            hash_windows(tokens, width)[starts]
            for width, starts in starts_by_width.items()
        ]
    )
    return (
        hashes,
        [starts + width - 1 for width, starts in starts_by_width.items()],
        offsets,
    )


def _pack_shard_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Pack each n-gram's shard id into the high 32 bits and its key within the shard into the low 32 bits."""
    return arrays.hash_to_range(hashes, shards) << 32 | hashes.astype(np.uint32)


def _encode_lookup_requests(
    packed_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sorted packed keys into shard ids, compressed delta-encoded keys per shard, and per-shard key offsets."""
    keys = packed_keys.astype(np.uint32)
    offsets = arrays.run_offsets(packed_keys >> 32)
    deltas = np.diff(keys, prepend=np.uint32(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return (
        packed_keys[offsets[:-1]] >> 32,
        arrays.compress_sequences(deltas, offsets),
        offsets,
    )


def _decode_request_keys(requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode lookup requests from several blocks into concatenated keys and per-block offsets."""
    parts = [
        np.cumsum(arrays.decompress_sequence(deltas, np.uint32), dtype=np.uint32)
        for deltas in requests
    ]
    return np.concatenate([np.zeros(0, np.uint32), *parts]), arrays.lengths_to_offsets(
        [len(part) for part in parts]
    )


def _probe(scheme: FrequencyFilter, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return scheme.read(
        bits,
        np.array([0, len(bits)]),
        np.zeros(len(keys), np.intp),
        keys.view(np.int32),
    )


def _build_lookup_responses(
    shard: int,
    block_ids: np.ndarray,
    num_blocks: int,
    levels: np.ndarray,
    offsets: np.ndarray,
) -> dict:
    """Build the parcels that return a shard's frequency levels to the requesting blocks."""
    origin = np.full(len(block_ids), shard, np.int32)
    return parcels(
        block_ids,
        num_blocks,
        origin=origin,
        levels=arrays.compress_sequences(levels, offsets),
    )


def _group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Hash-partition rows into numbered blocks that do not depend on the input partitioning."""
    return group_by_shard(
        df.withColumn("shard", F.pmod(F.hash("doc_id", "revision"), num_blocks)),
        num_blocks,
    )


def _score_from_responses(
    text_blocks: GroupedData, answers: GroupedData, smoothing: Smoothing, shards: int
) -> DataFrame:
    schema = arrow_schema(_SCORE_SCHEMA)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        origin, compressed_levels = unpack_parcels(responses).values()
        levels = np.concatenate(
            [
                arrays.decompress_sequence(payload, np.int16)
                for payload in compressed_levels[np.argsort(origin)]
            ]
        )

        def lookup_levels(hashes: np.ndarray) -> np.ndarray:
            return levels[arrays.distinct(_pack_shard_keys(hashes, shards))[1]]

        scores = smoothing.log_probabilities(block["text"], lookup_levels)
        return pa.table(
            {"doc_id": block["doc_id"], "revision": block["revision"], "score": scores},
            schema,
        )

    return text_blocks.cogroup(answers).applyInArrow(score_block, _SCORE_SCHEMA)


def train_language_model(
    docs: DataFrame,
    location: str,
    order: int = ORDER,
    scheme: FrequencyFilter = FrequencyFilter(),
    shard_bytes: int = SHARD_BYTES,
    score_own: bool = False,
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in all rows and save the model to a new directory.

    Tokens are the words, with A-Z lowercased, plus an end token. The default filter stores every n-gram, including
    singletons, regardless of corpus size. Duplicate rows are counted each time, and null text is treated as empty.
    With ``score_own``, the rows must have a ``doc_id``, and the returned model includes their scores.
    """
    texts = docs.select("text")
    block_bytes = shard_bytes // _BLOCKS_PER_SHARD
    text_bytes = estimate_text_bytes(texts)
    shards = shard_count(texts, shard_bytes, text_bytes)
    num_blocks = shard_count(texts, block_bytes, text_bytes)
    count_schema, response_schema, result_schema = map(
        arrow_schema, (_COUNT_SCHEMA, _RESPONSE_SCHEMA, _BUILD_RESULT_SCHEMA)
    )

    def count_block(block: pa.RecordBatch | pa.Table, block_id: int = 0) -> dict:
        packed_keys, counts = arrays.value_counts(
            _pack_shard_keys(_hash_ngrams(block["text"], order)[0], shards)
        )
        targets, keys, offsets = _encode_lookup_requests(packed_keys)
        block_ids = np.full(len(keys), block_id, np.int32)
        counts = arrays.compress_sequences(counts.astype(np.int32), offsets)
        return parcels(targets, shards, block=block_ids, keys=keys, counts=counts)

    def count_grouped_block(group_key: tuple, block: pa.Table) -> pa.Table:
        return pa.table(count_block(block, group_key[0].as_py()), count_schema)

    def build_filter(group_key: tuple, table: pa.Table) -> pa.Table:
        block_ids, requests, counts = unpack_parcels(table).values()
        keys, offsets = _decode_request_keys(requests)
        keys, inverse = arrays.distinct(keys)
        totals = np.zeros(len(keys), np.int64)
        for key_indices, block_counts in zip(np.split(inverse, offsets[1:]), counts):
            totals[key_indices] += arrays.decompress_sequence(block_counts, np.int32)
        bits = scheme.build(keys.view(np.int32), totals)
        responses = [None]
        if score_own:
            response_rows = _build_lookup_responses(
                group_key[0].as_py(),
                block_ids,
                num_blocks,
                _probe(scheme, bits, keys)[inverse],
                offsets,
            )
            response_rows = pa.RecordBatch.from_pydict(
                response_rows, response_schema
            ).to_struct_array()
            responses = arrays.to_list_array([0, len(response_rows)], response_rows)
        return pa.table(
            {
                "shard": table["shard"][:1],
                "bits": [bits.tobytes()],
                "answers": responses,
            },
            result_schema,
        )

    if score_own:
        text_blocks = _group_by_block(
            docs.select("doc_id", revision(), "text"), num_blocks
        )
        counts = text_blocks.applyInArrow(count_grouped_block, _COUNT_SCHEMA)
    else:
        counts = map_blocks(texts, count_block, _COUNT_SCHEMA, block_bytes)
    build_results = settled(
        shuffle_to_shards(counts, shards).applyInArrow(
            build_filter, _BUILD_RESULT_SCHEMA
        ),
        f"{location}/filters",
    )
    words = count_words(texts, f"{location}/words")
    metadata = {
        "order": order,
        "shards": shards,
        "scheme": asdict(scheme),
        "tokens": words.tokens,
        "types": words.types,
    }
    write_note(docs.sparkSession, f"{location}/model.json", json.dumps(metadata))
    model = load_language_model(docs.sparkSession, location)
    if not score_own:
        return model
    scores = _score_from_responses(
        text_blocks,
        shuffle_to_shards(build_results.select(F.inline("answers")), num_blocks),
        model.smoothing,
        shards,
    )
    return replace(model, own_scores=settled(scores, f"{location}/own_scores"))


def load_language_model(spark: SparkSession, location: str) -> LanguageModel:
    """Load a model saved by :func:`train_language_model`."""
    metadata = json.loads(read_marker(spark, f"{location}/model.json"))
    words = WordCounts(
        spark.read.schema(WORD_COUNT_SCHEMA).parquet(f"{location}/words"),
        metadata["tokens"],
        metadata["types"],
    )
    smoothing = Smoothing(
        metadata["order"],
        FrequencyFilter(**metadata["scheme"]),
        words.tokens + words.types + 1,
    )
    return LanguageModel(
        spark.read.schema(_FILTER_SCHEMA).parquet(f"{location}/filters"),
        metadata["shards"],
        smoothing,
        words,
    )


def _concat_shard_filters(
    filters: pa.Table, shards: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given shards' filters as concatenated 64-bit words and offsets. Missing shards get an empty filter."""
    bits_by_shard = dict(zip(filters["shard"].to_pylist(), filters["bits"]))
    parts = [
        np.frombuffer(
            bits_by_shard[shard].as_buffer() if shard in bits_by_shard else bytes(8),
            np.uint64,
        )
        for shard in shards
    ]
    return np.concatenate(parts), arrays.lengths_to_offsets(
        [len(part) for part in parts]
    )


def _score_by_broadcast(df: DataFrame, model: LanguageModel) -> DataFrame:
    smoothing, shards = model.smoothing, model.shards
    broadcast_filters = df.sparkSession.sparkContext.broadcast(
        _concat_shard_filters(model.filters.toArrow(), range(shards))
    )

    def lookup_levels(hashes: np.ndarray) -> np.ndarray:
        packed_keys, inverse = arrays.distinct(_pack_shard_keys(hashes, shards))
        return smoothing.scheme.read(
            *broadcast_filters.value, packed_keys >> 32, packed_keys.astype(np.int32)
        )[inverse]

    scored = apply_text_udf(
        lambda texts: {"score": smoothing.log_probabilities(texts, lookup_levels)},
        "score double",
    )
    return df.select("doc_id", "revision", scored["score"].alias("score"))


def _read_shard_filter(files: list[str], shard: int) -> np.ndarray:
    """Read one shard's filter from its Parquet file. A shard with no n-grams has no file and gets an empty filter."""
    if not files:
        return np.zeros(1, np.uint64)
    file_system, path = open_location(unquote(files[0]))
    with file_system.open_input_file(path) as source:
        return _concat_shard_filters(
            pq.ParquetFile(source).read(["shard", "bits"], use_threads=False), [shard]
        )[0]


def _score_by_shuffle(
    df: DataFrame, model: LanguageModel, num_blocks: int
) -> DataFrame:
    smoothing, shards = model.smoothing, model.shards
    # When the input is larger than the training corpus, replicate each shard to spread the lookup requests.
    num_replicas = math.ceil(num_blocks / (_BLOCKS_PER_SHARD * shards))
    request_schema, response_schema = map(
        arrow_schema, (_REQUEST_SCHEMA, _RESPONSE_SCHEMA)
    )

    def build_requests(group_key: tuple, block: pa.Table) -> pa.Table:
        shard_ids, keys, _ = _encode_lookup_requests(
            arrays.value_counts(
                _pack_shard_keys(
                    _hash_ngrams(block["text"], smoothing.order)[0], shards
                )
            )[0]
        )
        block_ids = np.full(len(keys), group_key[0].as_py(), np.int32)
        targets = shard_ids * num_replicas + block_ids % num_replicas
        return pa.table(
            parcels(targets, shards * num_replicas, block=block_ids, keys=keys),
            request_schema,
        )

    def serve_requests(
        group_key: tuple, request_rows: pa.Table, filter_files: pa.Table
    ) -> pa.Table:
        block_ids, requests = unpack_parcels(request_rows).values()
        keys, offsets = _decode_request_keys(requests)
        levels = _probe(
            smoothing.scheme,
            _read_shard_filter(
                filter_files["file"].to_pylist(), group_key[0].as_py() // num_replicas
            ),
            keys,
        )
        return pa.table(
            _build_lookup_responses(
                group_key[0].as_py(), block_ids, num_blocks, levels, offsets
            ),
            response_schema,
        )

    text_blocks = _group_by_block(df, num_blocks)
    # Filters are incompressible and can be much larger than the requests, so shuffle only their file paths.
    replica_expr = f"explode(sequence(shard * {num_replicas}, (shard + 1) * {num_replicas} - 1)) AS shard"
    replica_files = model.filters.selectExpr(
        "shard", "_metadata.file_path AS file"
    ).selectExpr(replica_expr, "file")
    grouped_requests = shuffle_to_shards(
        text_blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), shards * num_replicas
    )
    responses = grouped_requests.cogroup(
        group_by_shard(replica_files, shards * num_replicas)
    ).applyInArrow(serve_requests, _RESPONSE_SCHEMA)
    return _score_from_responses(
        text_blocks, shuffle_to_shards(responses, num_blocks), smoothing, shards
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    block_bytes: int = SHARD_BYTES // _BLOCKS_PER_SHARD,
    location: str | None = None,
) -> DataFrame:
    """Return ``doc_id, revision, score`` per row, where the score is the log10 probability of the text and end token.

    Null or empty text is scored as just the end token. Add-one smoothing covers out-of-vocabulary words, so every score
    is finite; a model trained on no data scores 0. Null and duplicate ids pass through, and empty input returns no rows.
    If the model is too large to broadcast, the scores are written to ``location``, by default in the shared directory.
    """
    df = docs.select("doc_id", revision(), "text")
    filter_bytes = model.filters.agg(F.sum(F.length("bits"))).first()[0] or 0
    if filter_bytes + 8 * model.shards <= max_broadcast_bytes:
        return _score_by_broadcast(df, model)
    text_bytes = estimate_text_bytes(df)
    num_passes = min(SCORING_PASSES, 1 + 2 * text_bytes // max(filter_bytes, 1))
    num_blocks = shard_count(df, block_bytes * num_passes, text_bytes)

    def score_pass(pass_index: int) -> DataFrame:
        pass_df = df.filter(
            F.pmod(F.xxhash64("doc_id", "revision"), num_passes) == pass_index
        )
        return settled(
            _score_by_shuffle(pass_df, model, num_blocks),
            location and f"{location}/{pass_index}",
        )

    return union_all(*map(score_pass, range(num_passes)))


def language_model_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 6/7 of the documents."""
    docs = read_documents(spark, data_dir)
    with scratch_folder(spark, "language-model") as scratch_dir:
        model = train_language_model(
            docs.filter(~held_out(7)), scratch_dir, score_own=True
        )
        held_out_scores = score_documents(
            docs.filter(held_out(7)), model, location=f"{scratch_dir}/turns"
        )
        scores = settled(
            union_all(model.own_scores, held_out_scores), f"{scratch_dir}/scores"
        ).select(row_key(), "score")
        unigram_scores = compute_unigram_scores(
            docs, model.words, f"{scratch_dir}/rare"
        ).withColumn("name", row_key())
        joined = lookup(unigram_scores, scores.dropDuplicates(["name"]), ["name"])
        train_tokens = F.lit(model.words.tokens).cast("bigint").alias("train_tokens")
        return settled(
            joined.select(
                "doc_id",
                held_out(7),
                "n_tokens",
                "n_known",
                train_tokens,
                "base_score",
                "score",
            )
        )
