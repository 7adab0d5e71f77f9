"""Quality filtering using heuristic rules and a likelihood ratio between trusted documents and the raw corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.llm import arrays, minhash
from tickbook.llm.blocks import apply_text_udf
from tickbook.llm.corpus import (
    count_features,
    collect_histograms,
    read_documents,
    read_table,
    settled,
)
from tickbook.llm.words import (
    Words,
    byte_class,
    hash_byte_ngrams,
    match_byte_class,
    split_words,
    hash_windows,
)
from tickbook.operators.joins import lookup
from tickbook.storage import scratch_folder

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
BUCKET_BITS = 16
MAX_TRUSTED = 200_000
SHINGLE_WORDS = 5
MINHASH_KEYS = 32
# Added to each bucket's trusted count and its expected count from the raw corpus, to limit the effect of rare n-grams.
PSEUDO_COUNT = 2.0
# In nats per n-gram. Text typical of the overall corpus scores about 0.
MIN_SCORE = -0.5

_CORPORA = ("raw", "trusted")
_NGRAM_TYPES = ("words", "trigrams")
# Weights are fixed-point integers so that their sums do not depend on partitioning.
_WEIGHT_SCALE = 2**20
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_WORD_CHAR = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_NOT_LINE_FEED = byte_class(rb"[^\n]")
_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, score double"
)


def _extract_ngram_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-text offsets for each n-gram type."""
    yield arrays.hash_to_range(words.hashes(), 2**BUCKET_BITS), words.offsets
    yield hash_byte_ngrams(
        np.frombuffer(words.data, np.uint8), words.bounds, 3, BUCKET_BITS
    )


def _count_block(block: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    for ngram_type, (buckets, offsets) in zip(
        _NGRAM_TYPES, _extract_ngram_features(split_words(block["text"]))
    ):
        for corpus in _CORPORA:
            weights = np.repeat(
                block[corpus].to_numpy().astype(float), np.diff(offsets)
            )
            yield f"{corpus} {ngram_type}", np.bincount(
                buckets, weights, 2**BUCKET_BITS
            )


def _compute_minhash_keys(texts: pa.Array) -> dict:
    keys, offsets = minhash.compute_min_hashes(
        *minhash.shingle_sets(texts, SHINGLE_WORDS), MINHASH_KEYS
    )
    return {"keys": arrays.to_list_array(offsets, keys)}


def _estimate_group_sizes(docs_df: DataFrame, location: str) -> DataFrame:
    """Return ``content, n_raw, n_trusted`` for each text with near-duplicates, counting distinct texts in its group.

    Group size is the median number of texts sharing each of its MinHash keys. A single key would miss the fixed
    fraction of duplicates whose edits changed that key, and would group unrelated texts that share a passage.
    """
    signatures_df = docs_df.select(
        "content",
        "trusted",
        apply_text_udf(_compute_minhash_keys, "keys array<bigint>")["keys"].alias(
            "keys"
        ),
    )
    with scratch_folder(docs_df.sparkSession, "keys") as scratch_dir:
        distinct_df = signatures_df.groupBy("content").agg(
            *aliased_exprs(trusted="max(trusted)", keys="first(keys)")
        )
        keys_df = settled(distinct_df, f"{scratch_dir}/texts").select(
            "content", "trusted", F.explode("keys").alias("key")
        )
        key_counts_df = keys_df.groupBy("key").agg(
            *aliased_exprs(n_raw="count(*)", n_trusted="count_if(trusted)")
        )
        shared_keys_df = settled(
            key_counts_df.filter("n_raw > 1"), f"{scratch_dir}/shared"
        )
        medians = [
            F.get(
                F.sort_array(F.collect_list(count_col), asc=False),
                MINHASH_KEYS // 2 - 1,
            ).alias(count_col)
            for count_col in ("n_raw", "n_trusted")
        ]
        group_sizes_df = (
            lookup(keys_df.drop("trusted"), shared_keys_df, ["key"], "inner")
            .groupBy("content")
            .agg(*medians)
        )
        return settled(group_sizes_df.filter("n_raw IS NOT NULL"), location)


def _attach_weights(texts: DataFrame, group_sizes_df: DataFrame) -> DataFrame:
    """Return each ``text`` with ``raw`` and ``trusted`` weights, the scaled inverse of its group size per corpus."""
    raw_weight, trusted_weight = (
        F.ceil(_WEIGHT_SCALE / F.greatest(f"n_{corpus}", F.lit(1)))
        for corpus in _CORPORA
    )
    weights = raw_weight.alias("raw"), F.when(
        F.col("trusted"), trusted_weight
    ).otherwise(0).alias("trusted")
    return texts.join(group_sizes_df, "content", "left").select("text", *weights)


def fit_log_ratios(
    docs_df: DataFrame, trusted_df: DataFrame, max_trusted: int = MAX_TRUSTED
) -> np.ndarray:
    """Return a matrix of log(trusted probability / raw probability) for hashed words and hashed byte trigrams.

    The raw multinomials are fitted on all texts. The trusted ones use texts whose ``doc_id`` is in ``trusted_df``,
    capped at a deterministic pseudo-random sample of ``max_trusted`` ids. With no trusted documents, all ratios are 0.

    Exact duplicates count once and are trusted if any copy is. Near-duplicates share a total weight of about one
    text; only trusted members share the trusted weight. Otherwise a duplicated text's words would look indicative
    of the raw corpus, and a good document and all its copies would be rejected just for being duplicated.
    """
    sample_df = (
        trusted_df.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    flagged_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sample_df.withColumn("found", F.lit(1))), "doc_id", "left"
    )
    hashed_df = flagged_df.selectExpr(
        "doc_id", "xxhash64(text) AS content", "text", "found IS NOT NULL AS trusted"
    )
    distinct_df = hashed_df.groupBy("content").agg(
        *aliased_exprs(text="min(text)", trusted="max(trusted)")
    )
    labels = [
        f"{corpus} {ngram_type}" for corpus in _CORPORA for ngram_type in _NGRAM_TYPES
    ]
    with scratch_folder(docs_df.sparkSession, "quality") as scratch_dir:
        weighted_df = _attach_weights(
            distinct_df, _estimate_group_sizes(hashed_df, f"{scratch_dir}/sizes")
        )
        counts_df = settled(
            count_features(weighted_df, _count_block), f"{scratch_dir}/counts"
        )
        raw_counts, trusted_counts = np.split(
            collect_histograms(counts_df, labels, 2**BUCKET_BITS) / _WEIGHT_SCALE, 2
        )
    expected_counts = (
        raw_counts
        * trusted_counts.sum(axis=1, keepdims=True)
        / np.maximum(raw_counts.sum(axis=1, keepdims=True), 1)
    )
    return np.log((trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))


def _count_duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = split_words(texts, _NOT_LINE_FEED)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    line_keys, counts = arrays.value_counts(
        (arrays.parent_indices(lines.offsets).astype(np.int64) << 32 | lines.codes)[
            has_words
        ]
    )
    return np.bincount(line_keys >> 32, counts - 1, len(texts)).astype(np.int64)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    starts, offsets = arrays.sliding_windows(words.offsets, REPEAT_WINDOW)
    keys = hash_windows(arrays.splitmix64(words.codes, seed=1), REPEAT_WINDOW)[starts]
    keys += arrays.parent_indices(offsets).astype(np.uint64)
    order = np.argsort(keys)
    counts = np.diff(arrays.run_offsets(keys[order]))
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    return arrays.sums(
        arrays.interval_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)
        ),
        words.offsets,
    )


def build_quality_column(
    log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> Column:
    """Return a struct column of quality metrics for ``text``, with the filter result in ``kept``.

    ``base_failed`` flags texts with fewer than 10 words, or with over 20% of their words in repeated 5-word windows.
    ``score`` is the mean n-gram log ratio, with both n-gram types weighted equally. A text is kept if it passes
    the rules and ``score >= min_score``. Null text is treated as empty, scores 0 and fails the rules.
    Each row is evaluated only on its full text, regardless of its id or how often it is duplicated.
    """

    def score_texts(texts: pa.Array) -> dict:
        words = split_words(texts)
        mean_log_ratios = [
            arrays.sums(ratios[buckets], offsets) / np.maximum(np.diff(offsets), 1)
            for ratios, (buckets, offsets) in zip(
                log_ratios, _extract_ngram_features(words)
            )
        ]
        score = np.mean(mean_log_ratios, axis=0)
        n_repeat_words = _count_repeated_words(words)
        fails_rules = (words.counts < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
        )
        return {
            "n_words": words.counts,
            "word_chars": arrays.sums(
                match_byte_class(words.data, _WORD_CHAR), words.bounds
            ),
            "n_symbols": arrays.sums(
                match_byte_class(words.data, _SYMBOL), words.bounds
            ),
            "n_dup_lines": _count_duplicate_lines(texts, words),
            "n_repeat_words": n_repeat_words,
            "base_failed": fails_rules,
            "kept": ~fails_rules & (score >= min_score),
            "score": score,
        }

    return apply_text_udf(score_texts, _QUALITY_SCHEMA)


def score_quality(
    docs_df: DataFrame, trusted_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id`` and the :func:`build_quality_column` fields for each row. Empty input returns no rows."""
    quality_col = build_quality_column(fit_log_ratios(docs_df, trusted_df), min_score)
    return docs_df.select("doc_id", quality_col.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    docs_df: DataFrame, trusted_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`build_quality_column` marks as ``kept``, preserving all columns."""
    return docs_df.filter(
        build_quality_column(fit_log_ratios(docs_df, trusted_df), min_score)["kept"]
    )


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents in a corpus directory that are labelled high quality and not flagged as toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, likelihood ratio score and filter result."""
    return settled(
        score_quality(
            read_documents(spark, data_dir), read_trusted_documents(spark, data_dir)
        )
    )
