"""Exact corpus word counts and unigram scoring with add-one (Laplace) smoothing."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.llm import arrays
from tickbook.llm.blocks import map_blocks, apply_text_udf
from tickbook.llm.corpus import revision, settled
from tickbook.llm.words import split_words
from tickbook.operators.joins import lookup

# Short words with at least this relative frequency are broadcast; there can be at most 1 / threshold of them.
COMMON_WORD_THRESHOLD = 2**-21
COMMON_WORD_BYTES = 32
# End-of-text token. Words never contain a space, so it cannot collide with one.
END = b" "
WORD_COUNT_SCHEMA = "word binary, count bigint"

_BLOCK_BYTES = 8 * 1024**2
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, known bigint, weight double, rare array<binary>"
)


@dataclass(frozen=True)
class WordCounts:
    """A ``word, count`` table with its total token count (``tokens``) and vocabulary size (``types``)."""

    table: DataFrame
    tokens: int
    types: int


def _count_block(block: pa.RecordBatch) -> dict:
    words = split_words(block["text"], lower=True)
    return {
        "word": pa.concat_arrays([words.vocabulary, pa.array([END])]),
        "count": np.append(np.bincount(words.codes), len(block)),
    }


def count_words(docs: DataFrame, location: str | None = None) -> WordCounts:
    """Count words across all rows, lowercasing A-Z and adding one end-of-text token per row."""
    partial_counts = map_blocks(
        docs.select("text"), _count_block, WORD_COUNT_SCHEMA, _BLOCK_BYTES
    )
    counts_df = settled(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), location
    )
    return WordCounts(
        counts_df, *counts_df.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
    )


def compute_unigram_scores(
    docs: DataFrame,
    counts: WordCounts,
    location: str | None = None,
    common_share: float = COMMON_WORD_THRESHOLD,
) -> DataFrame:
    """Compute each row's unigram log10 probability, returning ``doc_id, revision, n_tokens, n_known, base_score``.

    Common words are scored map-side, so hot keys cannot skew the join that looks up the rare words. The rare
    words are staged at ``location``, which defaults to a new path in the shared directory.
    """
    is_common = (F.col("count") >= common_share * counts.tokens) & (
        F.length("word") <= COMMON_WORD_BYTES
    )
    common_words = counts.table.filter(is_common | (F.col("word") == END)).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (common_words["word"].combine_chunks(), common_words["count"].to_numpy())
    )

    def score_common_words(texts: pa.Array) -> dict:
        known_words, known_counts = broadcast_counts.value
        words = split_words(texts, lower=True)
        indices = pc.index_in(
            pa.concat_arrays([words.vocabulary, pa.array([END])]), known_words
        ).fill_null(-1)
        weights = np.log10(np.append(known_counts, 0)[indices.to_numpy()] + 1)
        is_rare = (weights == 0)[words.codes]
        n_rare = arrays.sums(is_rare, words.offsets)
        return {
            "n_tokens": words.counts + 1,
            "known": words.counts - n_rare + (weights[-1] > 0),
            "weight": arrays.sums(weights[words.codes], words.offsets) + weights[-1],
            "rare": arrays.to_list_array(
                arrays.lengths_to_offsets(n_rare),
                words.vocabulary.take(words.codes[is_rare]),
            ),
        }

    partial_scores = docs.select(
        "doc_id",
        revision(),
        apply_text_udf(score_common_words, _PARTIAL_SCORE_SCHEMA, _BLOCK_BYTES).alias(
            "part"
        ),
    )
    partial_scores = settled(
        partial_scores.selectExpr(
            "doc_id", "revision", "part.*", "monotonically_increasing_id() AS row"
        ),
        location,
    )
    rare_counts = lookup(
        partial_scores.select("row", F.explode("rare").alias("word")),
        counts.table,
        ["word"],
        "inner",
    )
    rare_scores = rare_counts.groupBy("row").agg(
        *aliased_exprs(more_known="count(*)", more_weight="sum(log10(count + 1))")
    )
    log_total = math.log10(counts.tokens + counts.types + 1)
    return partial_scores.join(rare_scores, "row", "left").selectExpr(
        "doc_id",
        "revision",
        "n_tokens",
        "known + coalesce(more_known, 0) AS n_known",
        f"weight + coalesce(more_weight, 0) - n_tokens * {log_total!r}D AS base_score",
    )
