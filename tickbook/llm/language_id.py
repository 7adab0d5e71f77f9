"""Language identification that models each document as a mixture of languages.

Each word is drawn from one language, with a likelihood computed from its byte n-grams. Expectation-maximisation
estimates the proportions, and a language is added to a document's mixture only if the likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tickbook.llm import arrays
from tickbook.llm.blocks import apply_text_udf
from tickbook.llm.corpus import (
    count_features,
    held_out,
    collect_histograms,
    read_documents,
    settled,
)
from tickbook.llm.words import Words, byte_class, hash_byte_ngrams, split_words
from tickbook.session import collect_bounded
from tickbook.storage import scratch_folder

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
BUCKET_BITS = 16
# Limits the broadcast profiles to 256 MiB.
MAX_LANGUAGES = 1024
# Fraction of each profile's probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.01
# Caps a single word's evidence against a language, in nats, since it may be a name or a loanword.
MAX_EVIDENCE = 12.0
EM_STEPS = 12
# Penalty for each additional language, in nats, scaled by the log of the word count.
LANGUAGE_PENALTY = 3.0
# Limit on text bytes per block times the number of languages, since task memory scales with that product.
_BLOCK_BUDGET = 8 * 1024**2

_LETTER_OR_NOT_ASCII = byte_class(rb"[A-Za-z\x80-\xFF]")
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of hashed n-grams, with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def _count_alphabetic_words(
    texts: pa.Array, groups: np.ndarray
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and count words containing a letter per group, returning ``(words, groups, codes, counts)``."""
    words = split_words(texts, _LETTER_OR_NOT_ASCII, lower=True)
    has_letter = pc.match_substring_regex(
        words.vocabulary.view(pa.string()), r"\pL"
    ).to_numpy(zero_copy_only=False)
    pairs = np.repeat(groups.astype(np.int64), words.counts) << 32 | words.codes
    unique_pairs, counts = arrays.value_counts(pairs[has_letter[words.codes]])
    return words, unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, counts


def _hash_vocabulary_ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash the n-grams of each space-padded vocabulary word, returning buckets and offsets for each n-gram size."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words.vocabulary.view(pa.string())), " ", ""
    )
    return [
        hash_byte_ngrams(*arrays.from_binary_array(padded), n, BUCKET_BITS)
        for n in NGRAM_SIZES
    ]


def _count_block_ngrams(block: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    labels = block["lang"].dictionary_encode()
    words, groups, codes, counts = _count_alphabetic_words(
        block["text"], labels.indices.to_numpy()
    )
    ngrams = _hash_vocabulary_ngrams(words)
    group_offsets = arrays.run_offsets(groups)
    for group_slice in map(slice, group_offsets, group_offsets[1:]):
        for buckets, offsets in ngrams:
            lengths = np.diff(offsets)[codes[group_slice]]
            group_buckets = buckets[
                arrays.concat_ranges(offsets[codes[group_slice]], lengths)
            ]
            histogram = np.bincount(
                group_buckets, np.repeat(counts[group_slice], lengths), 2**BUCKET_BITS
            )
            yield labels.dictionary[groups[group_slice.start]].as_py(), histogram


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train an n-gram profile for each ``lang``. Rows with a null language or no letters are ignored."""
    with scratch_folder(docs.sparkSession, "languages") as tmp_dir:
        counts = settled(
            count_features(docs.select("text", "lang").dropna(), _count_block_ngrams),
            tmp_dir,
        )
        label_rows = collect_bounded(
            counts.select("label").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(row.label for row in label_rows)
        matrix = collect_histograms(counts, languages, 2**BUCKET_BITS)
    probabilities = (1 - SMOOTHING) * matrix / matrix.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / 2**BUCKET_BITS
    return LanguageProfiles(languages, np.log(probabilities).astype(np.float32))


def _word_likelihoods(words: Words, log_probabilities: np.ndarray) -> np.ndarray:
    """Compute each vocabulary word's likelihood in each language, relative to its most likely language."""
    ngrams = _hash_vocabulary_ngrams(words)
    # Every byte is counted once per n-gram size, so average across sizes instead of summing.
    scores = np.mean(
        [
            arrays.sums(log_probabilities.take(buckets, axis=1), offsets)
            for buckets, offsets in ngrams
        ],
        0,
    )
    return np.exp(np.maximum(scores - scores.max(axis=0), -MAX_EVIDENCE))


def fit_proportions(
    likelihoods: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each document's language proportions with EM, returning the proportions and log likelihoods.

    ``likelihoods`` has one row per language and one column per distinct word of each document.
    """
    lengths = np.diff(offsets)
    counts = counts.astype(likelihoods.dtype)
    total_words = arrays.sums(counts, offsets)
    joint = likelihoods / len(likelihoods)
    for _ in range(EM_STEPS if len(likelihoods) > 1 else 1):
        proportions = (
            arrays.sums(joint * (counts / joint.sum(axis=0)), offsets) / total_words
        )
        joint = likelihoods * np.repeat(proportions, lengths, axis=1)
    log_likelihoods = arrays.sums(
        counts * np.log(joint.sum(axis=0), dtype=np.float64), offsets
    )
    return proportions / proportions.sum(axis=0, dtype=np.float64), log_likelihoods


def select_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a language-by-document matrix of proportions, with zeros for unselected languages.

    Uses greedy forward selection: languages are added in descending order of their proportion in the full mixture,
    as long as the log likelihood gain exceeds the penalty.
    """
    ranking = np.argsort(
        -fit_proportions(likelihoods, counts, offsets)[0], axis=0, kind="stable"
    )
    penalties = penalty * np.log1p(arrays.sums(counts, offsets))
    mixtures = np.zeros(ranking.shape)
    best_scores = np.full(len(penalties), -np.inf)
    active = np.arange(len(penalties))
    num_languages = 1
    while len(active) and num_languages <= len(ranking):
        candidates = ranking[:num_languages, active]
        lengths = np.diff(offsets)[active]
        columns = arrays.concat_ranges(offsets[active], lengths)
        candidate_likelihoods = likelihoods[
            np.repeat(candidates, lengths, axis=1), columns
        ]
        proportions, scores = fit_proportions(
            candidate_likelihoods, counts[columns], arrays.lengths_to_offsets(lengths)
        )
        improved = scores - penalties[active] > best_scores[active]
        active = active[improved]
        num_languages = num_languages + 1
        mixtures[candidates[:, improved], active], best_scores[active] = (
            proportions[:, improved],
            scores[improved],
        )
    return mixtures


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Predict each row's languages independently from its full text, returning ``doc_id, lang_pred, score, mixture``.

    ``mixture`` lists the selected languages by descending share of words; ``lang_pred`` and ``score`` come from its
    first entry. Ties are broken by language sort order. Texts that are null or have no letters are labelled ``und``
    with score 0, as are all texts if ``profiles`` has no languages. Null and duplicate ids are preserved, and empty
    input yields empty output.
    """
    labels = [*profiles.languages, UNDETERMINED]
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        profiles.log_probabilities
    )

    def predict(texts: pa.Array) -> dict:
        proportions = np.zeros((len(texts), len(labels)))
        words, row_indices, codes, counts = _count_alphabetic_words(
            texts, np.arange(len(texts))
        )
        if len(row_indices) and len(broadcast_profiles.value):
            offsets = arrays.run_offsets(row_indices)
            likelihoods = _word_likelihoods(words, broadcast_profiles.value).take(
                codes, axis=1
            )
            proportions[row_indices[offsets[:-1]], :-1] = select_mixtures(
                likelihoods, counts, offsets, penalty
            ).T
        ranking = np.argsort(-proportions, axis=1, kind="stable")
        ranked = np.take_along_axis(proportions, ranking, axis=1)
        selected = ranked > 0
        entries = pa.StructArray.from_arrays(
            [pc.take(labels, ranking[selected]), ranked[selected]], ["lang", "share"]
        )
        return {
            "lang_pred": pc.take(
                labels, np.where(selected[:, 0], ranking[:, 0], len(labels) - 1)
            ),
            "score": ranked[:, 0],
            "mixture": arrays.to_list_array(
                arrays.lengths_to_offsets(selected.sum(axis=1)), entries
            ),
        }

    prediction = apply_text_udf(
        predict, _PREDICTION_SCHEMA, _BLOCK_BUDGET // len(labels)
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on three quarters of the documents and predict languages for all of them."""
    docs = read_documents(spark, data_dir, "lang")
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out(4)))
    )
    return predictions.select("doc_id", held_out(4), "lang_pred", "score", "mixture")
