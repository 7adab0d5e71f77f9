"""Tests for the Bloom filter language model, using an exact-count implementation as the reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    edge_case_documents,
    generate_text,
    sample,
    table,
    word_ngrams,
    words_of,
)
from tests.support import assert_rows_equal, sample_dir
from tickbook.llm import language_model, parcels
from tickbook.llm.corpus import settled
from tickbook.llm.frequency_filter import FrequencyFilter
from tickbook.llm.language_model import (
    CONTEXT_WEIGHT,
    HALF_WEIGHT_COUNT,
    language_model_scores_query,
    score_documents,
    train_language_model,
)
from tickbook.llm.word_counts import count_words, compute_unigram_scores

BEGIN, END = " begin", " end"
ROWS = edge_case_documents()
TRAINING_ROWS = ROWS[::2] + ROWS[7:8]
LOW_ERROR_FILTER = FrequencyFilter(bits_per_entry=1000, bits_set=12)


def tokens(text):
    return [*words_of(text, lower=True), END]


def reference_unigram_scores(rows, training_rows):
    counts = Counter(token for row in training_rows for token in tokens(row[1]))
    total = counts.total() + len(counts) + 1
    for doc_id, text, *_ in rows:
        freqs = [counts[token] for token in tokens(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((count + 1) / total) for count in freqs
        )


def reference_trigram_scores(rows, training_rows, scheme=None):
    exact_counts = Counter(
        ngram
        for _, text in training_rows
        for n in (1, 2, 3)
        for ngram in word_ngrams([BEGIN, *tokens(text)], n)
    )
    total = (
        sum(
            count + 1
            for ngram, count in exact_counts.items()
            if len(ngram) == 1 and ngram != (BEGIN,)
        )
        + 1
    )
    counts = (
        Counter(
            dict(
                zip(
                    exact_counts,
                    scheme.counts(scheme.levels(list(exact_counts.values()))),
                )
            )
        )
        if scheme
        else exact_counts
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / total
        weight = (
            CONTEXT_WEIGHT
            * counts[ngram[:-1]]
            / (counts[ngram[:-1]] + HALF_WEIGHT_COUNT)
        )
        return (1 - weight) * probability(ngram[1:]) + weight * counts[ngram] / (
            counts[ngram[:-1]] or 1
        )

    for doc_id, text in rows:
        doc_tokens = (BEGIN, *tokens(text))
        yield doc_id, sum(
            math.log10(probability(doc_tokens[max(end - 3, 0) : end]))
            for end in range(2, len(doc_tokens) + 1)
        )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    return train_language_model(
        table(spark, TRAINING_ROWS),
        model_dir,
        scheme=LOW_ERROR_FILTER,
        shard_bytes=130_000,
    )


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_bytes": 0, "block_bytes": 20_000}]
)
def test_edge_case_scores_match_reference_with_and_without_broadcast(
    spark, model, options
):
    scores = score_documents(table(spark, ROWS), model, **options).drop("revision")
    assert_rows_equal(
        scores,
        reference_trigram_scores(ROWS, TRAINING_ROWS, LOW_ERROR_FILTER),
        tolerance=1e-5,
    )


@pytest.mark.parametrize("common_share", [0, 0.001, 2])
def test_unigram_scores_are_independent_of_broadcast_threshold(
    spark, model, common_share
):
    scores = compute_unigram_scores(
        table(spark, ROWS), model.words, common_share=common_share
    )
    assert_rows_equal(
        scores.drop("revision"), reference_unigram_scores(ROWS, TRAINING_ROWS)
    )


def test_singleton_ngram_scores_match_exact_count_model(spark, tmp_path):
    training_rows = [
        (1, "each of these words comes once"),
        (2, "twice over"),
        (3, "twice over"),
    ]
    rows = [*training_rows, (4, "these words twice"), (5, "comes"), (6, "unseen")]
    trained_model = train_language_model(
        table(spark, training_rows), str(tmp_path), scheme=LOW_ERROR_FILTER
    )
    for options in ({}, {"max_broadcast_bytes": 0}):
        scores = score_documents(table(spark, rows), trained_model, **options).drop(
            "revision"
        )
        assert_rows_equal(
            scores, reference_trigram_scores(rows, training_rows), tolerance=1e-5
        )


def shuffled_bytes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size())
    )


def test_non_broadcast_scoring_bounds_peak_shuffle_bytes_per_ngram(
    spark, tmp_path, monkeypatch
):
    rows = [(doc_id, generate_text(doc_id, 500)) for doc_id in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    shuffle_sizes = []
    large_model = train_language_model(docs, str(tmp_path))

    def collect_and_measure(df):
        collected = df.collect()
        shuffle_sizes.append(shuffled_bytes(df._jdf.queryExecution().executedPlan()))
        return collected

    def measure_and_materialize(df, location):
        return settled(
            spark.createDataFrame(collect_and_measure(df), df.schema), location
        )

    monkeypatch.setattr(language_model, "settled", measure_and_materialize)
    assert_rows_equal(
        collect_and_measure(score_documents(docs, large_model, max_broadcast_bytes=0)),
        score_documents(docs, large_model),
    )
    assert 0 < max(shuffle_sizes) < 4 * sum(3 * len(tokens(text)) for _, text in rows)


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_training_scores_match_scores_from_saved_filter(
    spark, tmp_path, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    docs = table(spark, TRAINING_ROWS)
    high_error_filter = FrequencyFilter(bits_per_entry=6)
    trained_model = train_language_model(
        docs,
        str(tmp_path),
        scheme=high_error_filter,
        shard_bytes=130_000,
        score_own=True,
    )
    assert_rows_equal(trained_model.own_scores, score_documents(docs, trained_model))


@pytest.mark.parametrize("rows", [TRAINING_ROWS, []])
def test_training_scores_match_reference(spark, tmp_path, rows):
    trained_model = train_language_model(
        table(spark, rows), str(tmp_path), scheme=LOW_ERROR_FILTER, score_own=True
    )
    assert_rows_equal(
        trained_model.own_scores.drop("revision"),
        reference_trigram_scores(rows, rows, LOW_ERROR_FILTER),
        tolerance=1e-5,
    )


@pytest.mark.parametrize("rows", [[(1, "two words"), (2, None)], []])
def test_non_broadcast_model_is_scanned_once_for_small_input(
    spark, model, tmp_path, rows
):
    scores = score_documents(
        table(spark, rows), model, max_broadcast_bytes=0, location=str(tmp_path)
    )
    assert_rows_equal(
        scores.drop("revision"),
        reference_trigram_scores(rows, TRAINING_ROWS, LOW_ERROR_FILTER),
        tolerance=1e-5,
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_non_broadcast_filter_is_not_shuffled(spark, tmp_path, monkeypatch):
    large_model = train_language_model(
        table(spark, TRAINING_ROWS), f"{tmp_path}/a model+", scheme=LOW_ERROR_FILTER
    )
    monkeypatch.setattr(language_model, "settled", lambda df, location: df)
    rows = [(1, "two words")]
    scores = score_documents(table(spark, rows), large_model, max_broadcast_bytes=0)
    actual = [(row.doc_id, row.score) for row in scores.collect()]
    assert_rows_equal(
        actual,
        reference_trigram_scores(rows, TRAINING_ROWS, LOW_ERROR_FILTER),
        tolerance=1e-5,
    )
    filter_bytes = large_model.filters.selectExpr("sum(length(bits))").first()[0]
    assert (
        0
        < shuffled_bytes(scores._jdf.queryExecution().executedPlan())
        < filter_bytes / 100
    )


def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path):
    empty_docs = table(spark, [])
    docs = table(spark, [(1, "two words")])
    empty_model = train_language_model(empty_docs, str(tmp_path))
    for broadcast_limit in (0, 1000):
        assert_rows_equal(
            score_documents(docs, empty_model, broadcast_limit).drop("revision"),
            [(1, 0.0)],
        )
    assert_rows_equal(
        compute_unigram_scores(docs, count_words(empty_docs)).drop("revision"),
        [(1, 3, 0, 0.0)],
    )


def test_filter_never_underestimates_and_rarely_overestimates():
    scheme = FrequencyFilter()
    keys = np.arange(-50_000, 50_000, dtype=np.int32)
    counts = np.random.default_rng(0).zipf(1.8, len(keys))
    data = scheme.build(keys, counts)
    actual = scheme.read(data, np.array([0, len(data)]), np.zeros(len(keys), int), keys)
    assert (actual >= scheme.levels(counts)).all() and (
        actual > scheme.levels(counts)
    ).mean() < 0.006
    quantized = scheme.counts(scheme.levels(counts))
    assert (quantized[counts == 1] == 1).all()
    assert (
        np.abs(np.log(quantized[counts > 1] / counts[counts > 1])).max()
        <= math.log(scheme.base) / 2
    )


def test_sample_corpus_matches_reference_and_held_out_scores_beat_baseline(spark):
    rows = sample("documents")
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    result = language_model_scores_query(spark, sample_dir("sf0.01"))
    assert_rows_equal(
        result.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_unigram_scores(rows, training_rows),
    )
    train_tokens = sum(len(tokens(row[1])) for row in training_rows)
    assert_rows_equal(
        result.filter("NOT held_out").select("doc_id", "train_tokens"),
        [(row[0], train_tokens) for row in training_rows],
    )
    gain_per_token, improved_fraction = (
        result.filter("held_out")
        .selectExpr(
            "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
        )
        .first()
    )
    assert gain_per_token > 0.1 and improved_fraction > 0.8
