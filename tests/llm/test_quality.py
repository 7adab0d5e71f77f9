"""Test quality rules against a pure-Python reference, and likelihood-ratio scores against held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    edge_case_documents,
    replace_random_words,
    generate_text,
    sample,
    table,
    word_ngrams,
    words_of,
)
from tests.support import assert_rows_equal, sample_dir
from tickbook.llm.arrays import hash_to_range
from tickbook.llm.corpus import read_documents
from tickbook.llm.quality import (
    BUCKET_BITS,
    PSEUDO_COUNT,
    fit_log_ratios,
    score_quality,
    quality_rules_query,
    read_trusted_documents,
)
from tickbook.llm.words import split_words


def reference_quality_metrics(rows):
    for doc_id, text, *_ in rows:
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        ngram_counts = Counter(ngrams := word_ngrams(words, 5))
        n_repeated_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        )
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated_words, failed


def numbered_words(count):
    return " ".join(f"w{index}" for index in range(count))


def test_falls_back_to_rules_without_trusted_documents(spark):
    boundary_texts = [numbered_words(9), numbered_words(10), "<a> #*$%&| ^"]
    boundary_texts += [
        f"a b c d e {numbered_words(n_filler_words)} a b c d e"
        for n_filler_words in (39, 40)
    ]
    rows = [*edge_case_documents(), *enumerate(boundary_texts, 100)]
    scored_df = score_quality(
        table(spark, rows), table(spark, [], "labels"), min_score=0.0
    )
    assert_rows_equal(
        scored_df, [(*row, not row[-1], 0.0) for row in reference_quality_metrics(rows)]
    )
    assert [
        row.kept
        for row in scored_df.filter("doc_id BETWEEN 103 AND 104")
        .sort("doc_id")
        .collect()
    ] == [False, True]


def test_sample_corpus_matches_reference(spark):
    result = quality_rules_query(spark, sample_dir("sf0.01"))
    assert_rows_equal(
        result.drop("kept", "score"), reference_quality_metrics(sample("documents"))
    )


def test_error_rates_are_low_on_held_out_labels(spark):
    data_dir = sample_dir("sf0.01")
    scored_df = score_quality(
        read_documents(spark, data_dir),
        read_trusted_documents(spark, data_dir).filter("doc_id % 2 = 0"),
    )
    predictions = dict(
        scored_df.filter("NOT base_failed AND doc_id % 2 = 1")
        .select("doc_id", "kept")
        .collect()
    )
    confusion_matrix = Counter(
        (quality, predictions[doc_id])
        for doc_id, quality, _ in sample("labels")
        if doc_id in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, False] >= 10
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_score_penalizes_trailing_noise_and_is_length_normalized(spark):
    noise = generate_text(99, 900).upper().replace(" ", "!! ")
    rows = [(seed, generate_text(seed, 300)) for seed in range(30)]
    rows += [
        (50, noise),
        (51, f"{noise} {noise}"),
        (52, f"{generate_text(52, 300)} {noise}"),
    ]
    docs_df = table(spark, rows)
    trusted_df = table(spark, [(None,), *[(seed,) for seed in range(20)] * 2], "labels")
    scores = dict(
        score_quality(docs_df, trusted_df).select("doc_id", "score").collect()
    )
    assert min(scores[seed] for seed in range(20, 30)) > -0.2 and scores[52] < -0.5
    assert abs(scores[50] - scores[51]) < 0.01
    sampled_ratios = fit_log_ratios(docs_df, trusted_df, max_trusted=3)
    assert np.array_equal(
        sampled_ratios,
        fit_log_ratios(
            docs_df.repartition(2), trusted_df.repartition(5), max_trusted=3
        ),
    )


def test_exact_duplicates_do_not_bias_model(spark):
    base_text = f"{generate_text(40, 200)} {numbered_words(100)}"
    rows = [*((seed, generate_text(seed, 300)) for seed in range(30)), (40, base_text)]
    docs_df = table(spark, rows)
    duplicated_df = table(
        spark,
        [
            *rows,
            (None, base_text),
            *((doc_id, base_text) for doc_id in range(100, 400)),
        ],
    )
    trusted_rows = [(seed,) for seed in range(20)]
    trusted_df = table(spark, trusted_rows, "labels")
    assert np.array_equal(
        fit_log_ratios(duplicated_df, trusted_df), fit_log_ratios(docs_df, trusted_df)
    )
    assert score_quality(duplicated_df, trusted_df).filter("NOT kept").isEmpty()
    trusted_duplicate_df, trusted_original_df = (
        table(spark, [*trusted_rows, (doc_id,)], "labels") for doc_id in (250, 40)
    )
    assert np.array_equal(
        fit_log_ratios(duplicated_df, trusted_duplicate_df),
        fit_log_ratios(docs_df, trusted_original_df),
    )


def test_near_duplicates_are_weighted_as_roughly_one_document(spark):
    base_text = f"{generate_text(40, 100)} {numbered_words(200)}"
    rows = [*((seed, generate_text(seed, 300)) for seed in range(30)), (40, base_text)]
    near_duplicates = [
        (doc_id, replace_random_words(base_text, doc_id, 5))
        for doc_id in range(100, 1100)
    ]
    trusted_df = table(spark, [(seed,) for seed in range(20)], "labels")
    baseline_score, score_with_duplicates = (
        score_quality(table(spark, corpus), trusted_df)
        .filter("doc_id = 40")
        .first()
        .score
        for corpus in (rows, rows + near_duplicates)
    )
    assert abs(score_with_duplicates - baseline_score) < 0.1


def test_documents_sharing_only_a_passage_keep_full_weight(spark):
    rows = [
        (seed, f"{generate_text(seed, 300)} {numbered_words(50)}") for seed in range(40)
    ]
    docs_df = table(spark, [*rows, (50, generate_text(50, 350))])
    trusted_df = table(spark, [(50,)], "labels")
    bucket = hash_to_range(split_words(pa.array(["w7"])).hashes(), 2**BUCKET_BITS)[0]
    assert np.isclose(
        fit_log_ratios(docs_df, trusted_df)[0, bucket],
        np.log(PSEUDO_COUNT / (40 / 41 + PSEUDO_COUNT)),
    )


@pytest.mark.parametrize(
    "copy",
    [(3, "zq"), (1, generate_text(1, 300))],
    ids=["tiny share of the corpus", "repeated row"],
)
def test_single_duplicate_does_not_change_log_ratios(spark, copy):
    rows = [(0, generate_text(0, 100_000)), (1, generate_text(1, 300)), (2, "zq")]
    trusted_df = table(spark, [(1,)], "labels")
    baseline_ratios, ratios_with_duplicate = (
        fit_log_ratios(table(spark, corpus), trusted_df)
        for corpus in (rows, [*rows, copy])
    )
    assert np.array_equal(baseline_ratios, ratios_with_duplicate)
