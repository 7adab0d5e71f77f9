"""Test substring deduplication against a reference that indexes every window in a dictionary."""

import hashlib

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
from tickbook.llm.corpus import revision
from tickbook.llm.substring_dedup import (
    CELLS_PER_WINDOW,
    estimate_counts,
    remove_repeated_passages,
    substring_dedup_query,
    find_candidate_windows,
)
from tickbook.session import temporary_settings


def reference_substring_dedup(rows, window_size=13):
    min_doc_id_by_window = {}
    for doc_id, text, *_ in rows:
        for window in (
            word_ngrams(words_of(text), window_size) if doc_id is not None else ()
        ):
            min_doc_id_by_window[window] = min(
                doc_id, min_doc_id_by_window.get(window, doc_id)
            )
    for doc_id, text, *_ in rows:
        words = words_of(text)
        windows = word_ngrams(words, window_size) if doc_id is not None else ()
        duplicate_starts = [
            index
            for index, window in enumerate(windows)
            if min_doc_id_by_window[window] < doc_id
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 60_000, "cells_per_window": 0.001}]
)
def test_edge_cases_match_reference_regardless_of_sketch_size(spark, options):
    rows = edge_case_documents()
    cleaned_rows = remove_repeated_passages(table(spark, rows), **options).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in cleaned_rows
    ]
    assert_rows_equal(actual, reference_substring_dedup(rows))


def test_sample_corpus_matches_reference(spark):
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_substring_dedup(sample("documents"))
    ]
    assert_rows_equal(substring_dedup_query(spark, sample_dir("sf0.01")), expected)


def test_preserves_remaining_whitespace_and_shuffles_texts_once(spark, tmp_path):
    table(
        spark, [(2, "Keep\tthis: a b c\nand\n\nthat a b"), (1, "a  b c")]
    ).write.parquet(f"{tmp_path}/docs")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = remove_repeated_passages(
            spark.read.parquet(f"{tmp_path}/docs"), window=3
        )
        assert_rows_equal(
            cleaned_df.collect(),
            [(1, "a  b c", 3, 0), (2, "Keep\tthis: and\n\nthat a b", 9, 3)],
        )
    assert (
        "ReusedExchange" in cleaned_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("width", [1, 50, 5000])
def test_sketch_never_underestimates_counts(width):
    keys = np.random.default_rng(0).integers(-500, 500, 1000).astype(np.int32)
    true_counts = (keys[:, None] == keys).sum(axis=1)
    assert (estimate_counts(keys, np.ones(1000, np.int8), width) >= true_counts).all()


def test_sketch_false_positive_rate_is_low(spark):
    docs_df = table(
        spark, [(seed, generate_text(seed, 1012)) for seed in range(20)]
    ).select("doc_id", revision(), "text")
    candidates = find_candidate_windows(
        docs_df, 13, 4, 10_000, CELLS_PER_WINDOW
    ).collect()
    assert 0 < sum(sum(row.lengths) for row in candidates) < 0.02 * 20_000
