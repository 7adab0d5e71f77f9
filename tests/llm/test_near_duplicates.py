"""Tests for near-duplicate grouping, using all-pairs Jaccard similarity as the reference."""

import random
from itertools import combinations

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
from tickbook.llm import arrays, minhash, near_duplicates
from tickbook.llm.near_duplicates import (
    SimilarityConfig,
    group_near_duplicates,
    near_dedup_query,
)


def shingles(text):
    words = words_of(text, lower=True)
    return set(word_ngrams(words, min(len(words), 5))) if words else set()


def reference_near_duplicates(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(
        [i for i, row in enumerate(rows) if shingle_sets[i] and row[0] is not None], 2
    ):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if 4 * min_size >= 3 * max_size and 7 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 3 * (min_size + max_size):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    for row, doc_shingles, group in zip(rows, shingle_sets, groups):
        canonical_id = min(rows[member][0] for member in group)
        yield row[0], len(doc_shingles), canonical_id, row[0] == canonical_id


def run_near_dedup(spark, rows, config=SimilarityConfig()):
    return group_near_duplicates(table(spark, rows), config).drop("revision")


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    at_threshold = [numbered_words("a", 0, 104), numbered_words("a", 0, 79)]
    below_threshold = [numbered_words("b", 0, 104), numbered_words("b", 0, 78)]
    chain = [numbered_words("c", start, start + 104) for start in range(120, -1, -12)]
    rows = [
        *edge_case_documents(),
        *enumerate(at_threshold + below_threshold + chain, 100),
    ]
    expected = list(reference_near_duplicates(rows))
    assert [row[2] for row in expected[-15:]] == [100, 100, 102, 103, *[104] * 11]
    assert_rows_equal(run_near_dedup(spark, rows), expected)


def test_finds_matches_between_non_representatives_in_single_bucket(spark, monkeypatch):
    rng = random.Random(5)
    rows = [
        (
            i,
            replace_random_words(
                generate_text(i % 4, rng.randint(90, 110)), i // 2, rng.randint(1, 4)
            ),
        )
        for i in range(160)
    ]
    monkeypatch.setattr(
        minhash,
        "two_permutations",
        lambda seed: (np.zeros(minhash.DIMENSIONS, np.int32),) * 2,
    )
    expected = list(reference_near_duplicates(rows))
    assert 10 < len({row[2] for row in expected}) < 150
    assert_rows_equal(run_near_dedup(spark, rows, SimilarityConfig(bands=1)), expected)


def test_comparisons_are_bounded_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    original = generate_text(1, 150)
    passage = generate_text(2, 60)
    pair_counts = []
    texts = [replace_random_words(original, seed, seed % 6) for seed in range(400)]
    texts += [f"{generate_text(seed, 25)} {passage}" for seed in range(10, 410)]
    verify_pairs = near_duplicates._confirmed

    def count_and_verify_pairs(pairs, *args):
        pair_counts.append(pairs.select("node", "other").distinct().count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    rows = list(enumerate(reversed(texts)))
    assert_rows_equal(run_near_dedup(spark, rows), reference_near_duplicates(rows))
    assert sum(pair_counts) < 10 * len(rows)


def test_sample_corpus_matches_reference(spark):
    assert_rows_equal(
        near_dedup_query(spark, sample_dir("sf0.01")),
        reference_near_duplicates(sample("documents")),
    )


def test_signature_values_are_minima_under_successive_circular_shifts():
    hashes, offsets = minhash.shingle_sets(
        pa.array([generate_text(1, 3000), "short"]), 5
    )
    initial, circulant = permutations = minhash.two_permutations(0)
    signatures = minhash.compute_signatures(hashes, offsets, permutations, 8)
    for signature, indices in zip(
        signatures,
        np.split(
            initial[arrays.hash_to_range(hashes, minhash.DIMENSIONS)], offsets[1:-1]
        ),
    ):
        assert signature.tolist() == [
            np.roll(circulant, -shift)[indices].min() for shift in range(8)
        ]


def test_signatures_estimate_jaccard_and_lsh_bands_find_pairs_at_threshold():
    texts = [
        numbered_words(f"p{pair}w", 0, length)
        for pair in range(500)
        for length in (104, 79)
    ]
    signatures = minhash.compute_signatures(
        *minhash.shingle_sets(pa.array(texts), 5), minhash.two_permutations(0), 128
    )
    band_keys = minhash.compute_band_keys(signatures, 32)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.75, abs=0.01)
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.75**4, abs=0.02
    )
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
