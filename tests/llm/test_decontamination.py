"""Tests for phrase and proximity search, using a brute-force scan as the reference."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    ascii_lower,
    edge_case_documents,
    generate_text,
    sample,
    table,
    word_ngrams,
)
from tests.support import assert_rows_equal, sample_dir
from tickbook.llm.decontamination import (
    decontamination_query,
    find_contamination,
    summarize_matches,
)
from tickbook.llm.phrase_index import build_index, find_phrases, open_index


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_match_end(words, start, window, slop):
    remaining = list(window)
    for end, word in enumerate(words[start : start + len(window) + slop], start + 1):
        remaining = remaining[1:] if word == remaining[0] else remaining
        if not remaining:
            return end


def reference_contamination(rows, items, window_size=10, slop=0):
    prefix_len = 1 if slop else 2
    windows_by_prefix = defaultdict(list)
    for item_id, text in items:
        for window in word_ngrams(
            terms(text), max(min(len(terms(text)), window_size), 1)
        ):
            windows_by_prefix[window[:prefix_len]].append((item_id, window))
    for doc_id, text, *_ in rows:
        words = terms(text)
        matched_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for prefix in {(words[start],), tuple(words[start : start + prefix_len])}:
                for item_id, window in windows_by_prefix.get(prefix, ()):
                    if end := find_match_end(words, start, window, slop):
                        matched_positions.update(range(start, end))
                        matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def test_edge_case_documents_and_items_match_reference(spark):
    rows = edge_case_documents()
    items = [
        (9, generate_text(1, 60)),
        (10, generate_text(1, 30).upper()),
        (10, "ONE!"),
        (2, "la " * 11),
        (2, "la " * 11),
    ]
    items += [
        (None, "a line"),
        (4, None),
        (5, ""),
        (6, "?!"),
        (7, "one one"),
        (8, "É"),
        (11, generate_text(12, 20_000)),
    ]
    actual = find_contamination(table(spark, rows), table(spark, items, "benchmark"))
    assert_rows_equal(
        actual.select("doc_id", "n_words", "n_hit", "item_ids"),
        reference_contamination(rows, items),
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_across_segments_and_item_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    rows = [
        (
            doc_id,
            " ".join(rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randrange(30))),
        )
        for doc_id in range(80)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcdefg", k=rng.randrange(2, 8))))
        for item_id in range(14)
    ]
    build_index(table(spark, rows), f"{tmp_path}/index", segment_bytes=400)
    index = open_index(spark, f"{tmp_path}/index")
    matches = find_phrases(
        index,
        table(spark, items, "benchmark"),
        4,
        slop,
        f"{tmp_path}/matches",
        phrase_bytes=300,
    )
    actual = summarize_matches(index, matches).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert_rows_equal(actual, reference_contamination(rows, items, 4, slop))
    assert index.count() > 10 and len(list(tmp_path.glob("matches/block-*"))) == 2


def test_spans_are_word_offsets_relative_to_document(spark):
    docs = table(
        spark, [(1, "x y z"), (2, "So: the quick, brown fox; THE quick red fox")]
    ).coalesce(1)
    actual = find_contamination(
        docs, table(spark, [(5, "the quick brown fox")], "benchmark"), window=3
    )
    assert dict(actual.select("doc_id", "spans").collect()) == {1: [], 2: [(1, 5, "5")]}


def test_items_are_neither_collected_nor_broadcast(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("the items left the executors")

    rows = [(1, generate_text(1, 40)), (2, generate_text(2, 40))]
    items = [(5, generate_text(1, 20))]
    docs = table(spark, rows)
    benchmark = table(spark, items, "benchmark")
    with monkeypatch.context() as patch:
        for method in ("toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(type(benchmark), method, fail_if_called)
        patch.setattr(type(spark.sparkContext), "broadcast", fail_if_called)
        actual = find_contamination(docs, benchmark)
    assert_rows_equal(
        actual.select("doc_id", "n_words", "n_hit", "item_ids"),
        reference_contamination(rows, items),
    )


def test_sample_corpus_matches_reference(spark):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_contamination(
            sample("documents"), sample("benchmark")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(decontamination_query(spark, sample_dir("sf0.01")), expected)
