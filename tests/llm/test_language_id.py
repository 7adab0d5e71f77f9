"""Tests for language mixture estimation on synthetic languages and held-out documents."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import edge_case_documents, write_corpus, sample, table
from tests.support import assert_rows_equal, sample_dir
from tickbook.llm.language_id import (
    fit_proportions,
    identify_languages,
    language_id_query,
    train_language_profiles,
)

SYLLABLES = {
    "aa": "ka lo mi ru ten",
    "bb": "sch ung ver keit ö",
    "cc": "да не ско ви ть",
}


def generate_language_text(lang, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_language_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in (1, 2)
    ]
    return train_language_profiles(
        table(
            spark,
            [
                *rows,
                (None, generate_language_text("aa", 900), None),
                (8, None, "dd"),
                (9, "1 ? 🙂", "ee"),
            ],
        )
    )


def test_estimates_mixture_proportions_and_ignores_single_foreign_word(spark, profiles):
    texts = [
        f"{generate_language_text('aa', 30)}\n{generate_language_text('cc', 70).upper()}",
        f"{generate_language_text('bb', 300)} {generate_language_text('aa', 1)}",
        f"{generate_language_text('cc', 10_000)} {generate_language_text('bb', 15_000)} {generate_language_text('aa', 25_000)}",
    ]
    actual = (
        identify_languages(table(spark, enumerate(texts)), profiles)
        .orderBy("doc_id")
        .collect()
    )
    expected = [{"cc": 0.7, "aa": 0.3}, {"bb": 1.0}, {"aa": 0.5, "bb": 0.3, "cc": 0.2}]
    assert profiles.languages == list(SYLLABLES)
    for row, proportions in zip(actual, expected, strict=True):
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.01)
        assert (
            list(dict(row.mixture)) == list(proportions)
            and (row.lang_pred, row.score) == row.mixture[0]
        )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = [*edge_case_documents(), (100, "12 ?! — 🙂 ½"), (101, "語")]
    actual = identify_languages(table(spark, rows), profiles)
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    ]
    assert_rows_equal(
        actual.selectExpr(
            "doc_id", "lang_pred = 'und' AND score = 0", "score BETWEEN 0 AND 1"
        ),
        expected,
    )


def test_ties_break_alphabetically_and_empty_profiles_return_undetermined(spark):
    tied_docs = table(spark, [(1, "same words", "yy"), (2, "same words", "xx")])
    assert (
        identify_languages(tied_docs, train_language_profiles(tied_docs))
        .first()
        .lang_pred
        == "xx"
    )
    assert (
        identify_languages(tied_docs, train_language_profiles(tied_docs.limit(0)))
        .first()
        .lang_pred
        == "und"
    )


def test_fitted_proportions_maximize_likelihood():
    likelihoods = np.array([[1.0, 0.1, 0.5], [0.05, 1.0, 1.0]])
    counts = np.array([6, 3, 1])
    proportions, loglik = fit_proportions(likelihoods, counts, np.array([0, 3]))
    grid = np.linspace(0, 1, 1001)
    grid_loglik = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods) @ counts
    assert (proportions[0, 0], loglik[0]) == pytest.approx(
        (grid[grid_loglik.argmax()], grid_loglik.max()), abs=1e-3
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    rows = sample("documents")
    labels = {
        row[0]: row[2] for row in rows if zlib.crc32(str(row[0]).encode()) % 4 == 2
    }
    result = language_id_query(spark, sample_dir("sf0.01")).drop("mixture").collect()
    predicted = {row.doc_id: row.lang_pred for row in result if row.held_out}
    assert predicted.keys() == labels.keys() and len(
        predicted.items() & labels.items()
    ) > 0.97 * len(labels)
    mislabeled = [
        (doc_id, text, "xx" if doc_id in labels else lang)
        for doc_id, text, lang, *_ in rows
    ]
    assert_rows_equal(
        language_id_query(spark, write_corpus(tmp_path, documents=mislabeled)).drop(
            "mixture"
        ),
        result,
        1e-5,
    )
