"""Test the array helpers against pure-Python equivalents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import word_ngrams, words_of
from tickbook.llm import arrays
from tickbook.llm.blocks import iter_blocks
from tickbook.llm.words import hash_byte_ngrams, split_words, hash_windows

TEXTS = st.lists(
    st.none() | st.text("aAbÉ語 \t\n\x1f\xa0", max_size=30), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.booleans())
def test_split_words_respects_text_boundaries(texts, lower):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower=lower)
    decoded_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    words_by_text = [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [words_of(text, lower) for text in texts]


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_windows_are_equal(texts, window_size):
    words = split_words(pa.array(texts, pa.string()))
    hashes = hash_windows(words.hashes(), window_size)[
        arrays.sliding_windows(words.offsets, window_size)[0]
    ]
    windows = [
        window for text in texts for window in word_ngrams(words_of(text), window_size)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_byte_ngrams_do_not_depend_on_adjacent_texts(texts, ngram_size):
    def hash_ngrams(batch):
        return hash_byte_ngrams(
            *arrays.from_binary_array(pa.array(batch, pa.string())), ngram_size, 16
        )[0].tolist()

    assert hash_ngrams(texts) == [
        ngram_hash for text in texts for ngram_hash in hash_ngrams([text])
    ]


def test_word_hash_uses_every_byte_and_ignores_context():
    words = [
        f"{'a' * prefix_length}{suffix}"
        for prefix_length in range(70)
        for suffix in "ab\0"
    ]
    isolated_hashes, joined_hashes = (
        split_words(pa.array(texts)).hashes().tolist()
        for texts in (words, ["\t".join(words)])
    )
    assert isolated_hashes == joined_hashes and len(set(isolated_hashes)) == len(words)


def test_iter_blocks_splits_after_oversized_text():
    batch = pa.record_batch({"text": ["a", "b" * 500, None, "", "c"]})
    assert [len(block) for block in iter_blocks([batch, batch[:0]], 400)] == [2, 3]
