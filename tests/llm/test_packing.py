"""Packing tests: check tokens against the tokenizer, cut points against brute force, and chunks by reassembly."""

import json
import zlib
from functools import cache
from itertools import accumulate, combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import edge_case_documents, generate_text, sample, table
from tests.support import assert_rows_equal, sample_dir
from tickbook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    choose_cuts,
    pack_documents,
    packing_query,
    with_checksums,
)
from tickbook.llm.tokenization import (
    BlockTokenizer,
    read_tokenizer,
    supports_word_splitting,
)

FRAGMENTS = [
    *" \n\t\r\xa0\x85 \u3000\x1c'.,7é語🙂",
    "  ",
    "the",
    "'s",
    "ll",
    "<|endoftext|>",
]


@cache
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


def encode_text(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_tokenizer():
    return BlockTokenizer(read_tokenizer(), by_word=True, cache_bytes=2000)


def place_of(row):
    doc_id, text = row[0], (row[1] or "").encode()
    return doc_id is not None, doc_id, zlib.crc32(text), text


def assert_packed(result, rows, capacity):
    """Assert that the chunks reconstruct all documents in order, and return the length of each sequence."""
    chunks = result.orderBy("sequence_id", "offset").collect()
    remaining = iter(chunks)
    for doc_id, text, *_ in sorted(rows, key=place_of):
        ids = np.array([*encode_text(text), 0], "<u4")
        start = 0
        while start < len(ids):
            chunk = next(remaining)
            assert (chunk.doc_id, chunk.start, chunk.doc_tokens) == (
                doc_id,
                start,
                len(ids),
            )
            assert 0 < chunk.length <= len(ids) - start
            assert chunk.ids_crc32 == zlib.crc32(ids[start : start + chunk.length])
            start += chunk.length
    assert next(remaining, None) is None
    sequences = [
        list(sequence)
        for _, sequence in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        *offsets, length = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and length <= capacity
    return [sequence[-1].offset + sequence[-1].length for sequence in sequences]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    forgetful_tokenizer, texts
):
    ids, offsets = forgetful_tokenizer.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(text) for text in texts
    ]


def test_encodes_full_text_when_word_splitting_is_unsupported():
    assert supports_word_splitting(read_tokenizer())
    tokenizer_config = json.loads(read_tokenizer())
    tokenizer_config["normalizer"] = {
        "type": "Strip",
        "strip_left": True,
        "strip_right": True,
    }
    assert not supports_word_splitting(json.dumps(tokenizer_config))
    ids, _ = BlockTokenizer(json.dumps(tokenizer_config), by_word=False).encode(
        pa.array([" two words "])
    )
    assert ids.tolist() == encode_text("two words")


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_monotonic_queue_finds_minimum_cost_cuts(steps):
    positions = list(accumulate(step for step, _ in steps))
    penalties = [penalty for _, penalty in steps]

    def cost(cuts):
        lengths = np.diff([0, *cuts])
        return (
            sum(8 - lengths) + sum(penalties[positions.index(cut)] for cut in cuts)
            if max(lengths) <= 8
            else np.inf
        )

    candidates = [
        (*subset, positions[-1])
        for size in range(len(steps))
        for subset in combinations(positions[:-1], size)
    ]
    actual = tuple(choose_cuts(positions, penalties, 8))
    assert actual in candidates and cost(actual) == min(map(cost, candidates))


def test_packs_edge_cases_deterministically_across_ranges(spark):
    rows = edge_case_documents() + [
        (seed, generate_text(seed, 300)) for seed in range(100, 200)
    ]

    def run_packing(docs):
        return with_checksums(
            pack_documents(
                docs, packing=PackingConfig(capacity=100), range_bytes=100_000
            )
        )

    result = run_packing(table(spark, rows))
    assert_packed(result, rows, 100)
    assert (
        result.selectExpr("count(DISTINCT shiftright(sequence_id, 32))").first()[0] > 3
    )
    assert_rows_equal(run_packing(table(spark, rows[::-1]).repartition(5)), result)


@pytest.mark.parametrize("hot_id", [None, 30])
def test_skewed_doc_id_is_spread_across_ranges(spark, hot_id):
    rows = [
        (seed if seed < 60 else hot_id, generate_text(seed, 100)) for seed in range(200)
    ]
    result = with_checksums(
        pack_documents(
            table(spark, rows), packing=PackingConfig(capacity=100), range_bytes=20_000
        )
    )
    assert_packed(result, rows, 100)
    assert (
        len(
            {
                chunk.sequence_id >> 32
                for chunk in result.collect()
                if chunk.doc_id == hot_id
            }
        )
        >= 5
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    rows = [
        (1, "One two three four five six"),
        (2, "One. Two three four five. Six seven eight nine ten."),
    ]
    chunks = (
        pack_documents(table(spark, rows), packing=PackingConfig(capacity=10))
        .orderBy("sequence_id")
        .collect()
    )
    texts = [
        tokenizer().decode(np.frombuffer(chunk.ids, "<u4").tolist()) for chunk in chunks
    ]
    assert texts == [
        "One two three four five six!",
        "One. Two three four five.",
        " Six seven eight nine ten.!",
    ]


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    config = PackingConfig(capacity=7, end_id=9)
    texts = ["a b", "c d", "e f g"]
    sequences = assemble_sequences(
        pack_documents(table(spark, enumerate(texts)), packing=config), config
    ).collect()
    actual = [
        (row.length, row.offsets, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ]
    assert_rows_equal(
        actual,
        [
            (6, [0, 3], [*encode_text("a b"), 9, *encode_text("c d"), 9, 9]),
            (4, [0], [*encode_text("e f g"), 9]),
        ],
    )


def test_sample_corpus_has_low_padding_overhead(spark):
    lengths = assert_packed(
        packing_query(spark, sample_dir("sf0.01")), sample("documents"), 1024
    )
    assert np.mean(lengths) > 0.97 * 1024
