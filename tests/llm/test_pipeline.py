"""Test corpus pipeline stages individually and end to end, and every query on empty tables. The secret is fake."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    edge_case_documents,
    replace_random_words,
    write_corpus,
    generate_text,
    table,
)
from tests.support import assert_rows_equal
from tickbook.llm import (
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    packing,
    quality,
    sharding,
    substring_dedup,
    warc,
)
from tickbook.llm.tokenization import read_tokenizer

QUERIES = [
    warc.warc_round_trip_query,
    substring_dedup.substring_dedup_query,
    decontamination.decontamination_query,
    quality.quality_rules_query,
    near_duplicates.near_dedup_query,
    language_model.language_model_scores_query,
    sharding.sharding_query,
    packing.packing_query,
    language_id.language_id_query,
    corpus_pipeline.run,
]
# For each stage that returns documents, the indices of the edge-case rows it should drop.
DROPPED_IDS_BY_STAGE = [
    (corpus_pipeline.filter_quality, {0, 1, 2, 3, 4, 5, 12, 13, 14, 15, 21, 25}),
    (corpus_pipeline.deduplicate, {4, 7, 9, 10, 14, 17, 23}),
    (corpus_pipeline.decontaminate, {11, 12, 19, 20}),
    (corpus_pipeline.mask_secrets, set()),
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(("stage", "dropped"), DROPPED_IDS_BY_STAGE)
def test_stage_keeps_expected_edge_case_rows_and_preserves_schema(
    spark, tmp_path, stage, dropped
):
    rows = edge_case_documents()
    expected = table(
        spark, [row for index, row in enumerate(rows) if index not in dropped]
    )
    result = stage(
        spark,
        table(spark, rows),
        write_corpus(
            tmp_path, benchmark=[(1, generate_text(1, 60))], labels=[(6, None, None)]
        ),
    )
    assert result.dtypes == expected.dtypes
    assert_rows_equal(result, expected)


def test_pack_stage_includes_every_edge_case_row(spark, tmp_path):
    packed_df = corpus_pipeline.pack(
        spark, table(spark, edge_case_documents()), write_corpus(tmp_path)
    )
    assert_rows_equal(
        packed_df.filter("start = 0").select("doc_id"),
        [row[:1] for row in edge_case_documents()],
    )


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {seed: generate_text(seed, 400) for seed in range(30)}
    benchmark_text = generate_text(90, 25)
    dirty_docs = {
        40: generate_text(40, 900).upper().replace(" ", "!! "),
        41: "too short",
        42: clean_docs[3],
        43: replace_random_words(clean_docs[4], 1, 3),
        44: f"{generate_text(44, 300)} {benchmark_text} {generate_text(45, 50)}",
        46: f"{generate_text(46, 300)} password = hunter22 {generate_text(47, 50)}",
    }
    labels = [*((seed, 1, 0) for seed in range(20)), (40, 0, 0)]
    data_dir = write_corpus(
        tmp_path,
        documents=(clean_docs | dirty_docs).items(),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    token_ids_by_doc = {}
    for row in (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(read_tokenizer())
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == clean_docs | {46: dirty_docs[46].replace("hunter22", "[REDACTED]")}


def test_pipeline_keeps_one_of_many_untrusted_near_duplicates(spark, tmp_path):
    base_text = " ".join(
        [generate_text(70, 200), *(f"w{index}" for index in range(100))]
    )
    clean_docs = [(seed, generate_text(seed, 300)) for seed in range(60)]
    near_duplicate_docs = [
        (doc_id, replace_random_words(base_text, doc_id, 2))
        for doc_id in range(100, 130)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean_docs + near_duplicate_docs,
        labels=[(seed, 1, 0) for seed in range(40)],
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        *range(60),
        100,
    }
