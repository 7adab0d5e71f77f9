"""Build packed training sequences from a raw corpus: ``spark-submit corpus_pipeline.py <corpus_dir> <output_dir>``.

The output directory must not exist yet. Each stage consumes the full output of the previous one, and all but the last
preserve their input columns, regardless of name. Nulls in columns other than ``text`` never cause a row to be dropped,
and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickbook.llm.corpus import read_documents, read_table, settled
from tickbook.llm.decontamination import drop_contaminated
from tickbook.llm.near_duplicates import drop_near_duplicates
from tickbook.llm.packing import assemble_sequences, pack_documents, with_checksums
from tickbook.llm.quality import drop_low_quality, read_trusted_documents
from tickbook.llm.secret_scan import redact_secrets
from tickbook.session import build_session
from tickbook.storage import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or dissimilar to the high-quality examples in ``labels``."""
    return drop_low_quality(docs, read_trusted_documents(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group and remove duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and pack the chunks into 1024-token sequences."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus's ``documents`` table, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir, "lang", "source", "n_chars")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in cleaning_stages:
            docs = settled(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return settled(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write its padded sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
