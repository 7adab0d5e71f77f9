"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_dir

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row name revision shard block size kept score spans start n_words payload range group node word".split()


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = spark.createDataFrame(arrow_table(name, rows)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def sample(name: str, scale: str = "sf0.01") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir(scale)}/{name}.parquet").to_pylist()
    ]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ru sé ten bar Ox ül 語".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, unusual whitespace, duplicate texts and IDs, shared passages and long text."""
    passage = generate_text(1, 60)
    original = generate_text(2, 150)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r "),
        (3, "One"),
        (4, "oNE "),
        (5, "no\xa0break\x1fhere\x00 É é 🙂\ufeff \u2003"),
        (6, original),
        (7, original),
        (8, f"\n {original.upper()}\r\n"),
        (9, original.replace(" ", "\t ")),
        (10, replace_random_words(original, 3, 2)),
        (11, f"{generate_text(4, 30)} {passage} {generate_text(5, 30)}"),
        (12, f"{passage} {generate_text(6, 200)} {passage}"),
        (13, "la " * 40),
        (14, "la " * 13),
        (15, "a line\n\n \n \na line\na line \r\na line"),
        (16, generate_text(7, 40)),
        (16, generate_text(7, 40)),
        (17, generate_text(8, 40)),
        (17, f"{generate_text(9, 20)} {passage}"),
        (18, f"{generate_text(10, 60_000)} {passage}"),
        (19, "x" * 50_000),
        (-(2**63), generate_text(11, 25)),
        (2**63 - 1, generate_text(11, 25)),
        (None, original),
        (None, None),
    ]
