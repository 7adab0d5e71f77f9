"""Benchmark decontamination: detect and remove documents that contain benchmark passages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.llm.corpus import (
    to_keyed_rows,
    read_documents,
    read_table,
    row_key,
    settled,
)
from tickbook.llm.phrase_index import build_index, find_phrases, list_indexed_documents
from tickbook.storage import scratch_folder

WINDOW_WORDS = 10

_COVERED_WORDS_EXPR = """
    aggregate(spans, struct(0L AS words, 0L AS reach),
              (seen, span) -> struct(seen.words + greatest(span.end - greatest(span.start, seen.reach), 0) AS words,
                                     greatest(span.end, seen.reach) AS reach)).words"""


def summarize_matches(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every indexed row with its matched ``spans``, covered word count ``n_hit``, and sorted ``item_ids``."""
    matches_by_doc = matches.groupBy("segment", "ordinal").agg(
        *aliased_exprs(
            spans="sort_array(collect_set(struct(start, `end`, item_id)))",
            item_ids="collect_set(item_id)",
        )
    )
    summary_columns = aliased_exprs(
        n_hit=f"coalesce({_COVERED_WORDS_EXPR}, 0)",
        item_ids="coalesce(sort_array(item_ids), array())",
        spans="coalesce(spans, array())",
    )
    joined_df = list_indexed_documents(index).join(
        matches_by_doc, ["segment", "ordinal"], "left"
    )
    return joined_df.select("doc_id", "revision", "n_words", *summary_columns)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Index documents, search them for the ``text`` of each benchmark item, and summarize the matches per row.

    See :func:`find_phrases` for the matching rules; use :func:`build_index` to persist an index for reuse.
    Null and empty texts on either side have no words and never match. Each row of ``docs`` is evaluated independently
    and in full, even if its id is null or duplicated. Items are deduplicated by ``item_id``; an item with a null id
    counts towards ``n_hit`` but is omitted from ``item_ids``. An empty benchmark yields no matches, and an empty
    corpus yields no rows.
    """
    with scratch_folder(docs.sparkSession, "index") as tmp_dir:
        index = build_index(docs, f"{tmp_dir}/index")
        return settled(
            summarize_matches(
                index,
                find_phrases(index, benchmark, window, slop, f"{tmp_dir}/matches"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all columns."""
    # Materializing the keys gives Spark their size, so a small set is broadcast and the text is not shuffled.
    contaminated_keys = settled(
        find_contamination(docs, benchmark, window, slop)
        .filter("n_hit > 0")
        .select(row_key())
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "name", "left_anti").select("row.*")
    )


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, with the count and digest of the matched item ids."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
