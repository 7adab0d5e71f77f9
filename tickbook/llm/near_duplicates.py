"""Near-duplicate detection: circulant MinHash LSH finds candidates, and exact Jaccard similarity verifies them.

Documents with identical shingle sets form one node. Buckets are never expanded into all pairs. Each member is first
compared with the bucket's most central member, which connects a cluster of near duplicates in linear time. If a bucket
still spans several connected components, an exact prefix filter finds the remaining edges between them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.llm import arrays, minhash
from tickbook.llm.blocks import apply_text_udf
from tickbook.llm.corpus import (
    to_keyed_rows,
    read_documents,
    revision,
    row_key,
    settled,
)
from tickbook.operators.components import connected_components
from tickbook.operators.joins import lookup
from tickbook.storage import scratch_folder


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle width and LSH parameters for near-duplicate detection.

    With 32 bands of 4 rows, the false negative rate is 5 per million at similarity 0.75, and 100 times lower at 0.8.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def reached(self, overlap: str) -> str:
        """Return a SQL predicate for whether the overlap of sets of ``size`` and ``other_size`` meets the threshold."""
        return (
            f"{100 + self.percent}L * {overlap} >= {self.percent} * (size + other_size)"
        )


def _compute_lsh_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key columns, the size and fingerprint of its shingle set, and its LSH buckets."""
    permutations = docs.sparkSession.sparkContext.broadcast(
        minhash.two_permutations(similarity.seed)
    )

    def hash_block(texts: pa.Array) -> dict:
        shingles, offsets = minhash.shingle_sets(texts, similarity.shingle_words)
        signatures = minhash.compute_signatures(
            shingles,
            offsets,
            permutations.value,
            similarity.bands * similarity.band_rows,
        )
        keys = minhash.compute_band_keys(signatures, similarity.bands)
        return {
            "size": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(doc_shingles.tobytes())
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ],
            "buckets": arrays.to_list_array(
                np.arange(len(texts) + 1) * similarity.bands, keys.ravel()
            ),
        }

    lsh_struct = apply_text_udf(
        hash_block, "size bigint, fingerprint binary, buckets array<bigint>"
    )
    return docs.select("doc_id", revision(), lsh_struct.alias("signed")).select(
        "doc_id", "revision", "signed.*"
    )


def _build_nodes(hashed_docs: DataFrame) -> DataFrame:
    """Assign one ``node`` id per distinct shingle set, represented by the first document with that set."""
    first_doc = F.min(F.struct("doc_id", "revision", "size", "buckets")).alias("first")
    nodes = (
        hashed_docs.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(first_doc)
    )
    return nodes.select(
        F.monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
    )


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with those ``buckets`` and the sum of the bucket sizes as ``centrality``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    collisions = lookup(
        members,
        members.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
        "inner",
    )
    candidates = collisions.groupBy("node").agg(
        *aliased_exprs(buckets="collect_list(bucket)", centrality="sum(count)")
    )
    return candidates.join(nodes.select("node", row_key(), "size"), "node")


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each bucket's most central member (``other, other_size``) with every other one (``bucket, node, size``)."""
    members = candidates.withColumn("bucket", F.explode("buckets"))
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "name", "node", "size")).alias("leader")
    )
    leaders = leaders.selectExpr(
        "bucket", "leader.node AS other", "leader.size AS other_size"
    )
    return lookup(
        members.select("bucket", "node", "size"), leaders, ["bucket"], "inner"
    ).filter("node != other")


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``node, shingles`` for the candidates from their texts."""

    def shingle_block(texts: pa.Array) -> dict:
        shingles, offsets = minhash.shingle_sets(texts, similarity.shingle_words)
        return {"shingles": arrays.to_list_array(offsets, shingles.view(np.int64))}

    texts = docs.select("doc_id", revision(), "text").select(row_key(), "text")
    candidate_texts = (
        texts.join(candidates.select("name", "node"), "name")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return candidate_texts.select(
        "node",
        apply_text_udf(shingle_block, "shingles array<bigint>")["shingles"].alias(
            "shingles"
        ),
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``node, other`` pairs whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.select("node", "other", "size", "other_size").distinct()
    joined = lookup(
        lookup(pairs, sets.toDF("other", "other_shingles"), ["other"], "inner"),
        sets,
        ["node"],
        "inner",
    )
    return joined.filter(
        similarity.reached("size(array_intersect(shingles, other_shingles))")
    ).select("node", "other")


def _attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each row's component ``label``. An isolated node is labeled with its own id."""
    return lookup(df, labels, ["node"]).withColumn("label", F.coalesce("label", "node"))


def _find_unresolved_nodes(leader_pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``node, label`` for nodes sharing a bucket with a not-yet-compared node from another component."""
    members = _attach_labels(leader_pairs.select("bucket", "node"), labels)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(*aliased_exprs(mixed="min(label) != max(label)"))
        .filter("mixed")
    )
    return (
        lookup(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "label")
        .distinct()
    )


def _build_prefix_index(
    unresolved_nodes: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each node's shingles that could be the rarest one it shares with a similar node in another component.

    ``rest`` counts that shingle plus the node's more frequent ones, giving an upper bound on the overlap. ``usual`` is
    the component where the shingle is most frequent. A node with too many unshared shingles gets no index entries.
    """
    postings = unresolved_nodes.join(sets, "node").selectExpr(
        "node",
        "label",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_aggs = aliased_exprs(
        groups="count(*)",
        frequency="sum(count)",
        usual="max(struct(count, label)).label",
    )
    shared_shingles = (
        postings.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(*shingle_aggs)
        .filter("groups > 1")
    )
    overlap_bound = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle"))
        .cast("bigint")
    )
    ranked = lookup(postings, shared_shingles, ["shingle"], "inner").withColumn(
        "rest", overlap_bound
    )
    return ranked.filter(f"100 * rest >= {similarity.percent} * size").drop(
        "groups", "frequency"
    )


def _find_cross_component_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return node pairs from different components whose overlap bound at a shared shingle meets the threshold.

    At least one node of such a pair is outside the shingle's ``usual`` component. That node is first checked against
    groups of postings with the same size and overlap bound, then joined only to members of the groups that pass.
    """
    other_postings = prefixes.selectExpr(
        "shingle",
        "size other_size",
        "rest other_rest",
        "node other",
        "label other_label",
    )
    group_keys = ["shingle", "other_size", "other_rest"]
    posting_groups = other_postings.groupBy(*group_keys).agg(
        *aliased_exprs(lowest="min(other_label)", highest="max(other_label)")
    )
    group_matches = lookup(
        prefixes.filter("label != usual"), posting_groups, ["shingle"], "inner"
    ).filter(
        f"{similarity.reached('least(rest, other_rest)')} AND (label != lowest OR label != highest)"
    )
    pairs = lookup(group_matches, other_postings, group_keys, "inner")
    return pairs.filter(
        "label != other_label AND (node < other OR other_label = usual)"
    )


def _compute_component_labels(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return ``node, label`` for every node with an edge. Nodes in the same connected component share a label."""
    candidates = settled(_find_candidate_nodes(nodes), f"{scratch_dir}/candidates")
    sets = settled(
        _build_shingle_sets(docs, candidates, similarity), f"{scratch_dir}/sets"
    )
    leader_pairs = settled(
        _pair_with_bucket_leaders(candidates), f"{scratch_dir}/followers"
    )
    size_filtered_pairs = leader_pairs.filter(
        similarity.reached("least(size, other_size)")
    )
    labels = connected_components(
        settled(
            _confirmed(size_filtered_pairs, sets, similarity), f"{scratch_dir}/links"
        )
    )
    unresolved_nodes = settled(
        _find_unresolved_nodes(leader_pairs, labels), f"{scratch_dir}/unsettled"
    )
    prefixes = settled(
        _build_prefix_index(unresolved_nodes, sets, similarity),
        f"{scratch_dir}/prefixes",
    )
    extra_edges = settled(
        _confirmed(_find_cross_component_pairs(prefixes, similarity), sets, similarity),
        f"{scratch_dir}/more-links",
    )
    return (
        labels
        if extra_edges.isEmpty()
        else connected_components(labels.union(extra_edges))
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, revision, n_shingles, component_id, kept`` for every row.

    Documents are connected if their similarity is at or above ``similarity.percent``. ``component_id`` is the smallest
    id in the connected component, and ``kept`` marks the rows with that id. Texts are compared without truncation.

    Rows with no words, null text or a null id match nothing and are kept. Rows that share an id are each evaluated
    on their own text. Empty input returns no rows.
    """
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        hashed_docs = settled(
            _compute_lsh_buckets(docs, similarity), f"{scratch_dir}/signed"
        )
        nodes = settled(_build_nodes(hashed_docs), f"{scratch_dir}/nodes")
        members = _attach_labels(
            nodes, _compute_component_labels(docs, nodes, similarity, scratch_dir)
        )
        min_doc_ids = members.groupBy("label").agg(F.min("doc_id").alias("first_id"))
        component_by_fingerprint = lookup(members, min_doc_ids, ["label"]).select(
            "fingerprint", "first_id"
        )
        grouped = lookup(
            hashed_docs, component_by_fingerprint, ["fingerprint"]
        ).selectExpr(
            "doc_id",
            "revision",
            "size AS n_shingles",
            "nvl2(doc_id, coalesce(first_id, doc_id), NULL) AS component_id",
        )
        return settled(grouped.withColumn("kept", F.expr("doc_id <=> component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each component, with all columns. Rows with the same id and text are deduplicated."""
    duplicate_keys = (
        group_near_duplicates(docs, similarity).filter("NOT kept").select(row_key())
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["name"])
        .join(duplicate_keys, "name", "left_anti")
        .select("row.*")
    )


def near_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether deduplication keeps it."""
    return group_near_duplicates(read_documents(spark, data_dir)).drop("revision")
