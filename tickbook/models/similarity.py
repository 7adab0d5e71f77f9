"""Similarity search for players with similar weapon usage and for near-duplicate matches."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.analytics.weapons import career_weapon_kills
from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import lookup, union_all
from tickbook.operators.neighbours import nearest_neighbours
from tickbook.operators.pairs import generate_tiled_pairs, with_group_size
from tickbook.sources.tables import read_table, read_tables
from tickbook.storage import checkpoint, stage

# Two sets collide in at least one LSH band with probability 99.9% at similarity 0.8, and 0.02% at 0.1.
BANDS = 18
BAND_HASHES = 5
_KILL_COLUMNS = ("attacker_steamid", "player_steamid", "weapon", "headshot")


def similar_players(
    deaths: DataFrame,
    markers: DataFrame,
    count: int = 5,
    min_kills: int = 20,
    tolerance: float = 0.01,
) -> DataFrame:
    """Find each eligible player's ``count`` nearest neighbours by cosine similarity of post-warm-up kills per weapon."""
    weapon_kills_expr = (
        "map_from_entries(collect_list(struct(xxhash64(weapon), kills)))"
    )
    profiles = (
        career_weapon_kills(deaths, markers)
        .groupBy(*aliased_exprs(id="steamid"))
        .agg(
            *aliased_exprs(
                by_weapon=weapon_kills_expr,
                length="sqrt(sum(pow(kills, 2)))",
                total="sum(kills)",
            )
        )
        .filter(f"total >= {min_kills}")
        .selectExpr(
            "id",
            "transform_values(by_weapon, (weapon, kills) -> kills / length) AS vector",
        )
    )
    return nearest_neighbours(profiles, count, tolerance).toDF(
        "steamid", "place", "neighbour_steamid", "similarity"
    )


def _get_distinct_kills(deaths: DataFrame) -> DataFrame:
    return (
        deaths.select("match_id", *_KILL_COLUMNS)
        .dropna()
        .filter("attacker_steamid != 0 AND player_steamid != 0")
        .distinct()
    )


def _compute_minhash_signatures(kills: DataFrame, min_size: int) -> DataFrame:
    """Compute the ``size``, ``digest`` and MinHash ``bands`` of each match's kill set."""
    minhash_exprs = [
        f"min(xxhash64(token, {seed}))" for seed in range(BANDS * BAND_HASHES)
    ]
    bands_sql = ", ".join(
        f"xxhash64({', '.join(band)})" for band in batched(minhash_exprs, BAND_HASHES)
    )
    return (
        kills.selectExpr("*", f"xxhash64({', '.join(_KILL_COLUMNS)}) AS token")
        .groupBy("match_id")
        .agg(
            *aliased_exprs(
                size="count(*)",
                digest=f"concat_ws(':', count(*), bit_xor(token), bit_xor(xxhash64({', '.join(reversed(_KILL_COLUMNS))})))",
                bands=f"array({bands_sql})",
            )
        )
        .filter(f"size >= {min_size}")
    )


def near_duplicate_matches(
    deaths: DataFrame, min_similarity: float = 0.7, min_size: int = 20
) -> DataFrame:
    """Find match pairs whose kill sets have a Jaccard similarity of at least ``min_similarity``, ignoring ticks.

    Identical sets are deduplicated before the search, so exact copies of a match add no extra comparisons.
    MinHash LSH generates candidate pairs from the distinct sets, and each pair is verified against the actual kills.
    """
    signatures = checkpoint(
        _compute_minhash_signatures(_get_distinct_kills(deaths), min_size)
    )
    canonical_matches = signatures.groupBy("digest").agg(
        *aliased_exprs(match_id="min(match_id)")
    )
    buckets = signatures.join(canonical_matches, "match_id", "left_semi").selectExpr(
        "struct(match_id, digest, size) AS game", "explode(bands) AS band"
    )
    candidates = stage(
        generate_tiled_pairs(with_group_size(buckets, ["band"]), ["band"], "game")
        .drop("band")
        .distinct()
    )

    candidate_ids = candidates.selectExpr(
        "explode(array(game_a.match_id, game_b.match_id)) AS match_id"
    ).distinct()
    kills = _get_distinct_kills(
        lookup(deaths, candidate_ids, ["match_id"], "left_semi")
    )
    kills_a = lookup(
        candidates.selectExpr("*", "game_a.match_id"), kills, ["match_id"], "inner"
    )
    similar_pairs = (
        lookup(
            kills_a.withColumn("match_id", F.col("game_b.match_id")),
            kills,
            ["match_id", *_KILL_COLUMNS],
            "inner",
        )
        .groupBy("game_a", "game_b")
        .agg(
            *aliased_exprs(
                shared="count(*)",
                similarity="count(*) / (game_a.size + game_b.size - count(*))",
            )
        )
        .filter(f"similarity >= {min_similarity}")
    )
    for side in "ab":
        match_digests = signatures.selectExpr("digest", f"match_id AS match_id_{side}")
        similar_pairs = lookup(
            match_digests,
            similar_pairs.withColumn("digest", F.col(f"game_{side}.digest")),
            ["digest"],
            "inner",
        )
    dedup_keys = ["digest", "size"]
    exact_pairs = generate_tiled_pairs(
        with_group_size(signatures, dedup_keys), dedup_keys, "match_id"
    )
    return union_all(
        similar_pairs, exact_pairs.selectExpr("*", "size AS shared", "1D AS similarity")
    ).selectExpr(
        "least(match_id_a, match_id_b) AS match_id_a",
        "greatest(match_id_a, match_id_b) AS match_id_b",
        "shared",
        "similarity",
    )


def similar_players_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`similar_players` on the tables in ``data_dir``."""
    return similar_players(
        *read_tables(spark, data_dir, "player_death", "round_markers")
    )


def near_duplicate_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`near_duplicate_matches` on the deaths table in ``data_dir``."""
    return near_duplicate_matches(read_table(spark, data_dir, "player_death"))
