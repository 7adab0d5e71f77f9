"""Cluster players into playing styles by their share of kills per weapon category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.weapons import career_weapon_kills
from tickbook.functions.expressions import aliased_exprs
from tickbook.sinks.tables import read_parameters, write_parameters
from tickbook.sources.tables import read_tables
from tickbook.storage import checkpoint, new_scratch_path

MODEL_NAME = "style_centres"
NUM_STYLES = 4
_KMEANS_RUNS = 10

_WEAPON_CATEGORIES = {
    "rifle": "'ak47', 'm4a1'",
    "sniper": "'awp'",
    "close": "'smg9', 'shotgun'",
}
_SHARE_CONDITIONS = {
    **{
        f"{category}_share": f"weapon IN ({weapons})"
        for category, weapons in _WEAPON_CATEGORIES.items()
    },
    "other_share": f"weapon NOT IN ({', '.join(_WEAPON_CATEGORIES.values())})",
}


def compute_weapon_shares(
    deaths: DataFrame, markers: DataFrame, min_kills: int = 20
) -> DataFrame:
    """Compute the share of post-warm-up kills per weapon category for each player with at least ``min_kills`` kills."""
    share_exprs = {
        name: f"sum(if({condition}, kills, 0)) / sum(kills)"
        for name, condition in _SHARE_CONDITIONS.items()
    }
    return (
        career_weapon_kills(deaths, markers)
        .groupBy("steamid")
        .agg(*aliased_exprs(kills="sum(kills)", **share_exprs))
        .filter(f"kills >= {min_kills}")
    )


def fit_centroids(shares: DataFrame, num_styles: int = NUM_STYLES) -> list[list[float]]:
    """Fit k-means on the shares and return the centroids, sorted so cluster IDs do not depend on initialisation."""
    points = checkpoint(
        shares.groupBy(*_SHARE_CONDITIONS).agg(
            *aliased_exprs(weight="double(count(*))")
        )
    )
    sample = points.drop("weight").take(num_styles + 1)
    if len(sample) <= num_styles:
        return sorted(map(list, sample))
    vectors = VectorAssembler(
        inputCols=list(_SHARE_CONDITIONS), outputCol="features"
    ).transform(points)
    # A poor initialisation can leave a cluster empty, so retry with different seeds.
    for attempt in range(_KMEANS_RUNS):
        init_mode = "random" if attempt else "k-means||"
        model = KMeans(
            k=num_styles,
            weightCol="weight",
            initMode=init_mode,
            maxIter=100,
            seed=attempt,
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_styles:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"k-means found fewer than {num_styles} styles in {_KMEANS_RUNS} attempts"
    )


def assign_styles(shares: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add ``style``, the index of the centroid nearest to each player's weapon shares."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_SHARE_CONDITIONS, centroid)
        )
        for centroid in centroids
    )
    return shares.selectExpr(
        "*", f"cast(array({distances_sql}) AS array<double>) AS distances"
    ).selectExpr(
        *shares.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS style",
    )


def player_style_clusters(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Fit and save the centroids of four playing styles, then assign each eligible player to the nearest one."""
    shares = checkpoint(
        compute_weapon_shares(
            *read_tables(spark, data_dir, "player_death", "round_markers")
        )
    )
    write_parameters(
        spark,
        output_dir,
        MODEL_NAME,
        {"shares": list(_SHARE_CONDITIONS), "centres": fit_centroids(shares)},
    )
    return assign_styles(
        shares, read_parameters(spark, output_dir, MODEL_NAME)["centres"]
    )


def player_style_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`player_style_clusters`, saving the model to a new scratch directory."""
    return player_style_clusters(spark, data_dir, new_scratch_path(spark, "model"))
