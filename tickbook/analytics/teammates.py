"""Analysis of players who frequently play on the same team."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.scores import RESULT_INPUTS, player_match_results
from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.operators.components import connected_components
from tickbook.operators.joins import lookup, union_all
from tickbook.operators.pairs import find_frequent_pairs
from tickbook.operators.sides import get_player_sides
from tickbook.sources.tables import read_table, read_tables
from tickbook.storage import checkpoint


def teammate_synergy(results: DataFrame, min_matches: int = 3) -> DataFrame:
    """Return the win rate of each frequent teammate pair and the mean of their individual win rates.

    ``results`` is the output of :func:`tickbook.analytics.scores.player_match_results`.
    """
    player_matches = checkpoint(
        results.selectExpr("match_id", "team", "result = 'win' AS won", "steamid")
    )
    pairs = find_frequent_pairs(
        player_matches,
        ["match_id", "team", "won"],
        "steamid",
        min_matches,
        wins="count_if(won)",
    )
    player_win_rates = player_matches.groupBy("steamid").agg(
        *aliased_exprs(rate="count_if(won) / count(*)")
    )
    for suffix in "ab":
        pairs = lookup(
            pairs,
            player_win_rates.toDF(f"steamid_{suffix}", f"rate_{suffix}"),
            [f"steamid_{suffix}"],
        )
    return pairs.selectExpr(
        "steamid_a",
        "steamid_b",
        "shared AS matches",
        "wins",
        "wins / shared AS win_rate",
        "(rate_a + rate_b) / 2 AS usual_rate",
    )


def player_circles(roster: DataFrame, min_matches: int = 2) -> DataFrame:
    """Assign each player to a circle: a connected component of the frequent-teammate graph.

    ``circle_id`` is the component's lowest steamid. A player with no frequent teammates forms a singleton component.
    """
    player_sides = get_player_sides(roster).filter("steamid != 0 AND side IS NOT NULL")
    edges = checkpoint(
        find_frequent_pairs(
            player_sides, ["match_id", "side"], "steamid", min_matches
        ).drop("shared")
    )
    players = (
        union_all(
            roster.filter("steamid != 0").select("steamid"),
            edges.selectExpr(
                "explode(array(steamid_a, steamid_b)) AS steamid", "1 AS partners"
            ),
            connected_components(edges).toDF("steamid", "label"),
        )
        .groupBy("steamid")
        .agg(
            *sum_columns("partners"),
            *aliased_exprs(label="coalesce(max(label), steamid)"),
        )
    )
    circles = players.groupBy("label").agg(
        *aliased_exprs(circle_id="min(steamid)", circle_size="count(*)")
    )
    return lookup(players, circles, ["label"]).drop("label")


def teammate_synergy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`teammate_synergy` on ``data_dir``."""
    return teammate_synergy(
        player_match_results(*read_tables(spark, data_dir, *RESULT_INPUTS))
    )


def player_circles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`player_circles` on ``data_dir``."""
    return player_circles(read_table(spark, data_dir, "parse_players"))
