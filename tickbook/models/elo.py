"""Elo ratings from match results, with the calendar month as the rating period."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.scores import RESULT_INPUTS, player_match_results
from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.operators.headers import filter_dated_matches
from tickbook.operators.joins import lookup
from tickbook.session import collect_bounded
from tickbook.sources.tables import read_table, read_tables
from tickbook.storage import checkpoint, empty_dataframe, scratch_folder, stage

INITIAL_RATING = 1500
K_FACTOR = 64
# A team that is this many points ahead is expected to win ten times as often as it loses.
ELO_SCALE = 400
MAX_MONTHS = 12 * 9999


def _update_monthly_ratings(ratings: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Update the ratings with one month's matches. ``gain`` is a player's rating minus the initial rating."""
    rating_diffs = (
        lookup(player_matches, ratings.select("steamid", "gain"), ["steamid"])
        .groupBy("match_id")
        .agg(
            *aliased_exprs(
                t_lead="avg(if(is_t, nvl(gain, 0), NULL)) - avg(if(is_t, NULL, nvl(gain, 0)))"
            )
        )
    )
    expected_score = f"1 / (1 + pow(10, if(is_t, -t_lead, t_lead) / {ELO_SCALE}))"
    # A match with an empty team has a null rating difference and is excluded from the update.
    residuals = (
        lookup(player_matches, rating_diffs, ["match_id"])
        .filter("t_lead IS NOT NULL")
        .selectExpr("steamid", f"score - {expected_score} AS surprise")
    )
    return (
        ratings.unionByName(residuals, allowMissingColumns=True)
        .groupBy("steamid")
        .agg(
            *sum_columns("matches", "months", "gain"),
            *aliased_exprs(played="count(surprise)", surprise="nvl(avg(surprise), 0)"),
        )
        .selectExpr(
            "steamid",
            "matches + played AS matches",
            "int(months + least(played, 1)) AS months",
            f"gain + {K_FACTOR} * surprise AS gain",
        )
    )


def player_elo(results: DataFrame, header: DataFrame) -> DataFrame:
    """Compute player Elo ratings over the dated matches in :func:`~tickbook.analytics.scores.player_match_results`.

    A team's rating is the mean of its players' ratings at the start of the month. Players are updated at month end
    using their mean residual (actual minus expected score), so all matches in a month are processed in parallel.
    """
    spark = results.sparkSession
    dated_results = filter_dated_matches(results, header).selectExpr(
        "match_id",
        "steamid",
        "team = 't' AS is_t",
        "CASE result WHEN 'win' THEN 1D WHEN 'draw' THEN 0.5D ELSE 0D END AS score",
        "year(match_date) * 100 + month(match_date) AS period",
    )
    with scratch_folder(spark, "elo") as scratch_dir:
        player_matches = stage(dated_results, f"{scratch_dir}/seats", "period")
        ratings = empty_dataframe(
            spark, "steamid bigint, matches bigint, months int, gain double"
        )
        for (period,) in sorted(
            collect_bounded(
                player_matches.select("period").distinct(), MAX_MONTHS, "months"
            )
        ):
            ratings = stage(
                _update_monthly_ratings(
                    ratings, player_matches.filter(f"period = {period}")
                ),
                f"{scratch_dir}/{period}",
            )
        return checkpoint(
            ratings.selectExpr(
                "steamid", "matches", "months", f"{INITIAL_RATING} + gain AS rating"
            )
        )


def player_elo_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`player_elo` on the tables in ``data_dir``."""
    results = player_match_results(*read_tables(spark, data_dir, *RESULT_INPUTS))
    return player_elo(results, read_table(spark, data_dir, "parse_header"))
