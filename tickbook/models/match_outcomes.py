"""Predict match winners from the players' historical performance."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.scores import RESULT_INPUTS, player_match_results
from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.models.linear import LinearModel, fit
from tickbook.operators.filters import filter_player_vs_player
from tickbook.operators.headers import filter_dated_matches
from tickbook.operators.joins import lookup, union_all
from tickbook.sources.tables import read_tables
from tickbook.storage import checkpoint, new_scratch_path

MODEL_NAME = "match_outcome_model"
FIRST_TEST_DATE = "2024-10-01"
# Pseudocount added to both kills and deaths, so that one good match cannot inflate a new player's ratio.
PRIOR_DUELS = 20
_FEATURES = ("record_gap", "duel_gap")


def build_match_features(
    results: DataFrame, deaths: DataFrame, header: DataFrame
) -> DataFrame:
    """Build the ``t_won`` label and pre-match features for each dated match with two teams and a winner.

    ``record_gap`` is team ``t``'s advantage in wins minus losses, and ``duel_gap`` is its advantage in the players'
    log kill/death ratios. Both use only earlier days to prevent target leakage.
    """
    player_matches = checkpoint(
        filter_dated_matches(results, header).select(
            "match_id", "match_date", "steamid", "team", "result"
        )
    )
    player_day_keys = ["steamid", "match_date"]
    history = union_all(
        player_matches.selectExpr(
            *player_day_keys,
            "CASE result WHEN 'win' THEN 1 WHEN 'loss' THEN -1 END AS record",
        ),
        filter_dated_matches(filter_player_vs_player(deaths), header).selectExpr(
            "match_date",
            "stack(2, attacker_steamid, 1, 0, player_steamid, 0, 1) AS (steamid, kills, deaths)",
        ),
    )

    def sum_previous_days(column: str) -> str:
        return f"(sum({column}) OVER (PARTITION BY steamid ORDER BY match_date) - {column})"

    # Pre-aggregate by day, so even the most active player's window partition has only one row per day.
    player_features = (
        history.groupBy(*player_day_keys)
        .agg(*sum_columns("record", "kills", "deaths"))
        .selectExpr(
            *player_day_keys,
            f"{sum_previous_days('record')} AS past_record",
            f"ln(({sum_previous_days('kills')} + {PRIOR_DUELS}) / ({sum_previous_days('deaths')} + {PRIOR_DUELS})) AS past_duels",
        )
    )
    return (
        lookup(player_matches, player_features, player_day_keys)
        .groupBy("match_id", "match_date")
        .agg(
            *aliased_exprs(
                t_won="bool_or(team = 't' AND result = 'win')",
                record_gap="sum(if(team = 't', past_record, -past_record))",
                duel_gap="sum(if(team = 't', past_duels, -past_duels))",
                decided="bool_or(result = 'win') AND bool_or(result = 'loss')",
            )
        )
        .filter("decided")
        .drop("decided")
    )


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_test_date: str = FIRST_TEST_DATE,
) -> DataFrame:
    """Train and save a model on the matches before ``first_test_date``, and score all matches with it."""
    results = player_match_results(*read_tables(spark, data_dir, *RESULT_INPUTS))
    features = build_match_features(
        results, *read_tables(spark, data_dir, "player_death", "parse_header")
    )
    matches = checkpoint(
        features.selectExpr("*", f"match_date >= DATE '{first_test_date}' AS is_test")
    )
    # Add a copy of each match with the teams swapped, to avoid a spurious bias towards either starting side.
    augmented = matches.filter("NOT is_test").selectExpr(
        "*", "explode(array(1, -1)) AS sign"
    )
    examples = augmented.selectExpr(
        *(f"sign * {name} AS {name}" for name in _FEATURES),
        "int(t_won = (sign = 1)) AS label",
        "0.5 AS weight",
    )
    fit(examples, _FEATURES, logistic=True, penalty=0.1).save(
        spark, output_dir, MODEL_NAME
    )
    prediction_expr = LinearModel.load(spark, output_dir, MODEL_NAME).prediction()
    return matches.selectExpr(
        "match_id",
        "match_date",
        "t_won",
        "record_gap",
        "is_test",
        f"{prediction_expr} AS p_t_win",
    )


def match_outcome_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`match_outcome_model`, saving the model to a new scratch directory."""
    return match_outcome_model(spark, data_dir, new_scratch_path(spark, "model"))
