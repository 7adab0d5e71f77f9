"""Estimate ranks from gameplay statistics for players with no rank in the roster."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.rules import FULL_HEALTH, HITGROUP_HEAD, cap_damage
from tickbook.models.linear import LinearModel, fit
from tickbook.operators.columns import fill_zero
from tickbook.operators.joins import union_all
from tickbook.sources.tables import read_tables
from tickbook.storage import checkpoint, new_scratch_path

MODEL_NAME = "rank_model"
LOWEST_RANK, HIGHEST_RANK = 1, 18

_COUNT_COLUMNS = ("kills", "deaths", "headshots", "hits", "head_hits", "dealt", "taken")
# Every feature is 0 for a player with no data. The smoothing constants shrink small samples towards 0.
_FEATURES = {
    "kill_edge": "coalesce(try_divide(kills - deaths, kills + deaths), 0)",
    "settled_kill_edge": "(kills - deaths) / (kills + deaths + 20)",
    "damage_edge": f"(dealt - taken) / (dealt + taken + {20 * FULL_HEALTH})",
    "headshot_edge": "(headshots - kills / 3) / (kills + 20)",
    "aim_edge": "(head_hits - hits / 6) / (hits + 60)",
}


def build_rank_features(
    roster: DataFrame, deaths: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return each roster player's match count, mean ``known_rank`` and features. IDs divisible by 5 are held out."""
    kill_events = deaths.selectExpr(
        """stack(2, attacker_steamid, 1, 0, int(headshot), player_steamid, 0, 1, 0)
           AS (steamid, kills, deaths, headshots)"""
    )
    damage_events = (
        hits.filter("dmg_health > 0")
        .withColumn("damage", cap_damage("dmg_health"))
        .selectExpr(
            f"""stack(2, attacker_steamid, 1, int(hitgroup = {HITGROUP_HEAD}), damage, 0, player_steamid, 0, 0, 0, damage)
                AS (steamid, hits, head_hits, dealt, taken)"""
        )
    )
    player_stats = (
        union_all(kill_events, damage_events)
        .groupBy("steamid")
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )
    known_rank = (
        f"avg(if(rank_id BETWEEN {LOWEST_RANK} AND {HIGHEST_RANK}, rank_id, NULL))"
    )
    players = (
        roster.filter("steamid != 0")
        .groupBy("steamid")
        .agg(
            *aliased_exprs(
                matches="count(DISTINCT match_id)",
                known_rank=known_rank,
                is_test="steamid % 5 = 0",
            )
        )
    )
    return fill_zero(
        players.join(player_stats, "steamid", "left"), _COUNT_COLUMNS
    ).select(*players.columns, *aliased_exprs(**_FEATURES))


def rank_estimate(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Train and save a model on ranked players outside the test set, and predict every player's ``estimated_rank``."""
    players = checkpoint(
        build_rank_features(
            *read_tables(
                spark, data_dir, "parse_players", "player_death", "player_hurt"
            )
        )
    )
    examples = players.filter("NOT is_test AND known_rank IS NOT NULL").selectExpr(
        *_FEATURES, "known_rank AS label", "1 AS weight"
    )
    middle_rank = (LOWEST_RANK + HIGHEST_RANK) / 2
    fit(
        examples, list(_FEATURES), logistic=False, penalty=0.05, prior=middle_rank
    ).save(spark, output_dir, MODEL_NAME)
    prediction_expr = LinearModel.load(spark, output_dir, MODEL_NAME).prediction()
    return players.selectExpr(
        f"* EXCEPT ({', '.join(_FEATURES)})",
        f"least(greatest({prediction_expr}, {LOWEST_RANK}), {HIGHEST_RANK}) AS estimated_rank",
    )


def rank_estimate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`rank_estimate`, saving the model to a new scratch directory."""
    return rank_estimate(spark, data_dir, new_scratch_path(spark, "model"))
