"""Map metrics: side balance, pistol round conversion and bomb plant outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.rules import CT, HALF_LENGTH, TICKS_PER_SECOND, T
from tickbook.operators.filters import after_warmup
from tickbook.operators.headers import attach_map_and_month
from tickbook.operators.rounds import (
    STORED_ORDER,
    take_first_rounds,
    filter_in_round_events,
)
from tickbook.sources.tables import read_tables

# Round outcomes mapped to their ``reason`` codes.
_ROUND_END_REASONS = {
    "exploded": "1",
    "defused": "7",
    "eliminated": "8, 9",
    "timed_out": "12",
}


def map_side_balance(
    rounds: DataFrame, markers: DataFrame, header: DataFrame
) -> DataFrame:
    """Count post-warm-up rounds per map by winning side and by end reason."""
    reason_exprs = {
        name: f"count_if(reason IN ({codes}))"
        for name, codes in _ROUND_END_REASONS.items()
    }
    match_totals = (
        after_warmup(rounds.filter(f"winner IN ({T}, {CT})"), markers)
        .groupBy("match_id")
        .agg(
            *aliased_exprs(
                rounds="count(*)",
                t_wins=f"count_if(winner = {T})",
                ct_wins=f"count_if(winner = {CT})",
                **reason_exprs,
            )
        )
    )
    return (
        attach_map_and_month(match_totals, header)
        .groupBy("map_name")
        .agg(
            *aliased_exprs(matches="count(*)"),
            *sum_columns("rounds", "t_wins", "ct_wins"),
            *aliased_exprs(t_win_rate="sum(t_wins) / sum(rounds)"),
            *sum_columns(*_ROUND_END_REASONS),
        )
    )


def pistol_round_conversion(
    rounds: DataFrame, header: DataFrame, half_length: int = HALF_LENGTH
) -> DataFrame:
    """Compute how often the winner of a half's first round also wins the next one or two, per map and side."""
    window_spec = f"PARTITION BY match_id ORDER BY {STORED_ORDER}"
    pistol_rounds = (
        take_first_rounds(rounds, half_length + 3)
        .selectExpr(
            "*",
            f"lead(winner, 1) OVER ({window_spec}) = winner AS won_second",
            f"lead(winner, 2) OVER ({window_spec}) = winner AS won_third",
            f"lead(true, 2) OVER ({window_spec}) AS has_third",
        )
        .filter(
            f"round_no IN (1, {half_length + 1}) AND winner IN ({T}, {CT}) AND has_third"
        )
    )
    return (
        attach_map_and_month(pistol_rounds, header)
        .groupBy("map_name", *aliased_exprs(side=f"if(winner = {T}, 't', 'ct')"))
        .agg(
            *aliased_exprs(
                pistol_wins="count(*)",
                won_next="count_if(won_second)",
                won_next_two="count_if(won_second AND won_third)",
            )
        )
        .selectExpr("*", "won_next_two / pistol_wins AS conversion_rate")
    )


def bomb_plant_outcomes(
    player_events: DataFrame, rounds: DataFrame, markers: DataFrame, header: DataFrame
) -> DataFrame:
    """Aggregate each round's first plant by map and site: defuses, explosions, T wins and mean time to round end."""
    bomb_events = player_events.filter(
        "event_name IN ('bomb_defused', 'bomb_exploded') OR (event_name = 'bomb_planted' AND site IS NOT NULL)"
    ).select("match_id", "tick", "event_name", "site")
    planted_rounds = (
        filter_in_round_events(bomb_events, rounds, markers)
        .groupBy("match_id", "end_tick", "winner")
        .agg(
            *aliased_exprs(
                plant="min(struct(tick, site)) FILTER (WHERE event_name = 'bomb_planted')",
                defuse_tick="max(tick) FILTER (WHERE event_name = 'bomb_defused')",
                explode_tick="max(tick) FILTER (WHERE event_name = 'bomb_exploded')",
            )
        )
        .filter("plant IS NOT NULL")
    )
    return (
        attach_map_and_month(planted_rounds, header)
        .groupBy("map_name", *aliased_exprs(site="plant.site"))
        .agg(
            *aliased_exprs(
                plants="count(*)",
                defused="count_if(defuse_tick > plant.tick)",
                exploded="count_if(explode_tick > plant.tick)",
                t_wins=f"count_if(winner = {T})",
                mean_seconds_to_end=f"avg(end_tick - plant.tick) / {TICKS_PER_SECOND}",
            )
        )
    )


def map_side_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`map_side_balance` on the tables in ``data_dir``."""
    return map_side_balance(
        *read_tables(spark, data_dir, "round_end", "round_markers", "parse_header")
    )


def pistol_round_conversion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`pistol_round_conversion` on the tables in ``data_dir``."""
    return pistol_round_conversion(
        *read_tables(spark, data_dir, "round_end", "parse_header")
    )


def bomb_plant_outcomes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`bomb_plant_outcomes` on the tables in ``data_dir``."""
    table_names = ("player_events", "round_end", "round_markers", "parse_header")
    return bomb_plant_outcomes(*read_tables(spark, data_dir, *table_names))
