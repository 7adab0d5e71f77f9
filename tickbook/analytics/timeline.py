"""Segmentation of a recording's timeline into games and rounds."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.rules import TICKS_PER_SECOND
from tickbook.operators.joins import union_all
from tickbook.operators.ordered import (
    Timeline,
    asof_join_backward,
    add_running_totals,
    tick_block_sql,
)
from tickbook.operators.rounds import get_round_boundaries
from tickbook.sources.tables import read_tables


def round_timeline(
    rounds: DataFrame,
    markers: DataFrame,
    deaths: DataFrame,
    hits: DataFrame,
    player_events: DataFrame,
) -> DataFrame:
    """Return each round's tick range, winner, death and hit counts, and first bomb plant.

    Each table is scanned once. Events are aggregated by tick, then into segments by the next round boundary in their
    tick block. Only each block's first and last segments are windowed across blocks to find their start and end ticks.
    """
    count_cols = ("deaths", "hits")
    agg_exprs = [
        *aliased_exprs(
            is_end="bool_or(is_end)", winner="min(winner)", plant_tick="min(plant_tick)"
        ),
        *sum_columns(*count_cols),
    ]
    events = union_all(
        get_round_boundaries(rounds, markers),
        deaths.selectExpr("match_id", "tick", "1 AS deaths"),
        hits.selectExpr("match_id", "tick", "1 AS hits"),
        player_events.filter("event_name = 'bomb_planted'").selectExpr(
            "match_id", "tick", "tick AS plant_tick"
        ),
    )
    lookahead_window = "PARTITION BY match_id, block ORDER BY tick DESC"
    block_window = "PARTITION BY match_id, block ORDER BY boundary NULLS LAST"
    segments = (
        events.groupBy("match_id", "tick")
        .agg(*agg_exprs)
        .selectExpr("*", f"{tick_block_sql()} AS block")
        .selectExpr(
            "*",
            f"min(if(is_end IS NULL, NULL, tick)) OVER ({lookahead_window}) AS boundary",
        )
        .groupBy("match_id", "block", "boundary")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"lag(boundary) OVER ({block_window}) AS before",
            f"lead(boundary) OVER ({block_window}) AS after",
        )
        .selectExpr("*", "if(before IS NULL OR after IS NULL, NULL, block) AS interior")
    )
    window_prefix = "PARTITION BY match_id, interior ORDER BY"
    preceding_window = f"{window_prefix} block, boundary NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    following_window = f"{window_prefix} block DESC, boundary DESC NULLS FIRST ROWS UNBOUNDED PRECEDING"
    return (
        segments.selectExpr(
            "*",
            f"greatest(before, max(boundary) OVER ({preceding_window})) AS open_tick",
        )
        .selectExpr("*", f"min(boundary) OVER ({following_window}) AS end_tick")
        .groupBy("match_id", "interior", "end_tick", "open_tick")
        .agg(*agg_exprs)
        .filter("is_end")
        .selectExpr("*", f"(end_tick - open_tick) / {TICKS_PER_SECOND} AS seconds")
        .select(
            "match_id",
            "end_tick",
            "open_tick",
            "seconds",
            "winner",
            *count_cols,
            "plant_tick",
        )
    )


def recording_game_split(
    markers: DataFrame, rounds: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Split each recording into games with round and death counts, for servers that record continuously.

    A game runs from its ``begin_new_match`` marker to the next one. Events before the first marker are dropped.
    """
    game_starts = markers.filter("event_name = 'begin_new_match'").select(
        "match_id", "tick"
    )
    games = add_running_totals(
        game_starts.distinct(), Timeline(["match_id"], "tick"), game_no="1"
    )
    events = union_all(
        game_starts,
        game_starts.selectExpr("match_id", "tick AS next_tick", "tick - 1 AS tick"),
        rounds.selectExpr("match_id", "tick", "1 AS rounds"),
        deaths.selectExpr("match_id", "tick", "1 AS deaths"),
    )
    return (
        asof_join_backward(
            events, games.selectExpr("*", "struct(tick, game_no) AS mark"), ["match_id"]
        )
        .filter("mark IS NOT NULL")
        .groupBy(
            "match_id", *aliased_exprs(game_no="mark.game_no", begin_tick="mark.tick")
        )
        .agg(
            *aliased_exprs(next_tick="max(next_tick)"), *sum_columns("rounds", "deaths")
        )
    )


def round_timeline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`round_timeline` on ``data_dir``."""
    table_names = (
        "round_end",
        "round_markers",
        "player_death",
        "player_hurt",
        "player_events",
    )
    return round_timeline(*read_tables(spark, data_dir, *table_names))


def recording_game_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`recording_game_split` on ``data_dir``."""
    return recording_game_split(
        *read_tables(spark, data_dir, "round_markers", "round_end", "player_death")
    )
