"""Player ratings from the kill graph. A duel is a post-warmup kill involving two distinct human players."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.operators.filters import after_warmup, filter_player_vs_player
from tickbook.operators.graph import TASK_ROWS, message_passing
from tickbook.operators.joins import lookup, union_all
from tickbook.sources.tables import read_tables
from tickbook.storage import checkpoint

DAMPING = 0.85
ITERATIONS_PER_CYCLE = 10
MAX_CYCLES = 50
STRENGTH_ITERATIONS = 20
_INPUT_TABLES = ("player_death", "round_markers")


def compute_head_to_head(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Return ``steamid, opponent, wins, losses`` for each pair of players with a duel, one row per direction."""
    stack_expr = "stack(2, attacker_steamid, player_steamid, true, player_steamid, attacker_steamid, false)"
    return (
        after_warmup(filter_player_vs_player(deaths), markers)
        .selectExpr(f"{stack_expr} AS (steamid, opponent, won)")
        .groupBy("steamid", "opponent")
        .agg(*aliased_exprs(wins="count_if(won)", losses="count_if(NOT won)"))
    )


def _build_duel_graph(
    deaths: DataFrame, markers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    pairs = checkpoint(compute_head_to_head(deaths, markers))
    return pairs, checkpoint(
        pairs.groupBy("steamid").agg(*sum_columns("wins", "losses"))
    )


def duel_strength(
    deaths: DataFrame,
    markers: DataFrame,
    n_iterations: int = STRENGTH_ITERATIONS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Estimate each player's Bradley-Terry strength, where ``a`` beats ``b`` with probability ``a / (a + b)``.

    Strengths start at 1 and are updated synchronously. A prior of one win and one loss against an opponent of
    strength 1 keeps the estimates finite for unbeaten and winless players, and fixes the scale.
    """
    pairs, players = _build_duel_graph(deaths, markers)
    n_nodes = players.count()
    # Salt incoming edges into buckets of bounded size. A self-loop sends the player's own strength to each bucket.
    salted_edges = pairs.selectExpr(
        "opponent AS source",
        "steamid AS target",
        f"pmod(hash(opponent), {math.ceil(n_nodes / task_rows) or 1}) AS inbox",
        "wins",
        "wins + losses AS duels",
    )
    edges = union_all(
        salted_edges,
        salted_edges.selectExpr("target AS source", "target", "inbox").distinct(),
    )
    own_strength = (
        "max(if(source = target, value, NULL)) OVER (PARTITION BY target, inbox) AS own"
    )
    update_aggs = aliased_exprs(
        strength="(sum(wins) + 1) / (2 / (max(own) + 1) + sum(duels / (own + value)))"
    )
    strengths = players.selectExpr("steamid", "1D")
    with message_passing(edges, n_nodes, task_rows) as send:
        for _ in range(n_iterations):
            strengths = checkpoint(
                send(strengths)
                .selectExpr("*", own_strength)
                .groupBy("target")
                .agg(*update_aggs)
            )
    return players.join(strengths.toDF("steamid", "strength"), "steamid")


def _extrapolate(iterates: list[DataFrame]) -> tuple[DataFrame, float]:
    """Return the extrapolated scores and the maximum relative change in the last iteration.

    Reduced rank extrapolation combines successive iterates with the weights that minimize their combined delta.
    It needs only the inner products of the deltas, and halves the number of iterations.
    """
    columns = [f"score_{i}" for i in range(len(iterates))]
    all_scores = union_all(
        *(scores.toDF("steamid", column) for scores, column in zip(iterates, columns))
    )
    history = checkpoint(all_scores.groupBy("steamid").agg(*sum_columns(*columns)))
    deltas = [
        f"({current} - {previous})" for previous, current in zip(columns, columns[1:])
    ]
    row_idx, col_idx = np.triu_indices(len(deltas))
    product_exprs = ", ".join(
        f"sum({deltas[i]} * {deltas[j]})" for i, j in zip(row_idx, col_idx)
    )
    inner_products, max_change = history.selectExpr(
        f"array({product_exprs})", f"max(abs({deltas[-1]}) / {columns[-1]})"
    ).first()
    if not max_change:
        return iterates[-1], 0.0
    gram = np.zeros((len(deltas), len(deltas)))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = inner_products
    scale = 1 / np.sqrt(gram.diagonal())
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-12 * np.eye(len(deltas)), scale
    )
    weighted_sum = " + ".join(
        f"{weight!r}D * {name}"
        for weight, name in zip((weights / weights.sum()).tolist(), columns[1:])
    )
    return (
        history.selectExpr("steamid", f"greatest({weighted_sum}, {1 - DAMPING})"),
        max_change,
    )


def kill_graph_rank(
    deaths: DataFrame,
    markers: DataFrame,
    tolerance: float = 1e-6,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute each player's PageRank, with edges from victim to killer weighted by kill count.

    Iterates until no score's relative change exceeds ``tolerance``. Dangling nodes (players who never died) would
    redistribute their score uniformly, which only rescales the result, so a final normalization replaces that step.
    """
    pairs, players = _build_duel_graph(deaths, markers)
    players = players.toDF("steamid", "kills", "deaths")
    # Keep zero-weight edges so that players with no kills still get a score.
    edges = lookup(pairs, players, ["steamid"]).selectExpr(
        "steamid AS source",
        "opponent AS target",
        "losses / greatest(deaths, 1) AS share",
    )
    update_aggs = aliased_exprs(score=f"{1 - DAMPING} + {DAMPING} * sum(share * value)")
    scores = players.selectExpr("steamid", "1D")
    with message_passing(edges, players.count(), task_rows) as send:
        for _ in range(MAX_CYCLES):
            iterates = [scores]
            while len(iterates) <= ITERATIONS_PER_CYCLE:
                iterates.append(
                    checkpoint(send(iterates[-1]).groupBy("target").agg(*update_aggs))
                )
            scores, max_change = _extrapolate(iterates)
            if max_change <= tolerance:
                break
        else:
            raise RuntimeError(
                f"scores still moved by {max_change:.1e} after {MAX_CYCLES * ITERATIONS_PER_CYCLE} sweeps"
            )
    scores = scores.toDF("steamid", "score")
    total = scores.selectExpr("coalesce(sum(score), 1)").first()[0]
    return players.join(
        scores.selectExpr("steamid", f"score / {total!r}D AS score"), "steamid"
    )


def duel_strength_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`duel_strength` on the tables in ``data_dir``."""
    return duel_strength(*read_tables(spark, data_dir, *_INPUT_TABLES))


def kill_graph_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`kill_graph_rank` on the tables in ``data_dir``."""
    return kill_graph_rank(*read_tables(spark, data_dir, *_INPUT_TABLES))
