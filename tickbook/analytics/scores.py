"""Match scores computed from round results.

Every result counts as a round, including warm-up rounds and duplicates. Teams swap sides at half time, so each
team is labeled ``t`` or ``ct`` by its starting side. Overtime counts as part of the second half.
"""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.rules import CT, HALF_LENGTH, T, side_label
from tickbook.operators.columns import fill_zero
from tickbook.operators.filters import match_start_tick
from tickbook.operators.headers import match_map
from tickbook.operators.joins import lookup, union_all
from tickbook.operators.ordered import Timeline, add_running_totals
from tickbook.operators.rounds import STORED_ORDER, take_first_rounds
from tickbook.operators.sides import get_start_and_end_teams
from tickbook.sources.tables import read_table, read_tables

RESULT_INPUTS = ("player_events", "round_markers", "round_end")


def _wins_by_half(
    rounds: DataFrame, half_length: int, order: str = STORED_ORDER
) -> DataFrame:
    """Count rounds per match and winner code in each half.

    Only the first half needs sorting, regardless of match length: the second is the total minus the first.
    """
    return (
        union_all(
            rounds.selectExpr("match_id", "winner", "1 AS overall"),
            take_first_rounds(rounds, half_length, order).selectExpr(
                "match_id", "winner", "1 AS first_half"
            ),
        )
        .groupBy("match_id", "winner")
        .agg(*sum_columns("overall", "first_half"))
        .selectExpr("*", "overall - first_half AS second_half")
    )


def half_scores(
    rounds: DataFrame, half_length: int = HALF_LENGTH, order: str = STORED_ORDER
) -> DataFrame:
    """Count rounds won per match, half and winner code. Codes other than T or CT are kept but have no label."""
    return (
        _wins_by_half(rounds, half_length, order)
        .selectExpr(
            "match_id",
            "winner",
            "stack(2, 1, first_half, 2, second_half) AS (half, rounds)",
        )
        .filter("winner IS NOT NULL AND rounds > 0")
        .select(
            "match_id",
            "half",
            "winner",
            side_label("winner", "half").alias("winner_starting_side"),
            "rounds",
        )
    )


def first_half_score(rounds: DataFrame, half_length: int = HALF_LENGTH) -> DataFrame:
    """Return :func:`half_scores` for the first half."""
    return half_scores(rounds, half_length).filter("half = 1").drop("half")


def second_half_score(rounds: DataFrame, half_length: int = HALF_LENGTH) -> DataFrame:
    """Return :func:`half_scores` for the second half."""
    return half_scores(rounds, half_length).filter("half = 2").drop("half")


def final_scores(rounds: DataFrame, half_length: int = HALF_LENGTH) -> DataFrame:
    """Return ``rounds``, ``t_score`` and ``ct_score`` for each match that has round results."""

    def score_sql(first_half_side: int, second_half_side: int) -> str:
        return f"sum(CASE winner WHEN {first_half_side} THEN first_half WHEN {second_half_side} THEN second_half ELSE 0 END)"

    return (
        _wins_by_half(rounds, half_length)
        .groupBy("match_id")
        .agg(
            *aliased_exprs(
                rounds="sum(overall)",
                t_score=score_sql(T, CT),
                ct_score=score_sql(CT, T),
            )
        )
    )


def match_results(
    header: DataFrame,
    rounds: DataFrame,
    markers: DataFrame,
    half_length: int = HALF_LENGTH,
) -> DataFrame:
    """Return one row per match that has a header: map, date, start tick, final score, winner and overtime flag."""
    matches = (
        match_map(header)
        .join(match_start_tick(markers), "match_id", "left")
        .join(final_scores(rounds, half_length), "match_id", "left")
    )
    return fill_zero(matches, ["rounds", "t_score", "ct_score"]).selectExpr(
        "*",
        """CASE WHEN t_score > ct_score THEN 't'
                WHEN ct_score > t_score THEN 'ct'
                WHEN t_score > 0 THEN 'draw' END AS result""",
        f"t_score + ct_score > {2 * half_length} AS overtime",
    )


def player_match_results(
    player_events: DataFrame, markers: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Return the result (win, loss or draw) for each player who was on a team when the match started.

    Teams are derived from team-change events, since the roster often records the side after the half-time swap.
    """
    starters = get_start_and_end_teams(player_events, match_start_tick(markers)).filter(
        "team_at_start IS NOT NULL"
    )
    scored_matches = final_scores(rounds).filter("t_score + ct_score > 0")
    return (
        lookup(starters, scored_matches, ["match_id"], "inner")
        .selectExpr(
            "match_id",
            "steamid",
            f"if(team_at_start = {T}, 't', 'ct') AS team",
            f"if(team_at_start = {T}, t_score, ct_score) AS rounds_won",
            f"if(team_at_start = {T}, ct_score, t_score) AS rounds_lost",
        )
        .selectExpr(
            "*",
            """CASE WHEN rounds_won > rounds_lost THEN 'win'
                    WHEN rounds_won < rounds_lost THEN 'loss'
                    ELSE 'draw' END AS result""",
        )
    )


def round_halves(rounds: DataFrame, half_length: int = HALF_LENGTH) -> DataFrame:
    """Return each round with its number, half, winning team and both teams' running scores after the round."""
    results = rounds.select("match_id", "tick", "winner")
    running_totals = add_running_totals(
        results,
        Timeline(["match_id"], STORED_ORDER),
        round_no="1",
        t_side_wins=f"if(winner = {T}, 1, 0)",
        ct_side_wins=f"if(winner = {CT}, 1, 0)",
    )
    # In the second half, a team's score is its new side's cumulative wins plus the team's half-time lead.
    half_time_leads = (
        take_first_rounds(results, half_length)
        .groupBy("match_id")
        .agg(*aliased_exprs(t_lead=f"count_if(winner = {T}) - count_if(winner = {CT})"))
    )
    return (
        lookup(running_totals, half_time_leads, ["match_id"])
        .selectExpr("*", f"if(round_no <= {half_length}, 1, 2) AS half")
        .select(
            "match_id",
            "round_no",
            "tick",
            "winner",
            "half",
            side_label("winner", "half").alias("winner_starting_side"),
            *aliased_exprs(
                t_score="if(half = 1, t_side_wins, ct_side_wins + t_lead)",
                ct_score="if(half = 1, ct_side_wins, t_side_wins - t_lead)",
            ),
        )
    )


def round_win_streaks(rounds: DataFrame, comeback_deficit: int = 5) -> DataFrame:
    """Return each team's longest win streak, maximum deficit and comeback flag.

    A comeback is a match won after trailing by at least ``comeback_deficit`` rounds.
    """
    unpivot_teams_expr = "stack(2, 't', t_score, ct_score, 'ct', ct_score, t_score) AS (team, own, other)"
    # Gaps and islands: the number of rounds a team has not won is constant within a win streak.
    streaks = (
        round_halves(rounds)
        .selectExpr("match_id", "round_no", "winner_starting_side", unpivot_teams_expr)
        .groupBy("match_id", "team", *aliased_exprs(not_won="round_no - own"))
        .agg(
            *aliased_exprs(
                wins="count_if(winner_starting_side = team)",
                deficit="max(other - own)",
                other="max(other)",
            )
        )
    )
    return streaks.groupBy("match_id", "team").agg(
        *aliased_exprs(
            rounds_won="sum(wins)",
            longest_streak="max(wins)",
            max_deficit="greatest(max(deficit), 0)",
            comeback=f"max(deficit) >= {comeback_deficit} AND sum(wins) > max(other)",
        )
    )


def half_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`half_scores` on ``data_dir``."""
    return half_scores(read_table(spark, data_dir, "round_end"))


def round_halves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`round_halves` on ``data_dir``."""
    return round_halves(read_table(spark, data_dir, "round_end"))


def round_win_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`round_win_streaks` on ``data_dir``."""
    return round_win_streaks(read_table(spark, data_dir, "round_end"))


def match_results_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`match_results` on ``data_dir``."""
    return match_results(
        *read_tables(spark, data_dir, "parse_header", "round_end", "round_markers")
    )


def player_match_results_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`player_match_results` on ``data_dir``."""
    return player_match_results(*read_tables(spark, data_dir, *RESULT_INPUTS))


def first_half_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`first_half_score` on ``data_dir``."""
    return first_half_score(read_table(spark, data_dir, "round_end"))


def second_half_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`second_half_score` on ``data_dir``."""
    return second_half_score(read_table(spark, data_dir, "round_end"))
