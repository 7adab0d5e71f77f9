"""Derive round numbers and boundaries, since events carry no round identifier."""

from pyspark.sql import DataFrame

from tickbook.operators.joins import union_all
from tickbook.operators.ordered import asof_join_forward

# Stored results have no log sequence number, so the winner is the tiebreaker for results on the same tick.
STORED_ORDER = "tick NULLS LAST, winner NULLS LAST"
LOGGED_ORDER = "tick NULLS LAST, seq"


def take_first_rounds(
    rounds: DataFrame, limit: int, order_by: str = STORED_ORDER
) -> DataFrame:
    """Return the first ``limit`` round results of each match, with their ``round_no``.

    Spark applies the limit in each task before the shuffle, so even a long match shuffles only a few rows.
    """
    numbered = rounds.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY match_id ORDER BY {order_by}) AS round_no",
    )
    return numbered.filter(f"round_no <= {limit}")


def get_round_boundaries(rounds: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the ticks at which a round ended (``is_end``, with its ``winner``) or play began after freeze time."""
    return union_all(
        rounds.selectExpr("match_id", "tick", "true AS is_end", "winner"),
        markers.filter("event_name = 'round_freeze_end'").selectExpr(
            "match_id", "tick", "false AS is_end"
        ),
    )


def filter_in_round_events(
    events: DataFrame, rounds: DataFrame, markers: DataFrame
) -> DataFrame:
    """Keep the events that happened during a round, and add that round's ``end_tick`` and ``winner``.

    An event is in a round if the first boundary at or after its tick is a round end. If it is a round start,
    the event happened between rounds. Results on the same tick resolve to the lowest non-null winner.
    """
    boundaries = get_round_boundaries(rounds, markers).selectExpr(
        "match_id",
        "tick",
        "struct(tick, NOT is_end AS opens, winner IS NULL AS undecided, winner) AS mark",
    )
    return (
        asof_join_forward(events, boundaries, ["match_id"])
        .filter("NOT mark.opens")
        .selectExpr(*events.columns, "mark.tick AS end_tick", "mark.winner")
    )
