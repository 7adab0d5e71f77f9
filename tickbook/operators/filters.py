"""Event filters, such as excluding warm-up events and events not caused by a player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import lookup
from tickbook.schemas import MATCH_START

# Must be a power of two. Caps the rows in the broadcast table of start tick ranges, regardless of the match count.
START_BUCKETS = 16_384


def match_start_tick(markers: DataFrame) -> DataFrame:
    """Return the earliest ``start_tick`` of each match that has a start marker, ignoring restarts."""
    return (
        markers.filter(f"event_name = '{MATCH_START}'")
        .groupBy("match_id")
        .agg(*aliased_exprs(start_tick="min(tick)"))
    )


def after_warmup(events: DataFrame, markers: DataFrame) -> DataFrame:
    """Keep the live events: those strictly after their match's start. A match that never started has none."""
    with_start = lookup(events, match_start_tick(markers), ["match_id"], "inner")
    return with_start.filter("tick > start_tick").drop("start_tick")


def collapse_live_ticks(events: DataFrame, markers: DataFrame) -> DataFrame:
    """Map most of a match's post-warm-up events to one tick, allowing pre-aggregation before :func:`after_warmup`.

    Matches are hashed into buckets. Events at or before the bucket's earliest start are dropped, and those after its
    latest start share a tick. Events in between keep their tick, so :func:`after_warmup` still selects the same events.
    """
    bucket_expr = f"hash(string(match_id)) & {START_BUCKETS - 1} AS _bucket"
    # Using the same filter as the join in after_warmup lets Spark reuse one scan of the markers for both.
    starts = (
        match_start_tick(markers)
        .filter("match_id IS NOT NULL")
        .selectExpr(bucket_expr, "start_tick")
    )
    start_ranges = starts.groupBy("_bucket").agg(
        *aliased_exprs(_first_start="min(start_tick)", _last_start="max(start_tick)")
    )
    return (
        events.selectExpr("*", bucket_expr)
        .join(F.broadcast(start_ranges), "_bucket")
        .filter("tick > _first_start")
        .withColumn("tick", F.expr("if(tick > _last_start, _last_start + 1, tick)"))
        .select(*events.columns)
    )


def drop_non_player_attacks(events: DataFrame) -> DataFrame:
    """Drop events caused by the world or a bot (attacker 0). Null attackers are kept, as they may be players."""
    return events.filter("attacker_steamid IS DISTINCT FROM 0")


def drop_unassisted_deaths(deaths: DataFrame) -> DataFrame:
    """Drop deaths without an assist (assister 0). Null assisters are kept."""
    return deaths.filter("assister IS DISTINCT FROM 0")


def filter_headshots(deaths: DataFrame) -> DataFrame:
    """Keep deaths where ``headshot`` is true."""
    return deaths.filter("headshot")


def filter_player_vs_player(events: DataFrame) -> DataFrame:
    """Keep the hits or deaths whose attacker and victim are two different, known players."""
    return events.filter(
        "attacker_steamid != 0 AND player_steamid != 0 AND attacker_steamid != player_steamid"
    )
