"""Damage metrics: match totals, effective damage, engagements and friendly fire."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.rules import FULL_HEALTH, TICKS_PER_SECOND, cap_damage
from tickbook.operators.filters import (
    after_warmup,
    filter_player_vs_player,
    collapse_live_ticks,
)
from tickbook.operators.joins import union_all
from tickbook.operators.ordered import Timeline, add_running_totals, tick_block_sql
from tickbook.operators.rounds import filter_in_round_events
from tickbook.operators.sides import attach_sides, filter_same_side
from tickbook.operators.sizing import estimate_task_count
from tickbook.sources.tables import read_tables
from tickbook.storage import checkpoint

_PAIR_KEYS = ("match_id", "attacker_steamid", "player_steamid")


def damage_totals(hits: DataFrame, markers: DataFrame) -> DataFrame:
    """Sum the health and armor damage dealt per player and match, excluding the warm-up.

    Each hit is capped at 100, regardless of the victim's remaining health or armor. Team and self damage are included.
    """
    sum_exprs = sum_columns("tot_dmg_health", "tot_dmg_armor")
    # Pre-aggregate hits map-side so that only subtotals are shuffled for the join with match start ticks.
    subtotals = (
        collapse_live_ticks(hits.filter("attacker_steamid != 0"), markers)
        .withColumns(
            {
                "tot_dmg_health": cap_damage("dmg_health"),
                "tot_dmg_armor": cap_damage("dmg_armor"),
            }
        )
        .groupBy("match_id", "attacker_steamid", "tick")
        .agg(*sum_exprs)
    )
    return (
        after_warmup(subtotals, markers)
        .groupBy("match_id", "attacker_steamid")
        .agg(*sum_exprs)
    )


def health_damage(hits: DataFrame, markers: DataFrame) -> DataFrame:
    """Return :func:`damage_totals` for health damage only."""
    return damage_totals(hits, markers).drop("tot_dmg_armor")


def armor_damage(hits: DataFrame, markers: DataFrame) -> DataFrame:
    """Return :func:`damage_totals` for armor damage only."""
    return damage_totals(hits, markers).drop("tot_dmg_health")


def health_removed(hits: DataFrame, rounds: DataFrame, markers: DataFrame) -> DataFrame:
    """Return in-round damaging hits on human players, with the actual health lost in a ``removed`` column.

    Victims start each round at full health, and overkill damage is excluded from ``removed``.
    """
    damaging_hits = hits.filter("dmg_health > 0 AND player_steamid != 0").select(
        *_PAIR_KEYS, "tick", cap_damage("dmg_health").alias("damage")
    )
    victim_timeline = Timeline(
        ["match_id", "end_tick", "player_steamid"], "tick, attacker_steamid NULLS LAST"
    )
    return (
        add_running_totals(
            checkpoint(filter_in_round_events(damaging_hits, rounds, markers)),
            victim_timeline,
            taken="damage",
        )
        .selectExpr(
            "*",
            f"least(taken, {FULL_HEALTH}) - least(taken - damage, {FULL_HEALTH}) AS removed",
        )
        .drop("taken")
    )


def effective_damage(
    hits: DataFrame, rounds: DataFrame, markers: DataFrame
) -> DataFrame:
    """Sum the health damage dealt per player and match, both with and without overkill."""
    return (
        health_removed(hits, rounds, markers)
        .filter("attacker_steamid != 0")
        .groupBy("match_id", "attacker_steamid")
        .agg(
            *aliased_exprs(
                hits="count(*)",
                capped_damage="sum(damage)",
                effective_damage="sum(removed)",
            )
        )
    )


def _merge_bursts(
    intervals: DataFrame, scope: str, max_gap: int, num_partitions: int
) -> DataFrame:
    """Sessionize intervals by ``max_gap`` per attacker-victim pair and ``scope``. Deaths go to the preceding burst."""
    window_spec = (
        f"PARTITION BY {', '.join(_PAIR_KEYS)}, scope ORDER BY first_tick, hits DESC"
    )
    prev_hit_tick = f"max(last_tick) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr("*", f"{scope} AS scope")
        .repartition(num_partitions, *_PAIR_KEYS, "scope")
        .selectExpr(
            "*",
            f"hits > 0 AND (first_tick - {prev_hit_tick} <= {max_gap}) IS NOT TRUE AS opens",
        )
        .selectExpr(
            "*",
            f"count_if(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS burst",
        )
        .groupBy(*_PAIR_KEYS, "scope", "burst")
        .agg(
            *aliased_exprs(
                first_tick="min(first_tick)",
                last_tick="max(last_tick)",
                death_tick="min(death_tick)",
            ),
            *sum_columns("hits", "damage"),
        )
        .drop("scope", "burst")
    )


def engagements(
    hits: DataFrame,
    deaths: DataFrame,
    markers: DataFrame,
    max_gap: int = 2 * TICKS_PER_SECOND,
) -> DataFrame:
    """Sessionize post-warm-up hits into bursts per attacker-victim pair and flag the fatal ones.

    A gap of more than ``max_gap`` ticks ends a burst. Bursts are first built within each tick block, and
    only those near a block boundary are then considered for merging across blocks.
    """
    live_hits = after_warmup(filter_player_vs_player(hits), markers).select(
        *_PAIR_KEYS,
        *aliased_exprs(first_tick="tick", last_tick="tick", hits="1"),
        cap_damage("dmg_health").alias("damage"),
    )
    kills = filter_player_vs_player(deaths).selectExpr(
        *_PAIR_KEYS, "tick AS first_tick", "0 AS hits", "tick AS death_tick"
    )
    num_partitions = estimate_task_count(
        hits.select(*_PAIR_KEYS, "tick", "dmg_health"),
        deaths.select(*_PAIR_KEYS, "tick"),
    )
    block_bursts = _merge_bursts(
        union_all(live_hits, kills),
        tick_block_sql("first_tick"),
        max_gap,
        num_partitions,
    )
    lookback_block = tick_block_sql(f"first_tick - {max_gap}")
    lookahead_block = tick_block_sql(f"coalesce(last_tick + {max_gap}, first_tick)")
    return (
        _merge_bursts(
            block_bursts,
            f"if({lookback_block} = {lookahead_block}, first_tick, NULL)",
            max_gap,
            num_partitions,
        )
        .filter("hits > 0")
        .selectExpr(
            *_PAIR_KEYS,
            "first_tick",
            "last_tick",
            "hits",
            "damage",
            "(death_tick <= last_tick) IS TRUE AS fatal",
        )
    )


def friendly_fire(
    hits: DataFrame, deaths: DataFrame, roster: DataFrame, markers: DataFrame
) -> DataFrame:
    """Aggregate each player's friendly fire across all matches to help moderators identify repeat offenders."""
    combat_events = union_all(
        hits.select(
            *_PAIR_KEYS,
            "tick",
            *aliased_exprs(team_hits="1"),
            cap_damage("dmg_health").alias("team_damage"),
        ),
        deaths.selectExpr(*_PAIR_KEYS, "tick", "1 AS team_kills"),
    ).filter("attacker_steamid != 0 AND attacker_steamid != player_steamid")
    sum_exprs = sum_columns("team_hits", "team_damage", "team_kills")
    pair_totals = (
        after_warmup(combat_events, markers).groupBy(*_PAIR_KEYS).agg(*sum_exprs)
    )
    return (
        filter_same_side(attach_sides(pair_totals, roster))
        .groupBy("match_id", *aliased_exprs(steamid="attacker_steamid"))
        .agg(*sum_exprs)
        .groupBy("steamid")
        .agg(
            *sum_exprs,
            *aliased_exprs(
                matches_with_team_kill="count_if(team_kills > 0)",
                worst_match_kills="max(team_kills)",
            ),
        )
    )


def damage_quantiles(hits: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the min, max and approximate quantiles of uncapped damage per weapon and hit group.

    The quantiles come from a mergeable sketch with a relative rank error of at most ``1 / accuracy``.
    """
    return (
        hits.dropna(subset=["weapon", "hitgroup", "dmg_health"])
        .groupBy("weapon", "hitgroup")
        .agg(
            *aliased_exprs(
                hits="count(*)",
                min_damage="min(dmg_health)",
                max_damage="max(dmg_health)",
                quantiles=f"percentile_approx(dmg_health, array(0.5, 0.9, 0.99), {accuracy})",
            )
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def damage_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`damage_totals` on the tables in ``data_dir``."""
    return damage_totals(*read_tables(spark, data_dir, "player_hurt", "round_markers"))


def effective_damage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`effective_damage` on the tables in ``data_dir``."""
    return effective_damage(
        *read_tables(spark, data_dir, "player_hurt", "round_end", "round_markers")
    )


def engagements_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`engagements` on the tables in ``data_dir``."""
    return engagements(
        *read_tables(spark, data_dir, "player_hurt", "player_death", "round_markers")
    )


def friendly_fire_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`friendly_fire` on the tables in ``data_dir``."""
    return friendly_fire(
        *read_tables(
            spark,
            data_dir,
            "player_hurt",
            "player_death",
            "parse_players",
            "round_markers",
        )
    )


def damage_quantiles_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`damage_quantiles` on the tables in ``data_dir``."""
    return damage_quantiles(*read_tables(spark, data_dir, "player_hurt"))


def health_damage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`health_damage` on the tables in ``data_dir``."""
    return health_damage(*read_tables(spark, data_dir, "player_hurt", "round_markers"))


def armor_damage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`armor_damage` on the tables in ``data_dir``."""
    return armor_damage(*read_tables(spark, data_dir, "player_hurt", "round_markers"))
