"""Weapon statistics: kills, usage by player and headshot rates."""

import zlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.analytics.scoreboard import count_live_deaths
from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.operators.filters import after_warmup
from tickbook.operators.headers import attach_map_and_month, aggregate_with_subtotals
from tickbook.operators.joins import lookup
from tickbook.session import collect_bounded
from tickbook.sources.tables import read_tables

# The game's weapons and other causes of death.
STANDARD_WEAPONS = (
    "ak47",
    "awp",
    "carbine",
    "glock",
    "hegrenade",
    "inferno",
    "knife",
    "m4a1",
    "pistol45",
    "revolver",
    "shotgun",
    "smg9",
    "taser",
    "world",
)
MAX_WEAPON_COLUMNS = 10_000
_INPUTS = ("player_death", "round_markers")


def weapon_kills(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Count kills after warm-up per match, attacker and weapon.

    World kills are attributed to attacker 0, and no team-kill penalty is applied.
    """
    return count_live_deaths(deaths, markers, ["attacker_steamid", "weapon"], "kills")


def weapon_deaths(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Count deaths after warm-up per match, victim and weapon."""
    return count_live_deaths(deaths, markers, ["player_steamid", "weapon"], "deaths")


def career_weapon_kills(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Count ``kills`` and ``headshots`` after warm-up per human player and weapon, across all matches."""
    return (
        after_warmup(
            deaths.filter("attacker_steamid != 0 AND weapon IS NOT NULL"), markers
        )
        .groupBy(*aliased_exprs(steamid="attacker_steamid"), "weapon")
        .agg(*aliased_exprs(kills="count(*)", headshots="count_if(headshot)"))
    )


def _collect_distinct_weapons(deaths: DataFrame) -> list[str]:
    rows = collect_bounded(
        deaths.select("weapon").distinct(), MAX_WEAPON_COLUMNS, "weapons"
    )
    return sorted(row.weapon for row in rows)


def weapon_columns(weapons: Sequence[str], keys: Sequence[str]) -> dict[str, str]:
    """Map each weapon to a column name, avoiding collisions under Spark's case-insensitive name resolution.

    Columns default to the weapon name. If names differ only by case, the lowercase one is unchanged. The others,
    and any name that collides with ``keys``, are suffixed with the CRC-32 of the name, e.g. ``AK47_7db4d49d``.
    """
    variant_counts = Counter(weapon.lower() for weapon in set(weapons))

    def has_collision(weapon: str) -> bool:
        return weapon.lower() in keys or (
            variant_counts[weapon.lower()] > 1 and weapon != weapon.lower()
        )

    return {
        weapon: (
            f"{weapon}_{zlib.crc32(weapon.encode()):08x}"
            if has_collision(weapon)
            else weapon
        )
        for weapon in weapons
    }


def _pivot_by_weapon(
    deaths: DataFrame,
    markers: DataFrame,
    player_col: str,
    weapons: Sequence[str] | None,
) -> DataFrame:
    live_deaths = after_warmup(deaths.dropna(subset=[player_col, "weapon"]), markers)
    keys = ["match_id", player_col]
    columns = weapon_columns(
        _collect_distinct_weapons(live_deaths) if weapons is None else weapons, keys
    )
    if not columns:
        return live_deaths.select(*keys).distinct()
    # Conditional aggregation needs one shuffle where ``pivot`` needs two, and produces no nulls to fill.
    weapon_col = F.col("weapon")
    return live_deaths.groupBy(*keys).agg(
        *(
            F.count_if(weapon_col == weapon).alias(name)
            for weapon, name in columns.items()
        )
    )


def weapon_kills_pivot(
    deaths: DataFrame, markers: DataFrame, weapons: Sequence[str] | None = None
) -> DataFrame:
    """Pivot :func:`weapon_kills` into the :func:`weapon_columns` for ``weapons`` (default: all observed weapons)."""
    return _pivot_by_weapon(deaths, markers, "attacker_steamid", weapons)


def weapon_deaths_pivot(
    deaths: DataFrame, markers: DataFrame, weapons: Sequence[str] | None = None
) -> DataFrame:
    """Pivot :func:`weapon_deaths` into the :func:`weapon_columns` for ``weapons`` (default: all observed weapons)."""
    return _pivot_by_weapon(deaths, markers, "player_steamid", weapons)


def weapon_usage_trends(
    deaths: DataFrame, markers: DataFrame, header: DataFrame
) -> DataFrame:
    """Aggregate each weapon's kills, headshots, distinct users and kill share by map and month, with subtotals."""
    user_counts = (
        attach_map_and_month(
            after_warmup(deaths.filter("weapon IS NOT NULL"), markers), header
        )
        .groupBy(
            "map_name",
            "month",
            "weapon",
            *aliased_exprs(user="nullif(attacker_steamid, 0)"),
        )
        .agg(*aliased_exprs(kills="count(*)", headshots="count_if(headshot)"))
    )
    usage = aggregate_with_subtotals(
        user_counts,
        "weapon",
        kills="sum(kills)",
        headshots="sum(headshots)",
        users="count(DISTINCT `user`)",
    )
    return usage.selectExpr(
        "*",
        "kills / sum(kills) OVER (PARTITION BY level, map_name, month) AS kill_share",
    )


def headshot_outliers(
    deaths: DataFrame, markers: DataFrame, min_kills: int = 30, z_threshold: float = 4.0
) -> DataFrame:
    """Compare each player's headshot count with the population baseline for the same weapons.

    Each kill is modeled as a Bernoulli trial with its weapon's overall headshot rate. A player is ``flagged`` when
    their count is more than ``z_threshold`` standard deviations above the expected value.
    """
    player_weapon_kills = career_weapon_kills(
        deaths.filter("headshot IS NOT NULL"), markers
    )
    baseline_rates = player_weapon_kills.groupBy("weapon").agg(
        *aliased_exprs(rate="sum(headshots) / sum(kills)")
    )
    return (
        lookup(player_weapon_kills, baseline_rates, ["weapon"])
        .groupBy("steamid")
        .agg(
            *sum_columns("kills", "headshots"),
            *aliased_exprs(
                expected="sum(kills * rate)", variance="sum(kills * rate * (1 - rate))"
            ),
        )
        .filter(f"kills >= {min_kills}")
        .selectExpr(
            "* EXCEPT (variance)",
            "try_divide(headshots - expected, sqrt(variance)) AS z_score",
        )
        .selectExpr("*", f"(z_score > {z_threshold}) IS TRUE AS flagged")
    )


def weapon_kills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`weapon_kills` on ``data_dir``."""
    return weapon_kills(*read_tables(spark, data_dir, *_INPUTS))


def weapon_deaths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`weapon_deaths` on ``data_dir``."""
    return weapon_deaths(*read_tables(spark, data_dir, *_INPUTS))


def weapon_kills_pivot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`weapon_kills_pivot` on ``data_dir`` for the standard weapons."""
    return weapon_kills_pivot(*read_tables(spark, data_dir, *_INPUTS), STANDARD_WEAPONS)


def weapon_deaths_pivot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`weapon_deaths_pivot` on ``data_dir`` for the standard weapons."""
    return weapon_deaths_pivot(
        *read_tables(spark, data_dir, *_INPUTS), STANDARD_WEAPONS
    )


def weapon_usage_trends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`weapon_usage_trends` on ``data_dir``."""
    return weapon_usage_trends(*read_tables(spark, data_dir, *_INPUTS, "parse_header"))


def headshot_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`headshot_outliers` on ``data_dir``."""
    return headshot_outliers(*read_tables(spark, data_dir, *_INPUTS))
