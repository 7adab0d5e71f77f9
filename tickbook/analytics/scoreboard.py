"""Per-match kills, deaths and assists. Warm-up events are excluded and rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.rules import net_kills
from tickbook.operators.filters import (
    after_warmup,
    filter_headshots,
    drop_unassisted_deaths,
    drop_non_player_attacks,
)
from tickbook.operators.joins import lookup
from tickbook.operators.sides import attach_sides, filter_same_side
from tickbook.sources.tables import read_tables

TALLY_COLUMNS = (
    "gross_kills",
    "team_kills",
    "headshot_kills",
    "deaths",
    "headshot_deaths",
)
SCOREBOARD_FIELDS = (
    "steamid",
    "name",
    "user_id",
    "kill_teammates",
    "headshot_kills",
    "kills",
    "death",
    "headshot_deaths",
    "assist",
)
SCOREBOARD_INPUTS = ("player_death", "parse_players", "round_markers")

_PAIR_KEYS = ("match_id", "attacker_steamid", "player_steamid")
_PAIR_AGGREGATES = {
    "total": "count(*)",
    "headshots": "count_if(headshot AND attacker_steamid IS DISTINCT FROM 0)",
}
# On the scoreboard, kill columns are null for players with no kills, and death columns for players with no deaths.
_DISPLAY_EXPRS = {
    "kill_teammates": "if(gross_kills > 0, team_kills, NULL)",
    "headshot_kills": "if(gross_kills > 0, headshot_kills, NULL)",
    "kills": "if(gross_kills > 0, kills, NULL)",
    "death": "if(deaths > 0, deaths, NULL)",
    "headshot_deaths": "if(deaths > 0, headshot_deaths, NULL)",
}


def count_live_deaths(
    deaths: DataFrame, markers: DataFrame, group_cols: list[str], count_col: str
) -> DataFrame:
    """Count deaths after warm-up by match and ``group_cols``, dropping rows with a null in any of ``group_cols``."""
    return (
        after_warmup(deaths.dropna(subset=group_cols), markers)
        .groupBy("match_id", *group_cols)
        .agg(F.count("*").alias(count_col))
    )


def gross_kills(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Count kills per player, including team kills and suicides."""
    return count_live_deaths(
        drop_non_player_attacks(deaths), markers, ["attacker_steamid"], "gross_kills"
    )


def headshot_kills(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Count headshot kills per player."""
    return count_live_deaths(
        filter_headshots(drop_non_player_attacks(deaths)),
        markers,
        ["attacker_steamid"],
        "headshot_kills",
    )


def team_kills(deaths: DataFrame, roster: DataFrame, markers: DataFrame) -> DataFrame:
    """Count team kills per player, including suicides."""
    same_side_deaths = filter_same_side(
        attach_sides(drop_non_player_attacks(deaths), roster)
    )
    return count_live_deaths(
        same_side_deaths, markers, ["attacker_steamid"], "kill_teammates"
    )


def death_counts(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Count deaths per victim, from any cause."""
    return count_live_deaths(deaths, markers, ["player_steamid"], "death")


def headshot_deaths(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Count headshot deaths per victim, excluding those caused by the world or a bot."""
    return count_live_deaths(
        filter_headshots(drop_non_player_attacks(deaths)),
        markers,
        ["player_steamid"],
        "headshot_deaths",
    )


def assist_counts(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Count assists per ``assister``, which is a match-scoped ``user_id`` rather than a steamid."""
    return count_live_deaths(
        drop_unassisted_deaths(deaths), markers, ["assister"], "assist"
    )


def _aggregate_tallies(pair_counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate each match's death counts into ``TALLY_COLUMNS`` by ``steamid`` and ``assist`` by ``user_id``."""
    unpivot_roles_expr = f"""stack(3,
        nullif(attacker_steamid, 0), NULL, total, if(attacker_side = player_side, total, 0), headshots, 0L, 0L, 0L,
        player_steamid, NULL, 0L, 0L, 0L, total, headshots, 0L,
        NULL, nullif(assister, 0), 0L, 0L, 0L, 0L, 0L, total
    ) AS (steamid, user_id, {", ".join(TALLY_COLUMNS)}, assist)"""
    return (
        attach_sides(pair_counts, roster)
        .selectExpr("match_id", unpivot_roles_expr)
        .filter("steamid IS NOT NULL OR user_id IS NOT NULL")
        .groupBy("match_id", "steamid", "user_id")
        .agg(*sum_columns(*TALLY_COLUMNS, "assist"))
        .withColumn("kills", net_kills("gross_kills", "team_kills"))
    )


def player_tallies(
    deaths: DataFrame, roster: DataFrame, markers: DataFrame
) -> DataFrame:
    """Compute ``TALLY_COLUMNS`` per match and steamid, including players missing from the roster.

    Deaths are scanned once and pre-aggregated by attacker and victim to keep the roster join small.
    """
    pair_counts = (
        after_warmup(deaths, markers)
        .groupBy(*_PAIR_KEYS)
        .agg(*aliased_exprs(**_PAIR_AGGREGATES, assister="bigint(NULL)"))
    )
    return _aggregate_tallies(pair_counts, roster).drop("user_id", "assist")


def kill_summary(deaths: DataFrame, roster: DataFrame, markers: DataFrame) -> DataFrame:
    """Return team kills, headshot kills and net kills per attacker, including those missing from the roster."""
    attackers = player_tallies(deaths, roster, markers).filter("gross_kills > 0")
    return attackers.selectExpr(
        "match_id",
        "steamid AS attacker_steamid",
        "team_kills AS kill_teammates",
        "headshot_kills",
        "kills",
    )


def death_summary(deaths: DataFrame, markers: DataFrame) -> DataFrame:
    """Return deaths and headshot deaths per victim, including those missing from the roster."""
    return (
        after_warmup(deaths.filter("player_steamid IS NOT NULL"), markers)
        .groupBy("match_id", "player_steamid")
        .agg(
            *aliased_exprs(
                death="count(*)",
                headshot_deaths="count_if(headshot AND attacker_steamid IS DISTINCT FROM 0)",
            )
        )
    )


def roster_kills_deaths(roster: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add kill and death columns to the roster; null for players with no kills or no deaths, respectively."""
    return lookup(
        roster,
        tallies.select("match_id", "steamid", *aliased_exprs(**_DISPLAY_EXPRS)),
        ["match_id", "steamid"],
    )


def roster_assists(roster: DataFrame, assists: DataFrame) -> DataFrame:
    """Add ``assist`` to the roster by ``user_id``; null for players with no assists."""
    assists_by_user = assists.withColumnRenamed("assister", "user_id")
    return lookup(roster, assists_by_user, ["match_id", "user_id"]).select(
        *roster.columns, "assist"
    )


def with_scoreboard_stats(
    deaths: DataFrame, roster: DataFrame, markers: DataFrame
) -> DataFrame:
    """Add the scoreboard statistics to the roster in a single pass over the deaths, keeping all roster columns.

    Kills are keyed by ``steamid`` and assists by ``user_id``. Each roster row is unpivoted into one row per join
    key, joined once, and then re-aggregated.
    """
    grouped_deaths = after_warmup(deaths, markers).groupingSets(
        [_PAIR_KEYS, ("match_id", "assister")], *_PAIR_KEYS, "assister"
    )
    stat_exprs = _DISPLAY_EXPRS | {"assist": "nullif(assist, 0)"}
    counts = _aggregate_tallies(
        grouped_deaths.agg(*aliased_exprs(**_PAIR_AGGREGATES)), roster
    ).select(
        "match_id",
        *aliased_exprs(
            by_user="steamid IS NULL", id="coalesce(steamid, user_id)", **stat_exprs
        ),
    )
    unpivoted_roster = roster.selectExpr(
        "*", "stack(2, false, steamid, true, user_id) AS (by_user, id)"
    )
    return (
        lookup(unpivoted_roster, counts, ["match_id", "by_user", "id"])
        .groupBy(*roster.columns)
        .agg(
            *aliased_exprs(
                copies="int(count_if(by_user))",
                **{name: f"max({name})" for name in stat_exprs},
            )
        )
        .selectExpr("* EXCEPT (copies)", "explode(array_repeat(0, copies)) AS copy")
        .drop("copy")
    )


def scoreboard(deaths: DataFrame, roster: DataFrame, markers: DataFrame) -> DataFrame:
    """Build the end-of-match scoreboard: net kills, team kills, headshots, deaths and assists per roster row."""
    return with_scoreboard_stats(deaths, roster, markers).select(
        "match_id", *SCOREBOARD_FIELDS
    )


def attach_assister(deaths: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``assister_steamid`` by looking up each death's ``assister`` user ID in the roster."""
    assisters = roster.filter("user_id != 0").selectExpr(
        "match_id", "user_id AS assister", "steamid AS assister_steamid"
    )
    return lookup(deaths, assisters, ["match_id", "assister"])


def kill_feed(deaths: DataFrame, roster: DataFrame, markers: DataFrame) -> DataFrame:
    """Return each death after warm-up with the attacker and victim sides, a team-kill flag and the assister."""
    return attach_assister(
        attach_sides(after_warmup(deaths, markers), roster), roster
    ).selectExpr(
        "match_id",
        "tick",
        "attacker_steamid",
        "player_steamid",
        "weapon",
        "headshot",
        "attacker_side",
        "player_side",
        "(attacker_side = player_side) IS TRUE AS team_kill",
        "assister_steamid",
    )


def scoreboard_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`scoreboard` on ``data_dir``."""
    return scoreboard(*read_tables(spark, data_dir, *SCOREBOARD_INPUTS))


def kill_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`kill_feed` on ``data_dir``."""
    return kill_feed(*read_tables(spark, data_dir, *SCOREBOARD_INPUTS))


def kill_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`kill_summary` on ``data_dir``."""
    return kill_summary(*read_tables(spark, data_dir, *SCOREBOARD_INPUTS))


def death_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`death_summary` on ``data_dir``."""
    return death_summary(*read_tables(spark, data_dir, "player_death", "round_markers"))


def assist_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`assist_counts` on ``data_dir``."""
    return assist_counts(*read_tables(spark, data_dir, "player_death", "round_markers"))


def gross_kills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`gross_kills` on ``data_dir``."""
    return gross_kills(*read_tables(spark, data_dir, "player_death", "round_markers"))


def headshot_kills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`headshot_kills` on ``data_dir``."""
    return headshot_kills(
        *read_tables(spark, data_dir, "player_death", "round_markers")
    )


def team_kills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`team_kills` on ``data_dir``."""
    return team_kills(*read_tables(spark, data_dir, *SCOREBOARD_INPUTS))


def death_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`death_counts` on ``data_dir``."""
    return death_counts(*read_tables(spark, data_dir, "player_death", "round_markers"))


def headshot_deaths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`headshot_deaths` on ``data_dir``."""
    return headshot_deaths(
        *read_tables(spark, data_dir, "player_death", "round_markers")
    )
