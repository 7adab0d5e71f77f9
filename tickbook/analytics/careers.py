"""Player performance statistics, per match and over time.

These results have one zero-filled row per human player, whereas the scoreboard has one per roster row.
"""

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.damage import health_damage
from tickbook.analytics.scoreboard import (
    SCOREBOARD_INPUTS,
    TALLY_COLUMNS,
    assist_counts,
    player_tallies,
    roster_assists,
)
from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.operators.columns import fill_zero
from tickbook.operators.filters import after_warmup
from tickbook.operators.headers import MONTH_SQL, filter_dated_matches
from tickbook.operators.joins import lookup
from tickbook.operators.ordered import Timeline, add_lag_lead_values
from tickbook.operators.sides import get_roster_players
from tickbook.sources.tables import read_tables

_PLAYER_KEYS = ["match_id", "steamid"]

# Order each player's matches by date. The first digit of the match ID splits even a single day into 16 buckets.
CAREER_TIMELINE = Timeline(
    ["steamid"],
    "match_date, match_id",
    "unix_date(match_date) * 2097152L + ascii(match_id)",
)


def _with_tallies(
    players: DataFrame, deaths: DataFrame, roster: DataFrame, markers: DataFrame
) -> DataFrame:
    return fill_zero(
        players.join(player_tallies(deaths, roster, markers), _PLAYER_KEYS, "left"),
        [*TALLY_COLUMNS, "kills"],
    )


def player_match_stats(
    deaths: DataFrame, roster: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return kill and death counts per match and roster player, with ``assists`` summed across their connections."""
    assists = (
        roster_assists(roster.filter("steamid != 0"), assist_counts(deaths, markers))
        .groupBy(*_PLAYER_KEYS)
        .agg(*aliased_exprs(assists="coalesce(sum(assist), 0)"))
    )
    return _with_tallies(assists, deaths, roster, markers)


def player_box_score(
    deaths: DataFrame,
    roster: DataFrame,
    markers: DataFrame,
    hits: DataFrame,
    player_events: DataFrame,
    rounds: DataFrame,
) -> DataFrame:
    """Return net kills, deaths, assists, damage and round MVP awards per match and roster player."""
    damage = health_damage(hits, markers).toDF(*_PLAYER_KEYS, "damage")
    mvp_counts = (
        after_warmup(player_events.filter("event_name = 'round_mvp'"), markers)
        .groupBy("match_id", *aliased_exprs(steamid="player_steamid"))
        .agg(*aliased_exprs(mvps="count(*)"))
    )
    round_counts = (
        after_warmup(rounds, markers)
        .groupBy("match_id")
        .agg(*aliased_exprs(rounds="count(*)"))
    )
    stats = (
        player_match_stats(deaths, roster, markers)
        .join(damage, _PLAYER_KEYS, "left")
        .join(mvp_counts, _PLAYER_KEYS, "left")
    )
    filled_stats = fill_zero(
        lookup(stats, round_counts, ["match_id"]), ["damage", "mvps", "rounds"]
    )
    metric_columns = ("kills", "deaths", "assists", "damage", "mvps", "rounds")
    return filled_stats.selectExpr(
        *_PLAYER_KEYS, *metric_columns, "try_divide(damage, rounds) AS damage_per_round"
    )


def player_career_stats(
    deaths: DataFrame, roster: DataFrame, markers: DataFrame
) -> DataFrame:
    """Aggregate each player's totals and ratios over all matches in which they are on the roster."""
    return (
        player_match_stats(deaths, roster, markers)
        .groupBy("steamid")
        .agg(
            *aliased_exprs(matches="count(*)"),
            *sum_columns(
                "gross_kills",
                "team_kills",
                "kills",
                "headshot_kills",
                "deaths",
                "assists",
            ),
        )
        .selectExpr(
            "*",
            "try_divide(kills, deaths) AS kill_death_ratio",
            "try_divide(headshot_kills, gross_kills) AS headshot_rate",
        )
    )


def monthly_leaderboard(
    deaths: DataFrame,
    roster: DataFrame,
    markers: DataFrame,
    header: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` players by net kills for each server and month, breaking ties by fewest deaths."""
    stats = _with_tallies(get_roster_players(roster), deaths, roster, markers)
    rank_expr = "row_number() OVER (PARTITION BY server_name, month ORDER BY kills DESC, deaths, steamid) AS place"
    return (
        filter_dated_matches(
            stats, header.filter("server_name IS NOT NULL"), "server_name"
        )
        .groupBy("server_name", *aliased_exprs(month=MONTH_SQL), "steamid")
        .agg(*aliased_exprs(matches="count(*)"), *sum_columns("kills", "deaths"))
        .selectExpr(
            "server_name", "month", rank_expr, "steamid", "matches", "kills", "deaths"
        )
        .filter(f"place <= {top_n}")
    )


def player_rolling_form(
    deaths: DataFrame,
    roster: DataFrame,
    markers: DataFrame,
    header: DataFrame,
    window_size: int = 5,
) -> DataFrame:
    """Return the rolling kill/death ratio and days since the previous match, per player and dated match.

    The ratio covers the player's last ``window_size`` matches, including the current one.
    """
    stats = filter_dated_matches(
        _with_tallies(get_roster_players(roster), deaths, roster, markers), header
    ).select("steamid", "match_id", "match_date", "gross_kills", "deaths")
    stats_expr = "struct(gross_kills, deaths, 1 AS played)"
    lag_specs = {
        f"earlier_{offset}": (stats_expr, -offset) for offset in range(1, window_size)
    }

    def rolling_sum_sql(field: str) -> str:
        return " + ".join(
            f"coalesce({struct_expr}.{field}, 0)"
            for struct_expr in (stats_expr, *lag_specs)
        )

    return add_lag_lead_values(
        stats, CAREER_TIMELINE, previous_date=("match_date", -1), **lag_specs
    ).selectExpr(
        *stats.columns,
        f"{rolling_sum_sql('played')} AS recent_matches",
        f"try_divide({rolling_sum_sql('gross_kills')}, {rolling_sum_sql('deaths')}) AS recent_ratio",
        "datediff(match_date, previous_date) AS days_since_last",
    )


def player_box_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`player_box_score` on the tables in ``data_dir``."""
    table_names = (*SCOREBOARD_INPUTS, "player_hurt", "player_events", "round_end")
    return player_box_score(*read_tables(spark, data_dir, *table_names))


def player_career_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`player_career_stats` on the tables in ``data_dir``."""
    return player_career_stats(*read_tables(spark, data_dir, *SCOREBOARD_INPUTS))


def monthly_leaderboard_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`monthly_leaderboard` on the tables in ``data_dir``."""
    return monthly_leaderboard(
        *read_tables(spark, data_dir, *SCOREBOARD_INPUTS, "parse_header")
    )


def player_rolling_form_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`player_rolling_form` on the tables in ``data_dir``."""
    return player_rolling_form(
        *read_tables(spark, data_dir, *SCOREBOARD_INPUTS, "parse_header")
    )
