"""Intermediate pipeline steps exposed as queries, for tracing unexpected results back to their source rows."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics import scoreboard
from tickbook.analytics.archive import new_recordings
from tickbook.analytics.scores import round_halves
from tickbook.analytics.weapons import weapon_deaths
from tickbook.functions import dates, rules
from tickbook.operators import columns, filters, sides
from tickbook.operators.headers import match_map
from tickbook.sources import logs
from tickbook.sources.admission import log_admission, tag_match_id
from tickbook.sources.recordings import read_archive, read_fingerprints
from tickbook.sources.tables import read_table, read_tables


def new_recordings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recordings that a sync would add to an empty fetch list (dry run)."""
    return new_recordings(
        read_table(spark, data_dir, "server_listing"), read_archive(spark, data_dir)
    )


def match_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw and validated date from each recording's file name, without reading its contents."""
    return read_archive(spark, data_dir).select(
        "file_name",
        dates.date_text("file_name").alias("date_text"),
        dates.match_date("file_name").alias("match_date"),
    )


def tag_match_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log line with the match ID it would be stored under and whether its log is accepted."""
    lines = logs.read_log_lines(spark, data_dir)
    return tag_match_id(lines, log_admission(lines, read_fingerprints(spark, data_dir)))


def select_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log events named exactly ``round_start``, which excludes the countdown beep events."""
    round_starts = logs.select_events(
        logs.read_log_lines(spark, data_dir), "round_start", only=["tick"]
    )
    return round_starts.selectExpr(
        "file_name", "seq", "event_name", f"{logs.TICK} AS tick"
    )


def drop_null_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``player_connect`` events with all-null columns dropped."""
    return columns.drop_null_columns(
        logs.event_table(logs.read_log_lines(spark, data_dir), "player_connect")
    )


def drop_zero_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``player_connect`` events with all-zero columns dropped."""
    return columns.drop_zero_columns(
        logs.event_table(logs.read_log_lines(spark, data_dir), "player_connect")
    )


def match_map_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map and date shown in each match's reports."""
    return match_map(read_table(spark, data_dir, "parse_header"))


def match_start_tick_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick at which each match's warm-up ends."""
    return filters.match_start_tick(read_table(spark, data_dir, "round_markers"))


def after_warmup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths that occurred after warm-up."""
    return filters.after_warmup(
        *read_tables(spark, data_dir, "player_death", "round_markers")
    )


def with_attacker_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths, excluding those caused by the world or a bot."""
    return filters.drop_non_player_attacks(read_table(spark, data_dir, "player_death"))


def with_assister_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths that were assisted or whose assist status is unknown."""
    return filters.drop_unassisted_deaths(read_table(spark, data_dir, "player_death"))


def headshots_only_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headshot deaths."""
    return filters.filter_headshots(read_table(spark, data_dir, "player_death"))


def player_sides_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's side, as used to detect team kills."""
    return sides.get_player_sides(read_table(spark, data_dir, "parse_players"))


def attach_attacker_side_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every death with the attacker's side."""
    return sides.attach_attacker_side(
        *read_tables(spark, data_dir, "player_death", "parse_players")
    )


def attach_victim_side_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every death with the victim's side."""
    return sides.attach_victim_side(
        *read_tables(spark, data_dir, "player_death", "parse_players")
    )


def same_side_only_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team kills and suicides, including those during warm-up."""
    return sides.filter_same_side(
        sides.attach_sides(
            *read_tables(spark, data_dir, "player_death", "parse_players")
        )
    )


def net_kills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kills per match and attacker, before and after the team-kill penalty."""
    tallies = scoreboard.player_tallies(
        *read_tables(spark, data_dir, *scoreboard.SCOREBOARD_INPUTS)
    )
    return tallies.filter("gross_kills > 0").select(
        "match_id", "steamid", "gross_kills", "team_kills", "kills"
    )


def roster_kills_deaths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full roster, including ranks, with kill and death counts."""
    deaths, roster, markers = read_tables(
        spark, data_dir, *scoreboard.SCOREBOARD_INPUTS
    )
    return scoreboard.roster_kills_deaths(
        roster, scoreboard.player_tallies(deaths, roster, markers)
    )


def roster_assists_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full roster, including ranks, with assist counts."""
    deaths, roster, markers = read_tables(
        spark, data_dir, *scoreboard.SCOREBOARD_INPUTS
    )
    return scoreboard.roster_assists(roster, scoreboard.assist_counts(deaths, markers))


def fill_zero_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoreboard with null counts replaced by 0."""
    return columns.fill_zero(
        scoreboard.scoreboard_query(spark, data_dir), scoreboard.SCOREBOARD_FIELDS
    )


def cap_damage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit with its capped health and armor damage."""
    capped_cols = {
        "capped_health": rules.cap_damage("dmg_health"),
        "capped_armor": rules.cap_damage("dmg_armor"),
    }
    return read_table(spark, data_dir, "player_hurt").withColumns(capped_cols)


def side_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's winner code and the winning team's starting side."""
    rounds = round_halves(read_table(spark, data_dir, "round_end"))
    return rounds.select("match_id", "round_no", "winner", "winner_starting_side")


def records_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's death counts by victim and weapon, in the JSON array format used by reports."""
    counts = weapon_deaths(
        *read_tables(spark, data_dir, "player_death", "round_markers")
    )
    return columns.aggregate_json_records(counts, ["player_steamid", "weapon"])
