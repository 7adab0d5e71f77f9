"""Streaming statistics, updated incrementally from the event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.analytics.scoreboard import player_tallies
from tickbook.functions.expressions import aliased_exprs, sum_columns
from tickbook.functions.rules import CT, HALF_LENGTH, HITGROUP_HEAD, T, cap_damage
from tickbook.operators.filters import after_warmup
from tickbook.operators.headers import parse_match_dates
from tickbook.operators.joins import lookup, salted_lookup
from tickbook.operators.rounds import take_first_rounds
from tickbook.sinks.keyed_table import KeyedTable, sum_combiner
from tickbook.sources.tables import read_table, read_tables, stream_table
from tickbook.storage import new_scratch_path
from tickbook.streaming.runner import merge_batch_aggregates, upsert_aggregate

MAX_PUSHDOWN_MATCHES = 100

_KILL_COUNTS = ("kills", "kill_teammates", "headshot_kills", "death")
SCOREBOARD = KeyedTable(
    "scoreboard",
    {
        "match_id": "string",
        "steamid": "bigint",
        **dict.fromkeys(_KILL_COUNTS, "bigint"),
    },
    keys=["match_id", "steamid"],
    combine=sum_combiner(*_KILL_COUNTS),
)

_DAMAGE_COUNTS = ("hits", "head_hits", "tot_dmg_health", "tot_dmg_armor")
CAREER_DAMAGE = KeyedTable(
    "career_damage",
    {
        "steamid": "bigint",
        "weapon": "string",
        **dict.fromkeys(_DAMAGE_COUNTS, "bigint"),
    },
    keys=["steamid", "weapon"],
    combine=sum_combiner(*_DAMAGE_COUNTS),
)


def _first_half_wins(side: int) -> str:
    return f"size(filter(first_half, result -> result.winner = {side}))"


_HALF_SCORES = {
    "t_first_half": _first_half_wins(T),
    "ct_first_half": _first_half_wins(CT),
    "t_second_half": f"ct_side_wins - {_first_half_wins(CT)}",
    "ct_second_half": f"t_side_wins - {_first_half_wins(T)}",
}
MATCH_SCORES = KeyedTable(
    "match_scores",
    {
        "match_id": "string",
        **dict.fromkeys(
            ("rounds", "last_tick", *_HALF_SCORES, "t_side_wins", "ct_side_wins"),
            "bigint",
        ),
        "first_half": "array<struct<tick bigint, undecided boolean, winner int>>",
    },
    keys=["match_id"],
    combine={
        **sum_combiner("rounds", "t_side_wins", "ct_side_wins"),
        "last_tick": "max(last_tick)",
        "first_half": f"slice(sort_array(flatten(collect_list(first_half))), 1, {HALF_LENGTH})",
    },
    derive=_HALF_SCORES,
)

PLAYER_DIRECTORY = KeyedTable(
    "player_directory",
    {
        "steamid": "bigint",
        "name": "string",
        "rank_id": "int",
        "matches": "bigint",
        "first_date": "date",
        "last_date": "date",
    },
    keys=["steamid"],
)


def _read_tables_for_batch(
    batch_df: DataFrame, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read static tables filtered to the micro-batch's matches, using predicate pushdown when there are few matches."""
    tables = read_tables(batch_df.sparkSession, data_dir, *table_names)
    matches = batch_df.select("match_id").distinct()
    match_ids = [row.match_id for row in matches.take(MAX_PUSHDOWN_MATCHES + 1)]
    if len(match_ids) <= MAX_PUSHDOWN_MATCHES:
        return [table.filter(F.col("match_id").isin(match_ids)) for table in tables]
    return [lookup(table, matches, ["match_id"], "left_semi") for table in tables]


def stream_scoreboard(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge new post-warmup deaths into the ``scoreboard`` table: kills and deaths per match and human player."""

    def aggregate_batch(deaths: DataFrame) -> DataFrame:
        roster, markers = _read_tables_for_batch(
            deaths, data_dir, "parse_players", "round_markers"
        )
        player_stats = player_tallies(deaths, roster, markers).filter("steamid != 0")
        return player_stats.selectExpr(
            "match_id",
            "steamid",
            "kills",
            "team_kills AS kill_teammates",
            "headshot_kills",
            "deaths AS death",
        )

    return merge_batch_aggregates(
        stream_table(spark, data_dir, "player_death"),
        aggregate_batch,
        SCOREBOARD,
        output_dir,
    )


def stream_career_damage(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge new post-warmup hits into the ``career_damage`` table: all-time hits and damage per player and weapon."""

    def aggregate_batch(hits: DataFrame) -> DataFrame:
        (markers,) = _read_tables_for_batch(hits, data_dir, "round_markers")
        return (
            after_warmup(
                hits.filter("attacker_steamid != 0 AND weapon IS NOT NULL"), markers
            )
            .withColumns(
                {
                    "tot_dmg_health": cap_damage("dmg_health"),
                    "tot_dmg_armor": cap_damage("dmg_armor"),
                }
            )
            .groupBy(*aliased_exprs(steamid="attacker_steamid"), "weapon")
            .agg(
                *aliased_exprs(
                    hits="count(*)", head_hits=f"count_if(hitgroup = {HITGROUP_HEAD})"
                ),
                *sum_columns("tot_dmg_health", "tot_dmg_armor"),
            )
        )

    return merge_batch_aggregates(
        stream_table(spark, data_dir, "player_hurt"),
        aggregate_batch,
        CAREER_DAMAGE,
        output_dir,
    )


def stream_match_score(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge new round results, in any order, into the ``match_scores`` table: each team's wins in each half.

    To keep state bounded, each match stores only its aggregates and its earliest fifteen results. A late-arriving
    result is inserted in tick order, and any result beyond the first fifteen counts toward the second half.
    """

    def aggregate_batch(rounds: DataFrame) -> DataFrame:
        counts = rounds.groupBy("match_id").agg(
            *aliased_exprs(
                rounds="count(*)",
                last_tick="max(tick)",
                t_side_wins=f"count_if(winner = {T})",
                ct_side_wins=f"count_if(winner = {CT})",
            )
        )
        earliest_rounds = (
            take_first_rounds(rounds, HALF_LENGTH)
            .groupBy("match_id")
            .agg(
                *aliased_exprs(
                    first_half="sort_array(collect_list(struct(tick, winner IS NULL AS undecided, winner)))"
                )
            )
        )
        return counts.join(earliest_rounds, "match_id")

    scores = merge_batch_aggregates(
        stream_table(spark, data_dir, "round_end"),
        aggregate_batch,
        MATCH_SCORES,
        output_dir,
    )
    return scores.select("match_id", "rounds", "last_tick", *_HALF_SCORES)


def stream_player_directory(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Upsert each player's latest name and rank, match count, and first and last match date into ``player_directory``.

    Records are ordered by match date rather than arrival time, so a late-arriving roster never overwrites a newer name.
    """
    roster = stream_table(spark, data_dir, "parse_players").filter("steamid != 0")
    match_dates = parse_match_dates(read_table(spark, data_dir, "parse_header")).select(
        "match_id", "match_date"
    )
    # Streaming has no distinct count. Copy each row with a null ``user_id``, deduplicate per match, and count the copies.
    player_records = (
        salted_lookup(roster, match_dates, ["match_id"])
        .selectExpr(
            "steamid",
            "match_id",
            "match_date",
            "name",
            "rank_id",
            "explode(array(user_id, NULL)) AS user_id",
        )
        .dropDuplicates(["steamid", "match_id", "user_id"])
    )
    latest_record_expr = "max(struct(match_date, match_id, user_id, name, rank_id))"
    directory = player_records.groupBy("steamid").agg(
        *aliased_exprs(
            name=f"{latest_record_expr}.name",
            rank_id=f"{latest_record_expr}.rank_id",
            matches="count_if(user_id IS NULL)",
            first_date="min(match_date)",
            last_date="max(match_date)",
        )
    )
    return upsert_aggregate(directory, PLAYER_DIRECTORY, output_dir)


def stream_scoreboard_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stream_scoreboard`, writing to a new scratch directory."""
    return stream_scoreboard(spark, data_dir, new_scratch_path(spark, "scoreboard"))


def stream_career_damage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stream_career_damage`, writing to a new scratch directory."""
    return stream_career_damage(spark, data_dir, new_scratch_path(spark, "damage"))


def stream_match_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stream_match_score`, writing to a new scratch directory."""
    return stream_match_score(spark, data_dir, new_scratch_path(spark, "scores"))


def stream_player_directory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stream_player_directory`, writing to a new scratch directory."""
    return stream_player_directory(
        spark, data_dir, new_scratch_path(spark, "directory")
    )
