"""Model the T side's in-round win probability and each player's impact on it."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.analytics.damage import health_removed
from tickbook.functions.expressions import aliased_exprs
from tickbook.functions.rules import CT, FULL_HEALTH, T
from tickbook.models.linear import LinearModel, fit
from tickbook.operators.joins import union_all
from tickbook.operators.ordered import Timeline, add_lag_lead_values, add_running_totals
from tickbook.operators.rounds import filter_in_round_events
from tickbook.operators.sides import attach_team
from tickbook.sources.tables import read_tables
from tickbook.storage import checkpoint, new_scratch_path

MODEL_NAME = "round_win_model"
PLAYERS = 10
# Fraction of a death's impact credited to the killer. The rest is allocated by damage dealt.
FINISHER_SHARE = 0.5

_IS_TEST = "right(match_id, 1) IN ('0', '1', '2', '3')"
_INPUT_TABLES = ("player_death", "player_events", "round_end", "round_markers")
_CREDIT_TYPES = ("kill", "damage", "death", "plant", "defuse")


def _build_feature_exprs(
    t_dead: str = "t_dead", ct_dead: str = "ct_dead", planted: str = "planted"
) -> dict[str, str]:
    """Build the SQL feature expressions. A player advantage and a planted bomb weigh more as fewer players remain."""
    lead = f"({ct_dead} - {t_dead})"
    total_dead = f"({t_dead} + {ct_dead})"
    return {
        "lead": lead,
        "relative_lead": f"{lead} / greatest({PLAYERS} - {total_dead}, 1)",
        "fallen": total_dead,
        "bomb": f"int({planted})",
        "late_bomb": f"int({planted}) * {total_dead}",
    }


def build_round_events(
    deaths: DataFrame, player_events: DataFrame, rounds: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return the deaths, plants and defusals of rounds with a winner, along with the round state after each event.

    ``counts`` is false for events that do not change the state, such as a duplicate death.
    """
    death_events = deaths.selectExpr(
        "match_id",
        "tick",
        "'death' AS kind",
        "player_steamid AS steamid",
        "attacker_steamid",
    )
    bomb_events = player_events.filter(
        "event_name IN ('bomb_planted', 'bomb_defused')"
    ).selectExpr(
        "match_id",
        "tick",
        "if(event_name = 'bomb_planted', 'plant', 'defuse') AS kind",
        "player_steamid AS steamid",
    )
    events = filter_in_round_events(
        union_all(attach_team(death_events, player_events), bomb_events),
        rounds,
        markers,
    )
    with_winner = events.filter(f"winner IN ({T}, {CT})").selectExpr(
        "*", "if(kind = 'death', steamid, 0) AS victim"
    )
    round_keys = ["match_id", "end_tick"]
    order_by = (
        "tick, kind = 'defuse', kind, steamid NULLS LAST, attacker_steamid NULLS LAST"
    )
    flagged = add_lag_lead_values(
        with_winner,
        Timeline([*round_keys, "kind", "victim", "team"], order_by),
        repeated=("true", -1),
    )
    running_totals = add_running_totals(
        checkpoint(flagged.selectExpr(*events.columns, "repeated IS NULL AS counts")),
        Timeline(round_keys, f"{order_by}, counts DESC"),
        t_dead=f"int(counts AND team <=> {T})",
        ct_dead=f"int(counts AND team <=> {CT})",
        plants="int(kind = 'plant')",
        defusals="int(kind = 'defuse')",
    )
    state_cols = aliased_exprs(
        t_dead="int(t_dead)",
        ct_dead="int(ct_dead)",
        planted="plants > 0",
        defused="defusals > 0",
    )
    return running_totals.select(*events.columns, "counts", *state_cols)


def round_states(events: DataFrame) -> DataFrame:
    """Return the round state after each tick with a death before round end. A quarter of the matches form the test set."""
    return (
        events.filter("tick < end_tick")
        .groupBy("match_id", "end_tick", "tick")
        .agg(
            *aliased_exprs(
                t_dead="max(t_dead)",
                ct_dead="max(ct_dead)",
                planted="bool_or(planted)",
                t_won=f"bool_or(winner = {T})",
                has_death="bool_or(kind = 'death')",
            )
        )
        .filter("has_death")
        .selectExpr("* EXCEPT (end_tick, has_death)", f"{_IS_TEST} AS is_test")
    )


def train_round_model(states: DataFrame) -> LinearModel:
    """Fit a logistic regression on the training split, aggregating identical states into weighted examples first."""
    examples = (
        states.filter("NOT is_test")
        .groupBy("t_dead", "ct_dead", "planted")
        .agg(*aliased_exprs(label="avg(int(t_won))", weight="count(*)"))
        .select("*", *aliased_exprs(**_build_feature_exprs()))
    )
    return fit(
        checkpoint(examples), list(_build_feature_exprs()), logistic=True, penalty=1e-3
    )


def compute_win_impact(
    events: DataFrame, hits: DataFrame, player_events: DataFrame, model: LinearModel
) -> DataFrame:
    """Compute the win probability each player added for their team across all rounds, measured in rounds won.

    ``events`` comes from :func:`build_round_events` and ``hits`` from :func:`~tickbook.analytics.damage.health_removed`.
    An event's swing is the win probability after it minus the probability before. The victim is charged the full
    swing of a death. The same swing is split between the killer and the players who damaged the victim, with
    friendly fire counting negatively. Planters and defusers are credited with the swing of their event; a defusal
    sets the T win probability to 0.
    """
    features_before = _build_feature_exprs(
        f"(t_dead - int(team <=> {T}))",
        f"(ct_dead - int(team <=> {CT}))",
        "(planted AND kind != 'plant')",
    )
    swings = events.filter("counts AND (kind = 'defuse' OR NOT defused)").selectExpr(
        "*",
        f"if(defused, 0, {model.prediction(_build_feature_exprs())}) - {model.prediction(features_before)} AS t_swing",
    )
    deaths = swings.filter("kind = 'death' AND team IS NOT NULL")
    kill_credits = deaths.selectExpr(
        "match_id",
        "tick",
        "attacker_steamid AS steamid",
        "'kill' AS kind",
        f"t_swing * {FINISHER_SHARE} AS t_swing",
    )
    victim_keys = ["match_id", "end_tick", "player_steamid"]
    damage_credits = (
        hits.filter("removed > 0")
        .join(
            deaths.selectExpr(
                "match_id",
                "end_tick",
                "steamid AS player_steamid",
                "tick AS died",
                "t_swing",
            ),
            victim_keys,
        )
        .filter("tick <= died")
        .groupBy(*victim_keys, *aliased_exprs(tick="died", steamid="attacker_steamid"))
        .agg(
            *aliased_exprs(
                kind="'damage'",
                t_swing=f"sum(t_swing * removed) * {(1 - FINISHER_SHARE) / FULL_HEALTH}",
            )
        )
    )
    attackers = attach_team(
        checkpoint(
            union_all(kill_credits, damage_credits.select(*kill_credits.columns))
        ),
        player_events,
    )
    side_expr = f"CASE kind WHEN 'plant' THEN {T} WHEN 'defuse' THEN {CT} ELSE team END"
    impact_exprs = {
        f"{kind}_impact": f"sum(if(kind = '{kind}', impact, 0))"
        for kind in _CREDIT_TYPES
    }
    return (
        union_all(swings, attackers)
        .selectExpr(
            "steamid",
            "kind",
            f"CASE {side_expr} WHEN {T} THEN t_swing WHEN {CT} THEN -t_swing END AS impact",
        )
        .filter("steamid != 0 AND impact IS NOT NULL")
        .groupBy("steamid")
        .agg(*aliased_exprs(**impact_exprs, total_impact="sum(impact)"))
    )


def _prepare_events_and_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[DataFrame, LinearModel]:
    events = checkpoint(
        build_round_events(*read_tables(spark, data_dir, *_INPUT_TABLES))
    )
    train_round_model(round_states(events)).save(spark, output_dir, MODEL_NAME)
    return events, LinearModel.load(spark, output_dir, MODEL_NAME)


def round_win_model(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Train and save the T win probability model, then add its prediction to every round state as ``p_t_win``."""
    events, model = _prepare_events_and_model(spark, data_dir, output_dir)
    return round_states(events).selectExpr(
        "*", f"{model.prediction(_build_feature_exprs())} AS p_t_win"
    )


def player_win_impact(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Train and save the T win probability model, then score each player with :func:`compute_win_impact`."""
    events, model = _prepare_events_and_model(spark, data_dir, output_dir)
    hits, player_events, rounds, markers = read_tables(
        spark, data_dir, "player_hurt", *_INPUT_TABLES[1:]
    )
    return compute_win_impact(
        events, health_removed(hits, rounds, markers), player_events, model
    )


def round_win_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`round_win_model`, saving the model to a new scratch directory."""
    return round_win_model(spark, data_dir, new_scratch_path(spark, "model"))


def player_win_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`player_win_impact`, saving the model to a new scratch directory."""
    return player_win_impact(spark, data_dir, new_scratch_path(spark, "model"))
