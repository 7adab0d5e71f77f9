"""Model tests: feature correctness, holdout accuracy and absence of data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    append_tables,
    collect_sorted_rows,
    sample_dir,
    run_reference_sql,
)
from tickbook.models import match_outcomes, ranks, round_wins, styles
from tickbook.models.linear import LinearModel, fit

SHARE_COLUMNS = ["rifle_share", "sniper_share", "close_share", "other_share"]


def roc_auc(scores, labels) -> float:
    return (
        np.sign(
            np.subtract.outer(scores[labels].to_numpy(), scores[~labels].to_numpy())
        ).mean()
        + 1
    ) / 2


def test_round_states_match_reference_sql_without_holdout_leakage(
    spark, odd_rows, odd_dir, tmp_path
):
    scored = round_wins.round_win_model(spark, odd_dir, f"{tmp_path}/all")
    assert_matches_sql(scored.drop("p_t_win"), "round_states", odd_dir)
    train_tables = odd_rows | {
        "round_end": [row for row in odd_rows["round_end"] if row[0][-1] not in "0123"]
    }
    assert_rows_equal(
        round_wins.round_win_model_query(
            spark, append_tables(tmp_path, **train_tables)
        ),
        scored.where("NOT is_test"),
        1e-6,
    )


def test_round_model_brier_score_is_comparable_to_player_lead_baseline(spark):
    states = round_wins.round_win_model_query(spark, sample_dir("sf0.01")).toPandas()
    lead = states.ct_dead - states.t_dead
    is_test = states.is_test
    baseline = lead.map(states.t_won[~is_test].groupby(lead).mean()).fillna(0.5)
    assert is_test.sum() >= 1000 and states.p_t_win.between(0, 1).all()
    assert ((states.p_t_win - states.t_won)[is_test] ** 2).mean() <= (
        (baseline - states.t_won)[is_test] ** 2
    ).mean() + 0.005


def test_win_impact_matches_sequential_round_replay(spark, data_dir, tmp_path):
    actual = round_wins.player_win_impact(spark, data_dir, str(tmp_path))
    model = LinearModel.load(spark, str(tmp_path), round_wins.MODEL_NAME)
    connection = connect_duckdb(data_dir)

    def predict_t_win(t_dead, ct_dead, planted):
        lead = ct_dead - t_dead
        total_dead = t_dead + ct_dead
        features = [
            lead,
            lead / max(10 - total_dead, 1),
            total_dead,
            planted,
            planted * total_dead,
        ]
        return 1 / (
            1
            + np.exp(-model.intercept - np.dot(list(model.weights.values()), features))
        )

    def group_by_match(rows):
        grouped = defaultdict(list)
        for match_id, *row in rows:
            grouped[match_id].append(row)
        return grouped

    team_changes = group_by_match(run_reference_sql("team_changes", data_dir))
    events = group_by_match(
        connection.sql(
            """SELECT match_id, tick, 0, player_steamid, attacker_steamid, dmg_health FROM player_hurt
               WHERE dmg_health > 0
               UNION ALL SELECT match_id, tick, 1, player_steamid, attacker_steamid, 0 FROM player_death
               UNION ALL SELECT match_id, tick, if(event_name = 'bomb_planted', 2, 3), player_steamid, 0, 0
               FROM player_events WHERE event_name IN ('bomb_planted', 'bomb_defused')
               ORDER BY ALL NULLS LAST"""
        ).fetchall()
    )
    impacts = defaultdict(Counter)

    def get_team(match_id, player, tick):
        history = [
            (join_tick, team)
            for steamid, join_tick, team in team_changes[match_id]
            if steamid == player and join_tick <= tick
        ]
        return max(history)[1] if history else None

    def add_impact(player, kind, team, t_win_delta):
        if player and team:
            impacts[player][kind] += t_win_delta if team == 2 else -t_win_delta

    for match_id, end_tick, winner, _, after_tick in run_reference_sql(
        "round_spans", data_dir
    ):
        dead, planted, damage_taken = {2: set(), 3: set()}, False, defaultdict(Counter)
        for tick, kind_index, player, attacker, damage in (
            events[match_id] if winner in (2, 3) else []
        ):
            if not after_tick < tick <= end_tick:
                continue
            kind, prob_before = ("hit", "death", "plant", "defuse")[
                kind_index
            ], predict_t_win(len(dead[2]), len(dead[3]), planted)
            if kind == "hit":
                damage_taken[player][attacker] += min(
                    damage, 100 - damage_taken[player].total()
                )
            elif (
                kind == "death"
                and (team := get_team(match_id, player, tick))
                and player not in dead[team]
            ):
                dead[team].add(player)
                delta = predict_t_win(len(dead[2]), len(dead[3]), planted) - prob_before
                add_impact(player, "death", team, delta)
                add_impact(
                    attacker, "kill", get_team(match_id, attacker, tick), delta / 2
                )
                for contributor, health_damage in (+damage_taken[player]).items():
                    add_impact(
                        contributor,
                        "damage",
                        get_team(match_id, contributor, tick),
                        delta / 2 * health_damage / 100,
                    )
            elif kind == "plant" and not planted:
                planted = True
                add_impact(
                    player,
                    "plant",
                    2,
                    predict_t_win(len(dead[2]), len(dead[3]), planted) - prob_before,
                )
            elif kind == "defuse":
                add_impact(player, "defuse", 3, -prob_before)
                break
    kinds = ("kill", "damage", "death", "plant", "defuse")
    assert_rows_equal(
        actual,
        [
            (player, *(impact[kind] for kind in kinds), impact.total())
            for player, impact in impacts.items()
        ],
    )


def test_record_gaps_match_reference_sql(spark, odd_dir):
    scored = match_outcomes.match_outcome_model_query(spark, odd_dir)
    assert_matches_sql(scored.drop("p_t_win"), "match_record_gaps", odd_dir)


def test_outcome_model_holdout_auc_is_comparable_to_record_gap_baseline(spark):
    holdout = (
        match_outcomes.match_outcome_model_query(spark, sample_dir("sf0.1"))
        .where("is_test")
        .toPandas()
    )
    assert len(holdout) >= 50
    assert (
        roc_auc(holdout.p_t_win, holdout.t_won)
        >= roc_auc(holdout.record_gap, holdout.t_won) - 0.05
    )


def test_rank_model_rmse_is_comparable_to_kill_share_regression(spark):
    data_dir = sample_dir("sf0.1")
    players = (
        ranks.rank_estimate_query(spark, data_dir)
        .where("known_rank IS NOT NULL")
        .toPandas()
    )
    death_rows = (
        connect_duckdb(data_dir)
        .sql("SELECT attacker_steamid, player_steamid FROM player_death")
        .fetchall()
    )
    kills, deaths = (
        players.steamid.map(Counter(column)) for column in zip(*death_rows)
    )
    kill_share = (kills / (kills + deaths)).fillna(0.5)
    is_test = players.is_test
    baseline = np.polyval(
        np.polyfit(kill_share[~is_test], players.known_rank[~is_test], 1), kill_share
    )
    rmse = [
        np.sqrt(((pred - players.known_rank)[is_test] ** 2).mean())
        for pred in (players.estimated_rank, baseline)
    ]
    assert is_test.sum() >= 100 and rmse[0] <= 1.1 * rmse[1]


def test_rank_model_scores_all_players_without_holdout_leakage(
    spark, odd_rows, odd_dir, tmp_path
):
    actual = ranks.rank_estimate_query(spark, odd_dir)
    expected = connect_duckdb(odd_dir).sql(
        """SELECT steamid, count(DISTINCT match_id), avg(rank_id) FILTER (rank_id BETWEEN 1 AND 18), steamid % 5 = 0
           FROM parse_players WHERE steamid <> 0 GROUP BY steamid"""
    )
    assert_rows_equal(
        actual.where("estimated_rank BETWEEN 1 AND 18").drop("estimated_rank"),
        expected.fetchall(),
    )
    roster = [
        (*row[:6], row[6] if row[1] % 5 else 18) for row in odd_rows["parse_players"]
    ]
    rescored = ranks.rank_estimate_query(
        spark, append_tables(tmp_path, **odd_rows | {"parse_players": roster})
    )
    assert_rows_equal(rescored.drop("known_rank"), actual.drop("known_rank"), 1e-6)


@pytest.mark.parametrize("distinct", [1, 4, 5])
def test_style_clustering_separates_rare_vectors_among_duplicates(spark, distinct):
    rifle_expr = f"if(id < {distinct}, id / 100, 0)"
    shares = (
        spark.range(500)
        .selectExpr(rifle_expr, "0D", "0D", f"1 - {rifle_expr}")
        .toDF(*SHARE_COLUMNS)
    )
    clustered = styles.assign_styles(shares, styles.fit_centroids(shares))
    assert {row[-1] for row in collect_sorted_rows(clustered)} == set(
        range(min(distinct, 4))
    )


@pytest.mark.parametrize("examples", [0, 50])
def test_logistic_fit_handles_empty_and_single_class_input(spark, examples):
    positives = spark.range(examples).selectExpr("0 AS x", "1 AS label", "1 AS weight")
    probability_expr = fit(positives, ["x"], logistic=True, penalty=0.1).prediction(
        {"x": "0"}
    )
    assert spark.range(1).selectExpr(probability_expr).first()[0] == pytest.approx(
        (examples + 0.5) / (examples + 1), abs=1e-3
    )
