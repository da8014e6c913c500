"""Tests for order-independent ratings, computed in a single task and with distributed joins."""

import math
from collections import Counter
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest

from hoopcast.distributed.convergence import ConvergenceMonitor
from hoopcast.distributed.season_graph import DistributedGraph, LocalGraph
from hoopcast.operators import power
from hoopcast.operators.games import unpivot_game_sides, build_schedule_edges
from hoopcast.plans.definitions import build_sql_definition
from hoopcast.schemas import TEAM_SEASON_KEY
from hoopcast.scratch import IterationCheckpoint
from hoopcast.session import GAMES_PER_TASK_CONF, ROWS_PER_WINDOW_CONF
from hoopcast.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_table,
    collect_by_key,
    get_executed_plan,
    make_game,
    measure_peak_bytes,
    read_rows,
    run_sql,
    table,
    values_by_team,
)


def test_margin_ratings_match_dense_solution(spark, awkward_dir):
    ratings_df = power.margin_ratings(read_table(spark, awkward_dir, "compact_results"))
    expected = brute_force.compute_margin_ratings(
        read_rows(awkward_dir, "compact_results")
    )
    assert values_by_team(ratings_df, "rating") == pytest.approx(expected, abs=1e-8)


def assert_expected_wins_equal_wins(strengths_df, games):
    rows = collect_by_key(strengths_df, *TEAM_SEASON_KEY)
    win_residuals, game_counts = Counter(), Counter()
    for row in brute_force.drop_self_matches(games):
        winner, loser = (
            (row["league"], row["season"], row[f"{side}_team_id"]) for side in "wl"
        )
        residual = rows[loser].strength / (rows[winner].strength + rows[loser].strength)
        win_residuals.update({winner: residual, loser: -residual})
        game_counts.update([winner, loser])
    assert {team: row.games for team, row in rows.items()} == game_counts
    for team, row in rows.items():
        prior_residual = 1 - 2 * row.strength / (row.strength + 1)
        assert win_residuals[team] + prior_residual == pytest.approx(0, abs=1e-8)


def test_paired_strengths_maximize_regularized_likelihood(spark, awkward_dir):
    strengths_df = power.paired_strengths(
        read_table(spark, awkward_dir, "compact_results")
    )
    assert_expected_wins_equal_wins(
        strengths_df, read_rows(awkward_dir, "compact_results")
    )


def test_ratings_converge_with_heavily_duplicated_game(spark):
    games = [make_game(1, 2)] * 20_000 + [
        make_game(2, 3),
        make_game(3, 4),
        make_game(4, 1),
        make_game(5, 1000),
    ]
    games = [row | {"game_seq": game_seq} for game_seq, row in enumerate(games)]
    games_df = table(spark, "compact_results", games)
    assert_expected_wins_equal_wins(power.paired_strengths(games_df), games)
    ratings = values_by_team(power.margin_ratings(games_df), "rating")
    assert ratings == pytest.approx(brute_force.compute_margin_ratings(games), abs=1e-8)


@pytest.mark.parametrize(
    ("rate", "options"),
    [
        (power.adjusted_efficiency, {"passes": 3}),
        (power.win_graph_rank, {"passes": 3}),
        (power.margin_ratings, {}),
        (power.paired_strengths, {}),
    ],
)
def test_distributed_ratings_match_single_task_ratings(spark, configure, rate, options):
    large_season = [
        make_game(1101, 1000),
        make_game(1102, 1000, w_score=95),
        make_game(1000, 1102, w_loc="H"),
    ]
    other_large_season = [make_game(1101, 1102, season=2023)] * 3
    small_season = [make_game(3101, 3102, league="W")]
    games_df = table(
        spark, "detailed_results", large_season + other_large_season + small_season
    )
    expected = rate(games_df, **options).toArrow()
    configure({GAMES_PER_TASK_CONF: 2})
    assert_same_table(rate(games_df, **options), expected)


def test_distributed_margin_ratings_match_dense_solution_for_full_season(
    spark, configure, medium_dir
):
    configure(
        {
            GAMES_PER_TASK_CONF: 100,
            ROWS_PER_WINDOW_CONF: 40,
            "spark.sql.shuffle.partitions": 2,
        }
    )
    games = brute_force.group_by_season(read_rows(medium_dir, "compact_results"))[
        "M", 2024
    ]
    ratings_df = power.margin_ratings(table(spark, "compact_results", games))
    expected = brute_force.compute_margin_ratings(games)
    assert values_by_team(ratings_df, "rating") == pytest.approx(expected, abs=1e-8)


def test_iteration_does_not_shuffle_cached_edges(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
    edges_df = build_schedule_edges(
        unpivot_game_sides(
            table(spark, "compact_results", [make_game(1, 2), make_game(2, 3)])
        )
    )
    with closing(DistributedGraph(edges_df)) as graph:
        monkeypatch.setattr(IterationCheckpoint, "keep", lambda checkpoint, df: df)
        graph.update_teams(lambda team: {"level": team["team_id"]})
        graph.sum_links(lambda edge: {"pull": edge["opp_level"]}, using=["level"])
        plan = get_executed_plan(graph.teams)
        assert dict(graph.teams.select("team_id", "pull").collect()) == {
            1: 2,
            2: 4,
            3: 2,
        }
    edge_subplan = plan[
        plan.index("Join [opp_team_id") : plan.index("InMemoryTableScan")
    ]
    assert "Exchange" not in edge_subplan


@pytest.mark.parametrize(
    ("errors", "problem"), [([1, math.nan], "diverged"), ([3, 1, 2, 1, 1], "stalled")]
)
def test_convergence_monitor_raises_on_divergence_or_stall(errors, problem):
    monitor = ConvergenceMonitor("a solver", patience=3)
    for error in errors[:-1]:
        monitor.record(error)
    with pytest.raises(ArithmeticError, match=problem):
        monitor.record(errors[-1])


@pytest.mark.parametrize("games_per_task", [1, 1000])
def test_long_chain_forms_one_connected_component(spark, configure, games_per_task):
    configure({GAMES_PER_TASK_CONF: games_per_task})
    chain_games = [make_game(team + 1, team) for team in range(10_001, 10_120)]
    catch_all_games = [make_game(1101, 1000), make_game(1000, 10_001)]
    components_df = power.schedule_components(
        table(spark, "compact_results", chain_games + catch_all_games)
    )
    actual = Counter(
        (row.component_id, row.component_size) for row in components_df.collect()
    )
    assert actual == {(10_001, 120): 120, (1101, 1): 1}


def test_graph_contraction_components_match_sql_definition(
    spark, configure, awkward_dir
):
    configure({GAMES_PER_TASK_CONF: 3})
    components_df = power.schedule_components(
        read_table(spark, awkward_dir, "compact_results")
    )
    assert_same_table(
        components_df, run_sql(build_sql_definition("schedule_components"), awkward_dir)
    )


def test_local_graph_memory_per_edge_is_bounded():
    team_ids = np.arange(1000)

    def make_edge_batch(team_id: int) -> pa.RecordBatch:
        opponent_ids = np.delete(team_ids, team_id)
        endpoints = {
            "team_id": np.full_like(opponent_ids, team_id),
            "opp_team_id": opponent_ids,
        }
        attributes = {
            "games": np.ones_like(opponent_ids),
            "margin": float(team_id) - opponent_ids,
        }
        return pa.record_batch(endpoints | attributes)

    batches = list(map(make_edge_batch, team_ids))
    assert measure_peak_bytes(
        lambda: power._fit_margins(LocalGraph(batches))
    ) < 20 * sum(map(len, batches))


def test_local_graph_preserves_large_ids_and_float_precision():
    edges = ((1, 2**40, 0.1), (2**40, 1, 3.0))
    columns = ["team_id", "opp_team_id", "margin"]
    graph = LocalGraph(pa.record_batch([[x] for x in edge], columns) for edge in edges)
    graph.sum_links(lambda edge: {"margin": edge["margin"]})
    assert dict(zip(graph.teams["team_id"], graph.teams["margin"])) == {
        1: 0.1,
        2**40: 3.0,
    }
