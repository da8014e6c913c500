"""Opponent-adjusted power ratings that do not depend on game order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.components import connected_components_by_season
from hoopcast.distributed.convergence import ConvergenceMonitor
from hoopcast.distributed.season_graph import SeasonGraph, rate_seasons
from hoopcast.distributed.seasons import oversized_seasons
from hoopcast.functions.numbers import snap_to_zero
from hoopcast.functions.teams import is_catch_all, venue_sign
from hoopcast.operators.games import (
    drop_self_matches,
    unpivot_game_sides,
    compute_game_efficiency,
    build_schedule_edges,
    victory_margin,
)
from hoopcast.schemas import SEASON_KEY, TEAM_SEASON_KEY
from hoopcast.scratch import materialize

# Avoids division by zero in a season that has converged while others are still iterating.
EPSILON = 1e-300


def adjusted_efficiency(detailed: DataFrame, passes: int = 20) -> DataFrame:
    """Compute offensive and defensive ratings adjusted to an average opponent."""
    games = compute_game_efficiency(detailed).filter(F.col("net_rtg").isNotNull())
    edges = build_schedule_edges(
        games, scored=F.sum("off_rtg"), allowed=F.sum("def_rtg")
    )
    output_types = {"games": "bigint", "adj_off": "double", "adj_def": "double"}
    ratings = rate_seasons(
        edges,
        oversized_seasons(detailed),
        partial(_adjust_efficiency, passes),
        output_types,
    )
    return ratings.withColumn(
        "adj_net", snap_to_zero(F.col("adj_off") - F.col("adj_def"))
    )


def _adjust_efficiency(passes: int, graph: SeasonGraph) -> None:
    graph.sum_links(
        lambda edge: {name: edge[name] for name in ("games", "scored", "allowed")}
    )
    graph.over_seasons("all_games", "sum", lambda team: team["games"])
    graph.over_seasons(
        "average", "sum", lambda team: team["scored"] / team["all_games"]
    )
    graph.update_teams(
        lambda team: {"adj_off": team["average"], "adj_def": team["average"]}
    )
    for _ in range(passes):
        graph.sum_links(
            lambda edge: {
                "due_to_score": edge["games"] * edge["opp_adj_def"],
                "due_to_allow": edge["games"] * edge["opp_adj_off"],
            },
            using=["adj_off", "adj_def"],
        )
        graph.update_teams(
            lambda t: {
                "adj_off": t["average"]
                + (t["scored"] - t["due_to_score"]) / t["games"],
                "adj_def": t["average"]
                + (t["allowed"] - t["due_to_allow"]) / t["games"],
            }
        )


def win_graph_rank(
    results: DataFrame, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on loser-to-winner edges; `credit` is a team's share of its season's total."""
    edges = build_schedule_edges(unpivot_game_sides(drop_self_matches(results)))
    rating_fn = partial(_propagate_credit, passes, damping)
    return rate_seasons(
        edges, oversized_seasons(results), rating_fn, {"credit": "double"}
    )


def _propagate_credit(passes: int, damping: float, graph: SeasonGraph) -> None:
    graph.sum_links(lambda edge: {"losses": edge["games"] - edge["wins"]})
    graph.over_seasons("teams", "sum", lambda team: 1.0)
    graph.update_teams(lambda team: {"credit": 1 / team["teams"]})
    for _ in range(passes):
        graph.update_teams(
            lambda t: {"share": t["credit"] / graph.at_least(t["losses"], 1)}
        )
        graph.sum_links(
            lambda edge: {"won": edge["wins"] * edge["opp_share"]}, using=["share"]
        )
        # Redistribute the remaining credit uniformly, including that of dangling (unbeaten) nodes.
        graph.over_seasons("all_won", "sum", lambda team: team["won"])
        graph.update_teams(
            lambda t: {
                "credit": damping * t["won"] + (1 - damping * t["all_won"]) / t["teams"]
            }
        )


def margin_ratings(
    results: DataFrame, home_points: float = 3, average: float = 100
) -> DataFrame:
    """Fit point ratings whose differences predict margins, ridge-regularized towards `average`."""
    neutral_margin = victory_margin() - home_points * venue_sign(F.col("w_loc"))
    games = (
        drop_self_matches(results)
        .withColumn("neutral", neutral_margin)
        .filter("neutral is not null")
    )
    team_margin = F.col("neutral") * (2.0 * F.col("win") - 1)
    edges = build_schedule_edges(
        unpivot_game_sides(games), margin=F.sum(team_margin)
    ).drop("wins")
    output_types = {"games": "bigint", "step": "double"}
    ratings = rate_seasons(
        edges, oversized_seasons(results), _fit_margins, output_types
    )
    return ratings.select(
        *TEAM_SEASON_KEY, "games", (average + F.col("step")).alias("rating")
    )


def _fit_margins(graph: SeasonGraph) -> None:
    graph.sum_links(lambda edge: {"games": edge["games"], "residual": edge["margin"]})
    graph.update_teams(lambda team: {"diagonal": team["games"] + 1.0})
    _solve_conjugate_gradient(graph, weight="games", tolerance=1e-12)


def paired_strengths(results: DataFrame) -> DataFrame:
    """Fit Bradley-Terry strengths, with a prior of one win and one loss against strength 1."""
    edges = build_schedule_edges(unpivot_game_sides(drop_self_matches(results)))
    output_types = {"games": "bigint", "wins": "bigint", "strength": "double"}
    return rate_seasons(edges, oversized_seasons(results), _fit_strengths, output_types)


def _fit_strengths(graph: SeasonGraph) -> None:
    """Fit each team's log-strength (`level`) using Newton's method."""

    def sigmoid(logit):
        return 1 / (1 + graph.exp(-logit))

    def compute_win_moments(edge):
        p = sigmoid(edge["own_level"] - edge["opp_level"])
        return {"expected": edge["games"] * p, "variance": edge["games"] * p * (1 - p)}

    def build_newton_system(team):
        p = sigmoid(team["level"])
        return {
            "residual": team["wins"] + 1 - team["expected"] - 2 * p,
            "diagonal": team["variance"] + 2 * p * (1 - p),
        }

    def apply_damped_step(team):
        # This step size is guaranteed to increase the likelihood and tends to 1 near the maximum.
        step_bound = 2 * team["longest"] + EPSILON
        return {
            "level": team["level"]
            + team["step"] * (graph.log1p(step_bound) / step_bound)
        }

    graph.sum_links(lambda edge: {"games": edge["games"], "wins": edge["wins"]})
    graph.update_teams(lambda team: {"level": 0.0})
    max_step = 1.0
    monitor = ConvergenceMonitor("Newton's method", patience=50)
    while max_step > 1e-6:
        graph.update_links(compute_win_moments, using="level")
        graph.sum_links(
            lambda edge: {name: edge[name] for name in ("expected", "variance")}
        )
        graph.update_teams(build_newton_system)
        _solve_conjugate_gradient(
            graph, weight="variance", tolerance=min(0.1, max_step)
        )
        season_max_steps = graph.over_seasons(
            "longest", "max", lambda team: graph.abs(team["step"])
        )
        max_step = season_max_steps.max(initial=0)
        monitor.record(max_step)
        graph.update_teams(apply_damped_step)
    graph.update_teams(lambda team: {"strength": graph.exp(team["level"])})


def _solve_conjugate_gradient(
    graph: SeasonGraph, weight: str, tolerance: float
) -> None:
    """Solve diagonal * step - sum(weight * opponent's step) = residual for each team's `step`.

    Uses conjugate gradients with a Jacobi (diagonal) preconditioner. Stops once every season's
    relative residual is within `tolerance`.
    """

    def scaled_squared_residual(team):
        return team["residual"] * team["residual"] / team["diagonal"]

    def update_solution(team):
        alpha = team["error"] / (team["curvature"] + EPSILON)
        return {
            "step": team["step"] + alpha * team["heading"],
            "residual": team["residual"] - alpha * team["effect"],
            "last_error": team["error"],
        }

    def update_search_direction(team):
        beta = team["error"] / (team["last_error"] + EPSILON)
        return {"heading": team["residual"] / team["diagonal"] + beta * team["heading"]}

    graph.update_teams(
        lambda t: {"step": 0.0, "heading": t["residual"] / t["diagonal"]}
    )
    errors = graph.over_seasons("error", "sum", scaled_squared_residual)
    thresholds = errors * tolerance**2
    monitor = ConvergenceMonitor("Conjugate gradients", patience=500)
    monitor.record(errors.sum())
    while (errors > thresholds).any():
        graph.sum_links(
            lambda edge: {"pull": edge[weight] * edge["opp_heading"]}, ["heading"]
        )
        graph.update_teams(
            lambda t: {"effect": t["diagonal"] * t["heading"] - t["pull"]}
        )
        graph.over_seasons("curvature", "sum", lambda t: t["heading"] * t["effect"])
        graph.update_teams(update_solution)
        errors = graph.over_seasons("error", "sum", scaled_squared_residual)
        monitor.record((errors - thresholds).max())
        graph.update_teams(update_search_direction)


def schedule_components(results: DataFrame) -> DataFrame:
    """Return the id (lowest team id) and size of each team-season's connected component.

    Catch-all ids represent many opponents, so they do not connect teams.
    """
    team = F.col("team_id")
    opponent = F.col("opp_team_id")
    team_games = unpivot_game_sides(results).filter(~is_catch_all(team))
    neighbor = F.when(is_catch_all(opponent), team).otherwise(opponent)
    edges = team_games.select(*SEASON_KEY, team.alias("node"), neighbor.alias("other"))
    labelled = materialize(
        connected_components_by_season(edges).withColumnRenamed("node", "team_id")
    )
    # Materialize to force a new shuffle, so AQE can split a giant component's skewed partition.
    components = materialize(
        labelled.groupBy(*SEASON_KEY, "label").agg(
            F.min("team_id").alias("component_id"), F.count("*").alias("component_size")
        )
    )
    return labelled.join(components, [*SEASON_KEY, "label"]).drop("label")
