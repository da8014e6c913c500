"""Tempo-free box score metrics for one side of a game.

The expressions read the output columns of `operators.games.build_team_games`. `prefix` is "" for
the team and "opp_" for its opponent. A metric is null if an operand is null or its denominator is
zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights that convert free-throw attempts to possessions and to shot attempts.
FREE_THROW_POSSESSION_WEIGHT = 0.475
FREE_THROW_SHOT_WEIGHT = 0.44


def _double_col(name: str) -> Column:
    return F.col(name).cast("double")


def possessions(prefix: str = "") -> Column:
    """Estimate possessions from shot attempts, offensive rebounds, turnovers and free throws."""
    shots, offensive_rebounds, turnovers, free_throws = (
        _double_col(prefix + name) for name in ("fga", "oreb", "tov", "fta")
    )
    return (
        shots
        - offensive_rebounds
        + turnovers
        + FREE_THROW_POSSESSION_WEIGHT * free_throws
    )


def pace() -> Column:
    """Return the mean of both teams' possessions, with a minimum of 1."""
    avg_possessions = (possessions() + possessions("opp_")) / 2
    return F.when(avg_possessions < 1, 1.0).otherwise(avg_possessions)


def effective_field_goal_pct(prefix: str = "") -> Column:
    """Return field-goal percentage with made three-pointers weighted by 1.5."""
    return F.try_divide(
        _double_col(prefix + "fgm") + 0.5 * _double_col(prefix + "fgm3"),
        _double_col(prefix + "fga"),
    )


def true_shooting_pct() -> Column:
    """Return points per shot attempt, including free throws, scaled to a two-point percentage."""
    return F.try_divide(
        _double_col("score"),
        2 * (_double_col("fga") + FREE_THROW_SHOT_WEIGHT * _double_col("fta")),
    )


def rebound_pct(team_col: str, opp_col: str) -> Column:
    """Return the team's share of the rebounds at one end of the court."""
    return F.try_divide(
        _double_col(team_col), _double_col(team_col) + _double_col(opp_col)
    )


def free_throw_rate() -> Column:
    """Return free-throw attempts per field-goal attempt."""
    return F.try_divide(_double_col("fta"), _double_col("fga"))


def points_per_100_possessions(points_col: str, game_pace: Column) -> Column:
    """Return points per 100 possessions."""
    return 100 * _double_col(points_col) / game_pace
