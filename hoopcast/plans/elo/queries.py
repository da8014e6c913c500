"""Jobs that compute Elo ratings and related reports."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import standings
from hoopcast.operators.elo import (
    EloSettings,
    carried_ratings,
    final_ratings,
    rate_games,
)
from hoopcast.plans.features.queries import team_features
from hoopcast.schemas import GAME_KEY
from hoopcast.sources.tables import read_table


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "compact_results")


def elo_ratings(
    spark: SparkSession, data_dir: str, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Return each team's rating at the end of every regular season."""
    return final_ratings(_read_results(spark, data_dir), settings)


def elo_trajectories(
    spark: SparkSession, data_dir: str, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Return both teams' pregame and postgame ratings and the winner's pregame win probability."""
    return rate_games(_read_results(spark, data_dir), settings).select(
        "game_seq", *GAME_KEY, "w_before", "l_before", "expected", "w_after", "l_after"
    )


def elo_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings across all seasons, with 75% carryover from one season to the next."""
    return carried_ratings(_read_results(spark, data_dir))


def weekly_elo_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Elo standings at the end of every week, with each team's rank change."""
    return standings.compute_weekly_standings(
        rate_games(_read_results(spark, data_dir))
    )


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's 20 wins with the lowest pregame win probability."""
    teams = read_table(spark, data_dir, "teams")
    return standings.find_biggest_upsets(
        rate_games(_read_results(spark, data_dir)), teams
    )


def team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top 25 teams by Elo with name, record, efficiency and schedule strength."""
    teams = read_table(spark, data_dir, "teams")
    return standings.build_leaderboard(team_features(spark, data_dir), teams)
