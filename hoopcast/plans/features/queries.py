"""Jobs that transform box scores into per-game metrics and per-season features."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import features, form, games, pregame, summaries
from hoopcast.schemas import TEAM_SEASON_KEY
from hoopcast.sources.tables import read_table, read_tables


def measured_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and game with efficiency metrics, as input for downstream jobs."""
    return games.compute_game_efficiency(
        read_table(spark, data_dir, "detailed_results")
    )


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each box score into one row for the winner and one for the loser."""
    return games.build_team_games(read_table(spark, data_dir, "detailed_results"))


def game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possessions, shooting, rebounding, turnovers and ratings per team and game."""
    game_metrics = measured_games(spark, data_dir)
    return game_metrics.select(
        "game_seq", "win", *TEAM_SEASON_KEY, *games.EFFICIENCY_COLUMNS
    )


def season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games, wins, losses and win rate per team and season."""
    return summaries.summarise_seasons(
        team_games(spark, data_dir), *summaries.RECORD_COLUMNS
    )


def season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per-game scoring, pace, efficiency, box score stats and venues by team-season."""
    return summaries.summarise_seasons(
        measured_games(spark, data_dir), *summaries.PROFILE_COLUMNS
    )


def venue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record and net rating at home, away, neutral and unknown venues."""
    return summaries.compute_venue_splits(measured_games(spark, data_dir))


def league_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league-level statistics per season and across all seasons."""
    return summaries.compute_league_trends(measured_games(spark, data_dir))


def last_n_games(
    spark: SparkSession, data_dir: str, length: int = form.FORM_LENGTH
) -> DataFrame:
    """Return the games used to compute each team's recent form, ranked newest first."""
    return form.get_last_games(measured_games(spark, data_dir), length).select(
        *TEAM_SEASON_KEY,
        "recency",
        "game_seq",
        "day_num",
        "opp_team_id",
        *form.RECENT_SOURCES.values()
    )


def recent_form(
    spark: SparkSession, data_dir: str, length: int = form.FORM_LENGTH
) -> DataFrame:
    """Compute each team's form over its last `length` games of the season."""
    return form.compute_recent_form(measured_games(spark, data_dir), length).drop(
        "from_day", "to_day"
    )


def rolling_form(
    spark: SparkSession, data_dir: str, length: int = form.FORM_LENGTH
) -> DataFrame:
    """Compute each team's rolling form after every game."""
    return form.rolling_form(measured_games(spark, data_dir), length)


def result_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team features that do not depend on rankings."""
    return features.build_result_features(
        *read_tables(spark, data_dir, "detailed_results", "compact_results")
    )


def team_features(
    spark: SparkSession,
    data_dir: str,
    settings: features.FeatureSettings = features.FeatureSettings(),
) -> DataFrame:
    """Build the 37 strength features for every team-season."""
    return features.team_features(
        *read_tables(spark, data_dir, *features.SOURCE_TABLES), settings
    )


def pregame_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular-season game with both teams' features as of the start of game day."""
    return pregame.build_pregame_matchups(
        *read_tables(spark, data_dir, "detailed_results", "compact_results")
    )
