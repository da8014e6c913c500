"""Helpers for tables with one row per team and season."""

from pyspark.sql import Column, DataFrame

from hoopcast.schemas import TEAM_SHUFFLE_KEY, TEAM_SEASON_KEY


def move_key_columns_first(df: DataFrame) -> DataFrame:
    """Move the league, season and team id columns, where present, to the front in that order."""
    key_columns = [name for name in TEAM_SEASON_KEY if name in df.columns]
    return df.selectExpr(*key_columns, f"* except ({', '.join(key_columns)})")


def aggregate_by_team(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by team-season and compute `aggregates`."""
    return move_key_columns_first(df.groupBy(*TEAM_SHUFFLE_KEY).agg(*aggregates))
