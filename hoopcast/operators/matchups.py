"""Prepare matchups for modelling: labels, holdout split by season and feature joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.lookup import join_both_teams
from hoopcast.functions.teams import MEN
from hoopcast.schemas import SEASON_KEY, TEAM_SEASON_KEY

LABEL_COLUMNS = ("game_seq", *SEASON_KEY, "team1", "team2", "target")

# Each feature yields three model inputs: team1's value, team2's value and their difference.
INPUT_PREFIXES = ("t1_", "t2_", "d_")


@dataclass(frozen=True)
class Holdout:
    """The first season held out for validation in each league."""

    men: int = 2021
    women: int = 2022

    def first_season(self, league: str) -> int:
        return self.men if league == MEN else self.women

    def contains(self) -> Column:
        """Return whether a row's league and season are in the holdout set."""
        return F.col("season") >= F.when(F.col("league") == MEN, self.men).otherwise(
            self.women
        )


def label_games(results: DataFrame) -> DataFrame:
    """Add `team1` (the lower id), `team2` (the higher id) and `target` (1 if team1 won).

    Ordering by id prevents the team order from leaking the label.
    """
    return results.withColumns(
        {
            "team1": F.least("w_team_id", "l_team_id"),
            "team2": F.greatest("w_team_id", "l_team_id"),
            "target": (F.col("w_team_id") <= F.col("l_team_id")).cast("int"),
        }
    )


def orient_to_team1(winner_value: Column) -> Column:
    """Convert a signed value in a labelled game from the winner's perspective to team1's."""
    return F.when(F.col("target") == 1, winner_value).otherwise(-winner_value)


def team1_margin() -> Column:
    """Return team1's score minus team2's in a labelled game."""
    return orient_to_team1(F.col("w_score") - F.col("l_score"))


def get_feature_names(features: DataFrame) -> list[str]:
    """Return the non-key column names of a team-season table."""
    return [name for name in features.columns if name not in TEAM_SEASON_KEY]


def get_input_names(matchups: DataFrame) -> list[str]:
    """Return the model input column names, in schema order."""
    return [name for name in matchups.columns if name.startswith(INPUT_PREFIXES)]


def get_source_feature(input_name: str) -> str:
    """Return the name of the team feature that a model input is derived from."""
    return input_name.split("_", 1)[1]


def with_differences(matchups: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Add d_x = t1_x - t2_x for each feature; null if either value is null."""
    return matchups.selectExpr(
        "*", *(f"`t1_{x}` - `t2_{x}` as `d_{x}`" for x in feature_names)
    )


def join_pair_features(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Add the t1_, t2_ and d_ inputs of every feature to `pairs`, for both training and scoring.

    Any numeric column added to `features` automatically becomes a model input. Rows for teams
    without features are kept, with nulls.
    """
    feature_names = get_feature_names(features)
    team_columns = [
        f"`{prefix}{name}`" for prefix in ("t1_", "t2_") for name in feature_names
    ]
    joined = join_both_teams(pairs, features).selectExpr(*pairs.columns, *team_columns)
    return with_differences(joined, feature_names)


def training_matchups(tourney: DataFrame, features: DataFrame) -> DataFrame:
    """Build one training row per tournament game, with its label and features."""
    return join_pair_features(label_games(tourney).select(*LABEL_COLUMNS), features)
