"""Salted joins from games or matchups to team lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.teams import is_catch_all
from hoopcast.schemas import SEASON_KEY
from hoopcast.session import get_shuffle_partitions

MAX_SALTS = 256


def join_team(
    df: DataFrame,
    lookup_df: DataFrame,
    team_col: str,
    spread_by: str,
    prefix: str = "",
    on: Sequence[str] = SEASON_KEY,
    how: str = "left",
) -> DataFrame:
    """Join `lookup_df` for the team in `team_col`, adding `prefix` to the new column names.

    The join keys of `lookup_df` are `on` and `team_id`. Catch-all ids are hot keys because they
    play a fixed fraction of all teams, so their rows are salted by a hash of `spread_by`, and only
    their lookup rows are replicated. The salt also gives each side its own shuffle, which adaptive
    query execution needs to split any other skewed team, or to broadcast `lookup_df` once its size
    is known.
    """
    num_salts = min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    salt = F.when(
        is_catch_all(F.col(team_col)), F.pmod(F.hash(spread_by), F.lit(num_salts))
    ).otherwise(0)
    max_salt = F.when(is_catch_all(F.col(team_col)), num_salts - 1).otherwise(0)
    renames = {name: prefix + name for name in lookup_df.columns if name not in on} | {
        "team_id": team_col
    }
    replicated_df = lookup_df.toDF(
        *(renames.get(name, name) for name in lookup_df.columns)
    ).withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return (
        df.withColumn("salt", salt)
        .join(replicated_df, [team_col, *on, "salt"], how)
        .drop("salt")
    )


def join_both_teams(
    matchups: DataFrame, lookup_df: DataFrame, on: Sequence[str] = SEASON_KEY
) -> DataFrame:
    """Join `lookup_df` for `team1` and `team2`, prefixing the new columns with t1_ and t2_."""
    with_team1 = join_team(
        matchups, lookup_df, "team1", spread_by="team2", prefix="t1_", on=on
    )
    return join_team(
        with_team1, lookup_df, "team2", spread_by="team1", prefix="t2_", on=on
    )
