"""Jobs that build team matchups for model training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.operators import matchups
from hoopcast.operators.matchups import Holdout
from hoopcast.plans.features.queries import team_features
from hoopcast.scratch import spool
from hoopcast.sources.tables import read_table


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize `team_features` for jobs that read them for both teams in a matchup."""
    return spool(team_features(spark, data_dir), "features")


def matchup_labels(
    spark: SparkSession, data_dir: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Return each tournament game, lower team id first, with its outcome label and holdout flag."""
    labelled = matchups.label_games(read_table(spark, data_dir, "tourney_results"))
    return labelled.select(
        *matchups.LABEL_COLUMNS, holdout.contains().alias("is_holdout")
    )


def temporal_split(
    spark: SparkSession, data_dir: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Summarise each league's tournament train/holdout split and whether validation is possible."""
    is_holdout = F.col("is_holdout")
    return (
        matchup_labels(spark, data_dir, holdout)
        .groupBy("league")
        .agg(
            F.count_if(~is_holdout).alias("train_games"),
            F.count_if(is_holdout).alias("holdout_games"),
            F.avg(F.when(~is_holdout, F.col("target"))).alias("train_win_rate"),
            F.avg(F.when(is_holdout, F.col("target"))).alias("holdout_win_rate"),
            (F.bool_or(is_holdout) & F.bool_or(~is_holdout)).alias("can_validate"),
        )
    )


def training_matchups(
    spark: SparkSession, data_dir: str, features: DataFrame | None = None
) -> DataFrame:
    """Return each labelled tournament game with both teams' features and their differences."""
    features = materialize_features(spark, data_dir) if features is None else features
    return matchups.training_matchups(
        read_table(spark, data_dir, "tourney_results"), features
    )


def materialize_matchups(
    spark: SparkSession, data_dir: str, features: DataFrame | None = None
) -> DataFrame:
    """Materialize `training_matchups` for jobs that scan them repeatedly."""
    return spool(training_matchups(spark, data_dir, features), "matchups")
