"""Profiling jobs for team features and model inputs."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.distributed.medians import approximate_medians
from hoopcast.models import imputation
from hoopcast.models.styles import STYLE_FEATURES, style_clusters
from hoopcast.operators import screening, similarity
from hoopcast.operators.matchups import get_input_names
from hoopcast.operators.summaries import summarise_seasons
from hoopcast.plans.features.queries import measured_games, result_features
from hoopcast.plans.matchups.queries import (
    materialize_features,
    materialize_matchups,
    training_matchups,
)
from hoopcast.schemas import TEAM_SEASON_KEY
from hoopcast.scratch import materialize


def feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's strength feature percentiles within its league and season."""
    features = result_features(spark, data_dir).select(
        *TEAM_SEASON_KEY, *screening.STRENGTH_FEATURES
    )
    return screening.compute_percentiles(materialize(features))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between team features to identify redundant ones."""
    return screening.compute_correlation_matrix(materialize_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training seasons and the latest season."""
    return screening.compute_drift(materialize_features(spark, data_dir))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's completeness and its correlation with winning."""
    return screening.compute_target_correlation(training_matchups(spark, data_dir))


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians used to impute missing inputs in the validation and final fits."""
    return imputation.medians_by_fit(materialize_matchups(spark, data_dir))


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final fit's imputation medians in a single pass."""
    matchups = training_matchups(spark, data_dir)
    return approximate_medians(matchups, get_input_names(matchups), by=["league"])


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final fit's training table after median imputation of missing inputs."""
    return imputation.impute(materialize_matchups(spark, data_dir))


def approx_efficiency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-game pace, efficiency and shooting, by season and overall."""
    return screening.estimate_game_quantiles(measured_games(spark, data_dir))


def similar_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar teams from earlier seasons for each current team."""
    profiles = summarise_seasons(
        measured_games(spark, data_dir), *similarity.SIMILARITY_FEATURES
    )
    return similarity.find_similar_teams(materialize(profiles))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each league's team-seasons into six playing styles.

    Clusters are based on pace, rebounding, turnovers and free throws.
    """
    profiles = summarise_seasons(measured_games(spark, data_dir), *STYLE_FEATURES)
    return style_clusters(materialize(profiles))
