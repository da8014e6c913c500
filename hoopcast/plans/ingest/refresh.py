"""Incremental refresh of stored ratings and features for seasons whose games changed.

Neither table has cross-season dependencies. Both are computed from the source tables and overwrite
whole season partitions, so an interrupted run can be recovered by rerunning it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopcast.distributed.seasons import Season, in_seasons
from hoopcast.operators.elo import EloSettings, final_ratings
from hoopcast.operators.features import FeatureSettings, team_features
from hoopcast.schemas import TEAM_SHUFFLE_KEY, TEAM_SEASON_KEY
from hoopcast.scratch import materialize
from hoopcast.sources.parquet import overwrite_season_partitions


def refresh_features(
    path: str,
    seasons: Sequence[Season],
    detailed: DataFrame,
    compact: DataFrame,
    rankings: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Rebuild `seasons` in the feature table at `path` and return the whole table."""
    season_filter = in_seasons(seasons)
    season_rankings = rankings.filter(
        rankings["season"].isin([year for _, year in seasons])
    )
    features = team_features(
        detailed.filter(season_filter),
        compact.filter(season_filter),
        season_rankings,
        settings,
    )
    return overwrite_season_partitions(features, path)


def restate_ratings(
    path: str,
    seasons: Sequence[Season],
    results: DataFrame,
    settings: EloSettings = EloSettings(),
) -> DataFrame:
    """Recompute `seasons` in the existing ratings table at `path` and return the whole table.

    A team whose games were all removed keeps a row with a null rating. This ensures that a season's
    partition is overwritten even when it has no games left.
    """
    season_filter = in_seasons(seasons)
    ratings = final_ratings(results.filter(season_filter), settings)
    stored_ratings = results.sparkSession.read.schema(ratings.schema).parquet(path)
    existing_keys = materialize(
        stored_ratings.filter(season_filter).select(*TEAM_SEASON_KEY)
    )
    return overwrite_season_partitions(
        ratings.join(existing_keys, TEAM_SHUFFLE_KEY, "full"), path
    )
