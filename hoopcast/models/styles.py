"""Cluster team-seasons by playing style, regardless of team strength."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import latest_seasons
from hoopcast.operators.similarity import build_standardised_vectors
from hoopcast.schemas import TEAM_SEASON_KEY
from hoopcast.scratch import materialize
from hoopcast.session import map_concurrently, union_tables

STYLE_FEATURES = ("avg_poss", "or_pct", "to_pct", "ft_rate")


def style_clusters(
    profiles: DataFrame,
    features: Sequence[str] = STYLE_FEATURES,
    num_clusters: int = 6,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Return each team-season's `cluster` within its league and its `distance` to the centroid.

    k-means can converge to a poor local optimum, so fit once per seed and keep the model with the
    lowest training cost.
    """
    spark = profiles.sparkSession
    points = build_standardised_vectors(profiles, features)

    def cluster_league(league: str) -> DataFrame:
        league_df = points.filter(F.col("league") == league)
        league_df = league_df.withColumn("features", array_to_vector("point"))
        estimators = [
            KMeans(k=num_clusters, seed=seed, initSteps=3, maxIter=30, tol=5e-3)
            for seed in seeds
        ]
        models = map_concurrently(
            spark, lambda estimator: estimator.fit(league_df), estimators
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return best_model.transform(league_df).withColumnRenamed(
            "prediction", "cluster"
        )

    league_dfs = map_concurrently(
        spark, cluster_league, [league for league, _ in latest_seasons(points)]
    )
    schema = (
        "league string, season int, team_id bigint, cluster int, point array<double>"
    )
    clustered = materialize(union_tables(spark, league_dfs, schema))
    coords = [F.col("point")[index] for index in range(len(features))]
    centroids = clustered.groupBy("league", "cluster").agg(
        F.array(*map(F.avg, coords)).alias("centre")
    )
    squared_diffs = (
        (coord - F.col("centre")[index]) ** 2 for index, coord in enumerate(coords)
    )
    return clustered.join(F.broadcast(centroids), ["league", "cluster"]).select(
        *TEAM_SEASON_KEY, "cluster", F.sqrt(sum(squared_diffs)).alias("distance")
    )
