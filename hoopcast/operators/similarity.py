"""Nearest-neighbour search for similar team-seasons using standardised feature vectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.neighbours import CELL_SIZE, nearest_neighbours
from hoopcast.distributed.seasons import in_seasons, latest_seasons
from hoopcast.functions.numbers import ZERO_TOLERANCE
from hoopcast.functions.teams import is_catch_all
from hoopcast.schemas import TEAM_SEASON_KEY
from hoopcast.scratch import materialize

SIMILARITY_FEATURES = (
    "avg_poss",
    "off_rtg",
    "def_rtg",
    "efg",
    "opp_efg",
    "or_pct",
    "to_pct",
    "ft_rate",
)


def build_standardised_vectors(
    profiles: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Build a `point` vector of per-league z-scores for each team-season.

    Catch-all teams and rows with missing features are excluded. Zero-variance features become 0.
    `profiles` is read twice, so it should be materialized.
    """
    complete_profiles = profiles.filter(~is_catch_all(F.col("team_id"))).dropna(
        subset=list(feature_names)
    )
    stats = complete_profiles.groupBy("league").agg(
        *(F.avg(name).alias(f"{name}_mean") for name in feature_names),
        *(F.stddev_pop(name).alias(f"{name}_sd") for name in feature_names),
    )

    def z_score(name: str) -> Column:
        centred = F.col(name) - F.col(f"{name}_mean")
        stddev = F.col(f"{name}_sd")
        return F.when(stddev >= ZERO_TOLERANCE, centred / stddev).otherwise(0.0)

    with_stats = complete_profiles.join(F.broadcast(stats), "league")
    return materialize(
        with_stats.select(
            *TEAM_SEASON_KEY, F.array(*map(z_score, feature_names)).alias("point")
        )
    )


def find_similar_teams(
    profiles: DataFrame,
    feature_names: Sequence[str] = SIMILARITY_FEATURES,
    num_neighbours: int = 5,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find the nearest earlier team-seasons for each team in a league's latest season."""
    is_latest = in_seasons(latest_seasons(profiles))
    vectors = build_standardised_vectors(profiles, feature_names)
    queries, candidates = (
        df.select(
            F.col("league").alias("space"),
            F.struct("season", "team_id").alias("id"),
            "point",
        )
        for df in (vectors.filter(is_latest), vectors.filter(~is_latest))
    )
    return nearest_neighbours(
        queries, candidates, len(feature_names), num_neighbours, cell_size
    ).select(
        F.col("space").alias("league"),
        "query.*",
        "place",
        F.col("candidate.season").alias("similar_season"),
        F.col("candidate.team_id").alias("similar_team_id"),
        "distance",
    )
