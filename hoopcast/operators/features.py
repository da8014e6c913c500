"""Team-season strength features shared by training, scoring and charts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.teams import MEN
from hoopcast.operators.calendar import SELECTION_DAY
from hoopcast.operators.elo import EloSettings, final_ratings
from hoopcast.operators.form import FORM_LENGTH, RECENT_SOURCES, compute_recent_form
from hoopcast.operators.games import compute_game_efficiency
from hoopcast.operators.rankings import consensus
from hoopcast.operators.schedule import compute_schedule_strength
from hoopcast.operators.summaries import (
    PROFILE_COLUMNS,
    RECORD_COLUMNS,
    summarise_seasons,
)
from hoopcast.operators.teams import aggregate_by_team
from hoopcast.schemas import TEAM_SHUFFLE_KEY, TEAM_SEASON_KEY

SOURCE_TABLES = ("detailed_results", "compact_results", "system_rankings")

RANK_FEATURES = ("mean_rank", "median_rank")
FEATURES = (
    "games",
    "wins",
    "win_pct",
    *PROFILE_COLUMNS,
    "losses",
    *RECENT_SOURCES,
    "sos_win_pct",
    "elo",
    *RANK_FEATURES,
)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature parameters: Elo settings, recent-form window size in games, and ranking day."""

    elo: EloSettings = EloSettings()
    form_length: int = FORM_LENGTH
    ranking_day: int = SELECTION_DAY


def build_result_features(
    detailed: DataFrame,
    compact: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build the features derived only from results for each team-season with a box score.

    Every feature group is aggregated by team-season, so joining them needs no extra shuffle.
    Box scores are scanned three times with column pruning: for the means, for recent form, and
    for the outcomes used to compute median margin and strength of schedule.
    """
    games = compute_game_efficiency(detailed)
    # Exclude the median so the aggregate has fixed-width buffers and can use whole-stage codegen.
    mean_cols = [name for name in PROFILE_COLUMNS if name != "median_margin"]
    features = summarise_seasons(games, *RECORD_COLUMNS, *mean_cols)
    outcomes = games.groupBy(
        *TEAM_SHUFFLE_KEY, "opp_team_id", "win", "score_diff"
    ).count()
    for feature_group in (
        aggregate_by_team(
            outcomes,
            F.percentile("score_diff", 0.5, F.col("count")).alias("median_margin"),
        ),
        compute_recent_form(games, settings.form_length),
        compute_schedule_strength(outcomes, F.col("count")),
        final_ratings(compact, settings.elo),
    ):
        features = features.join(feature_group, TEAM_SHUFFLE_KEY, "left")
    return features.select(
        *TEAM_SEASON_KEY, *(name for name in FEATURES if name not in RANK_FEATURES)
    )


def team_features(
    detailed: DataFrame,
    compact: DataFrame,
    rankings: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build all `FEATURES` for each team-season with a box score. Only men's teams have ranks."""
    # A plain literal would be constant-folded out of the join key, reshuffling the wide table.
    mens_league = F.explode(F.lit([MEN]))
    ranks = consensus(rankings, settings.ranking_day).withColumn("league", mens_league)
    return (
        build_result_features(detailed, compact, settings)
        .join(ranks, TEAM_SHUFFLE_KEY, "left")
        .select(*TEAM_SEASON_KEY, *FEATURES)
    )
