"""Jobs that replay stored tables through a streaming query and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.models.training import SHORT_RUN_SETTINGS, TreeSettings
from hoopcast.plans.features.queries import team_features
from hoopcast.scratch import new_output_dir
from hoopcast.session import run_concurrently
from hoopcast.sources.parquet import write_table
from hoopcast.sources.tables import read_table
from hoopcast.streaming.files import ResultFileIngest
from hoopcast.streaming.rankings import LiveRankingConsensus
from hoopcast.streaming.replay import Playback, replay
from hoopcast.streaming.reports import BoxScoreMatcher, GameDeduplicator, FeedMonitor
from hoopcast.streaming.scoring import RequestScoring
from hoopcast.streaming.teams import (
    CorrectedStandings,
    LiveElo,
    LiveRecentForm,
    LiveSeasonProfile,
)

# Arrival-order column for each table that has one.
ARRIVAL_ORDER_COLUMNS = {
    "compact_results": "game_seq",
    "detailed_results": "game_seq",
    "result_corrections": "correction_id",
}


def _build_playback(spark: SparkSession, data_dir: str, table_name: str) -> Playback:
    return Playback.of_table(
        read_table(spark, data_dir, table_name),
        table_name,
        ARRIVAL_ORDER_COLUMNS.get(table_name),
    )


def stream_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each team's record and efficiency as box scores arrive."""
    job = LiveSeasonProfile(spark, new_output_dir(spark, "season-profile"))
    return replay(job, _build_playback(spark, data_dir, "detailed_results"))


def stream_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each team's last ten games, handling out-of-order box scores."""
    job = LiveRecentForm(spark, new_output_dir(spark, "recent-form"))
    return replay(job, _build_playback(spark, data_dir, "detailed_results"))


def stream_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Elo ratings as results arrive, applying late games in event-time order."""
    job = LiveElo(spark, new_output_dir(spark, "elo"))
    return replay(job, _build_playback(spark, data_dir, "compact_results"))


def stream_corrected_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update wins, losses and points as corrections replace or void games."""
    job = CorrectedStandings(spark, new_output_dir(spark, "standings"))
    job.start_with(read_table(spark, data_dir, "compact_results"))
    return replay(job, _build_playback(spark, data_dir, "result_corrections"))


def stream_distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the results feed, keeping the first report of each game."""
    job = GameDeduplicator(spark, new_output_dir(spark, "distinct-games"))
    return replay(job, _build_playback(spark, data_dir, "compact_results"))


def stream_box_score_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join results to their box scores, keeping unmatched results."""
    playbacks = run_concurrently(
        spark,
        lambda: _build_playback(spark, data_dir, "compact_results"),
        lambda: _build_playback(spark, data_dir, "detailed_results"),
    )
    return replay(
        BoxScoreMatcher(spark, new_output_dir(spark, "box-score-match")), *playbacks
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the results feed's volume, scoring and lateness per seven-day window."""
    job = FeedMonitor(spark, new_output_dir(spark, "feed-monitor"))
    return replay(job, _build_playback(spark, data_dir, "compact_results"))


def stream_ranking_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each team's consensus from every system's latest rank, regardless of arrival order."""
    job = LiveRankingConsensus(spark, new_output_dir(spark, "consensus"))
    return replay(job, _build_playback(spark, data_dir, "system_rankings"))


def stream_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV result file exactly once on arrival and return the ingestion log."""
    playback = Playback.of_files(read_table(spark, data_dir, "result_files"))
    return replay(
        ResultFileIngest(spark, new_output_dir(spark, "result-files")), playback
    )
