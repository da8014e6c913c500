"""Jobs that combine and compare the published ranking systems."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import rankings
from hoopcast.operators.summaries import with_period
from hoopcast.scratch import new_output_dir
from hoopcast.sources.parquet import write_table
from hoopcast.sources.tables import read_table, read_tables


def ranking_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean and median rank in the final pre-tournament rankings."""
    return rankings.consensus(read_table(spark, data_dir, "system_rankings"))


def weekly_ranking_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly consensus rank from every system's most recent rankings."""
    return rankings.compute_weekly_consensus(
        read_table(spark, data_dir, "system_rankings")
    )


def ranking_system_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each system's higher-ranked team went on to win."""
    return rankings.compute_system_accuracy(
        *read_tables(spark, data_dir, "system_rankings", "compact_results")
    )


def ranking_system_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement to identify redundant systems that a consensus double-counts."""
    return rankings.compute_system_agreement(
        read_table(spark, data_dir, "system_rankings")
    )


def approx_ranking_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct teams each system ranks, per season and overall.

    The per-season sketches are persisted, so `rankings.estimate_coverage` can query any range of
    seasons without rescanning the rankings.
    """
    sketches = rankings.coverage_sketches(
        read_table(spark, data_dir, "system_rankings")
    )
    stored_sketches = write_table(
        sketches, out_dir or new_output_dir(spark, "coverage"), "coverage_sketches"
    )
    return rankings.estimate_coverage(
        with_period(stored_sketches), "system_name", "period"
    )
