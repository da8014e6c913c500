"""Jobs that rate all teams in a season relative to each other."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import power
from hoopcast.sources.tables import read_table


def adjusted_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted offensive and defensive ratings."""
    return power.adjusted_efficiency(read_table(spark, data_dir, "detailed_results"))


def margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares ratings whose differences are expected margins on a neutral court."""
    return power.margin_ratings(read_table(spark, data_dir, "compact_results"))


def paired_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate maximum-likelihood team strengths from each season's wins and losses."""
    return power.paired_strengths(read_table(spark, data_dir, "compact_results"))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank-style scores on the loser-to-winner graph, rewarding wins over strong teams."""
    return power.win_graph_rank(read_table(spark, data_dir, "compact_results"))


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule graph's connected components. Ratings are only comparable within one."""
    return power.schedule_components(read_table(spark, data_dir, "compact_results"))
