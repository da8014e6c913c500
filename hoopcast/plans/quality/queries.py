"""Jobs that detect data quality issues in the inputs before they affect forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.operators import quality
from hoopcast.schemas import SEASON_KEY
from hoopcast.scratch import new_output_dir
from hoopcast.session import run_concurrently
from hoopcast.sources.parquet import write_table
from hoopcast.sources.tables import read_table, read_tables


def validate_box_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write box scores to `clean` and `quarantine` tables and return all rule violations."""
    out_dir = out_dir or new_output_dir(spark, "box-scores")
    valid, invalid = quality.split_box_scores(
        read_table(spark, data_dir, "detailed_results")
    )
    _, quarantine = run_concurrently(
        spark,
        lambda: write_table(valid, out_dir, "clean"),
        lambda: write_table(invalid, out_dir, "quarantine"),
    )
    return quarantine.select(
        "game_seq", F.explode("broken_rules").alias("rule"), *SEASON_KEY
    )


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with discrepancies between results and box scores."""
    return quality.reconcile(
        *read_tables(spark, data_dir, "compact_results", "detailed_results")
    )


def unknown_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team ids in results and rankings that are missing from the `teams` table."""

    def read_tables_by_name(*table_names: str) -> dict[str, DataFrame]:
        return {name: read_table(spark, data_dir, name) for name in table_names}

    return quality.find_unknown_teams(
        read_table(spark, data_dir, "teams"),
        results=read_tables_by_name(
            "compact_results", "detailed_results", "tourney_results"
        ),
        rankings=read_tables_by_name("system_rankings"),
    )
