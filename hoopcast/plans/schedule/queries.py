"""Jobs that compute strength of schedule, RPI, head-to-head records and streaks."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import form, schedule
from hoopcast.operators.games import unpivot_game_sides
from hoopcast.sources.tables import read_table, read_tables


def schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's strength of schedule from its opponents' win rates."""
    return schedule.compute_schedule_strength(
        unpivot_game_sides(read_table(spark, data_dir, "detailed_results"))
    )


def rating_percentage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RPI from the win rates of each team, its opponents and its opponents' opponents."""
    return schedule.compute_rpi(read_table(spark, data_dir, "compact_results"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for every pair of teams that have played each other."""
    return schedule.compute_head_to_head(
        *read_tables(spark, data_dir, "compact_results", "tourney_results")
    )


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest streaks per season and its streak entering the tournament."""
    return form.compute_win_streaks(
        unpivot_game_sides(read_table(spark, data_dir, "compact_results"))
    )
