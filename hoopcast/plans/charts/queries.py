"""Jobs that write a chart's table to the chart directory and return it."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.distributed.seasons import in_seasons, latest_seasons
from hoopcast.operators.elo import final_ratings
from hoopcast.operators.games import unpivot_game_sides, compute_game_efficiency
from hoopcast.operators.summaries import summarise_seasons
from hoopcast.schemas import TEAM_SHUFFLE_KEY, TEAM_SEASON_KEY
from hoopcast.scratch import new_output_dir
from hoopcast.sources.parquet import write_table
from hoopcast.sources.tables import read_table, read_tables


def _publish_chart(df: DataFrame, chart_dir: str | None, name: str) -> DataFrame:
    return write_table(df, chart_dir or new_output_dir(df.sparkSession, "charts"), name)
