"""Jobs that publish forecasts from the Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import in_seasons, distinct_seasons
from hoopcast.models.training import SHORT_RUN_SETTINGS, LeagueSettings, TreeSettings
from hoopcast.operators.grading import evaluate_forecasts
from hoopcast.plans.elo.queries import elo_ratings
from hoopcast.plans.features.queries import team_features
from hoopcast.plans.matchups.queries import materialize_features, materialize_matchups
from hoopcast.scratch import materialize, new_output_dir, spool
from hoopcast.sources.parquet import write_table
from hoopcast.sources.tables import read_table, read_tables
