"""Jobs that fit models on earlier seasons and evaluate them on later ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.functions.probability import clip_forecast
from hoopcast.models.training import SHORT_RUN_SETTINGS, TreeSettings
from hoopcast.operators.matchups import (
    LABEL_COLUMNS,
    Holdout,
    join_pair_features,
    label_games,
    team1_margin,
    with_differences,
)
from hoopcast.operators.pregame import PREGAME_FEATURES
from hoopcast.plans.features.queries import result_features, pregame_matchups
from hoopcast.plans.matchups.queries import materialize_features, materialize_matchups
from hoopcast.schemas import TEAM_SEASON_KEY
from hoopcast.scratch import new_output_dir, spool
from hoopcast.sources.parquet import write_table
from hoopcast.sources.tables import read_table
