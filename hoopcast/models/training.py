"""Model training, prediction and persistence, with median imputation of missing inputs."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.distributed.medians import column_medians
from hoopcast.models.boosting import MAX_ROWS_PER_TASK, fit_gbt, fit_gbt_candidates
from hoopcast.operators.matchups import get_source_feature, get_input_names
from hoopcast.scratch import materialize
from hoopcast.session import map_concurrently, create_small_df
from hoopcast.sources.parquet import write_table

# (min, max) rows per task. Boosting runs thousands of short jobs on compact rows.
ROWS_PER_TASK = (5_000, 250_000)
BOOSTED_ROWS_PER_TASK = (40_000, MAX_ROWS_PER_TASK)
# Up to this size, MLlib's per-row cost is negligible and its tie-breaking between splits matters.
SMALL_DATASET_ROWS = 5_000

INPUTS_SCHEMA = "position int, input string, median double"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the gradient-boosted win model, and its display `name` in reports."""

    trees: int = 400
    learning_rate: float = 0.03
    max_depth: int = 4
    min_rows_per_leaf: int = 20
    bins: int = 32
    seed: int = 42
    name: str = "boosted trees"

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            maxBins=self.bins,
            seed=self.seed,
        )


# For studies that fit many models. MLlib gives the first tree full weight, so few more are needed.
SHORT_RUN_SETTINGS = TreeSettings(trees=20)

# Either settings shared by all leagues or a mapping from league to settings.
LeagueSettings = TreeSettings | Mapping[str, TreeSettings]


def get_league_settings(league: str, settings: LeagueSettings) -> TreeSettings:
    """Return the settings for `league`, or the defaults if it is missing from the mapping."""
    return (
        settings
        if isinstance(settings, TreeSettings)
        else settings.get(league, TreeSettings())
    )


def imputed_feature_array(medians: dict[str, float]) -> Column:
    """Assemble the inputs into an array column, replacing nulls with each input's median.

    With no inputs, the array holds a single constant so a model can still learn the base rate.
    """
    imputed_exprs = (
        f"coalesce(double(`{name}`), {median!r}d)" for name, median in medians.items()
    )
    return F.expr(f"array({', '.join(imputed_exprs) or '0d'})")


@dataclass(frozen=True)
class MatchupModel:
    """A fitted predictor with its ordered inputs and the medians used to impute them."""

    medians: dict[str, float]
    predictor: Model

    def predict(self, matchups: DataFrame, inputs: Column | None = None) -> DataFrame:
        """Add `pred`: team1's win probability, or the predicted value for a regression model.

        Pass an array column as `inputs` to override the row's imputed inputs.
        """
        inputs = imputed_feature_array(self.medians) if inputs is None else inputs
        scored = self.predictor.transform(
            matchups.withColumn("features", array_to_vector(inputs))
        )
        is_classifier = self.predictor.hasParam("probabilityCol")
        pred = (
            vector_to_array("probability")[1] if is_classifier else F.col("prediction")
        )
        return scored.withColumn("pred", pred).drop(
            *set(scored.columns) - set(matchups.columns)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the predictor, its parameters, and the input names and medians under `path`."""
        self.predictor.write().overwrite().save(f"{path}/predictor")
        inputs = [
            (position, *item) for position, item in enumerate(self.medians.items())
        ]
        write_table(create_small_df(spark, inputs, INPUTS_SCHEMA), path, "inputs")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, model_class=GBTClassificationModel
    ) -> "MatchupModel":
        inputs = sorted(
            spark.read.schema(INPUTS_SCHEMA).parquet(f"{path}/inputs").collect()
        )
        return cls(
            {name: median for _, name, median in inputs},
            model_class.load(f"{path}/predictor"),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows, with the exact median of each input that is not all null."""

    rows: DataFrame
    games: int
    medians: dict[str, float]

    @classmethod
    def of(cls, df: DataFrame, inputs: Sequence[str] | None = None) -> "TrainingSet":
        inputs = get_input_names(df) if inputs is None else inputs
        stats = {row.feature: row for row in column_medians(df, inputs).collect()}
        if not stats:
            raise ValueError("A model needs at least one row to learn from")
        num_games = stats[inputs[0]].known + stats[inputs[0]].missing
        return cls(
            df,
            num_games,
            {name: stats[name].median for name in inputs if stats[name].known},
        )

    def without(self, features: Collection[str]) -> "TrainingSet":
        """Return a copy that excludes all inputs derived from the given team features."""
        remaining = {
            name: x
            for name, x in self.medians.items()
            if get_source_feature(name) not in features
        }
        return replace(self, medians=remaining)

    def fit(self, estimator: Estimator, label: str = "target") -> MatchupModel:
        """Fit on rows partitioned and sorted by `game_seq`, so storage order does not matter.

        Above `SMALL_DATASET_ROWS` rows, GBT classifiers are trained by `fit_gbt`, which follows the
        estimator's algorithm.
        """
        if isinstance(estimator, GBTClassifier) and self.games > SMALL_DATASET_ROWS:
            examples = self._examples(label, *BOOSTED_ROWS_PER_TASK)
            return MatchupModel(self.medians, fit_gbt(examples, self.games, estimator))
        examples = self._examples(label, *ROWS_PER_TASK)
        vectors = examples.withColumn("features", array_to_vector("features"))
        return MatchupModel(self.medians, estimator.fit(vectors))

    def fit_each(self, candidates: Sequence[TreeSettings]) -> list[MatchupModel]:
        """Fit all `candidates` concurrently, partitioning and binning a large dataset only once."""
        estimators = [settings.estimator() for settings in candidates]
        if self.games <= SMALL_DATASET_ROWS:
            return map_concurrently(self.rows.sparkSession, self.fit, estimators)
        examples = self._examples("target", *BOOSTED_ROWS_PER_TASK)
        return [
            MatchupModel(self.medians, x)
            for x in fit_gbt_candidates(examples, self.games, estimators)
        ]

    def _examples(self, label: str, min_rows: int, max_rows: int) -> DataFrame:
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(math.ceil(self.games / min_rows), cores),
            math.ceil(self.games / max_rows),
        )
        return materialize(
            self.rows.select(
                "game_seq",
                imputed_feature_array(self.medians).alias("features"),
                F.col(label).cast("double").alias("label"),
            )
            .repartition(num_partitions, "game_seq")
            .sortWithinPartitions("game_seq")
        )
