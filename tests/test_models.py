"""Tests for model evaluation on held-out games and the consistency of related analyses."""

import numpy as np
import pytest
from hoopcast.models.styles import STYLE_FEATURES, style_clusters
from hoopcast.models.training import MatchupModel, TrainingSet, TreeSettings
from hoopcast.operators.matchups import LABEL_COLUMNS
from hoopcast.plans.definitions import build_sql_definition
from hoopcast.plans.matchups.queries import materialize_matchups
from hoopcast.plans.models import queries as models
from hoopcast.plans.screening.queries import team_style_clusters
from tests.support import run_sql

SMALL_TREE_SETTINGS = TreeSettings(trees=3)


@pytest.fixture(scope="module")
def matchups(spark, medium_dir):
    return materialize_matchups(spark, medium_dir)


@pytest.fixture(scope="module")
def narrow(matchups):
    return matchups.select(*LABEL_COLUMNS, "d_elo", "t1_blk", "d_blk", "d_mean_rank")


def brier_by_league(predictions_pdf) -> dict:
    squared_errors = (predictions_pdf["pred"] - predictions_pdf["target"]) ** 2
    return squared_errors.groupby(predictions_pdf["league"]).mean().to_dict()


def test_default_estimator_uses_documented_hyperparameters(spark):
    estimator = TreeSettings().estimator()
    assert (
        estimator.getMaxIter(),
        estimator.getStepSize(),
        estimator.getMaxDepth(),
    ) == (400, 0.03, 4)
    assert (estimator.getMinInstancesPerNode(), estimator.getSeed()) == (20, 42)


def test_median_imputation_is_preserved_after_save_and_load(spark, tmp_path):
    df = spark.createDataFrame(
        [(n, int(n > 1), x, None) for n, x in enumerate([1.0, 2.0, 3.0, 10.0, None])],
        "game_seq long, target int, d_x double, d_never_known double",
    )
    training = TrainingSet.of(df)
    assert (training.games, training.medians) == (5, {"d_x": 2.5})
    model = training.fit(TreeSettings(trees=2, min_rows_per_leaf=1).estimator())
    model.save(spark, str(tmp_path))
    loaded_model = MatchupModel.load(spark, str(tmp_path))
    probabilities = [row.pred for row in model.predict(df).collect()]
    assert probabilities == [
        row.pred for row in loaded_model.predict(df.fillna(2.5)).collect()
    ]
    assert [round(probability) for probability in probabilities] == [0, 0, 1, 1, 1]

    ablated_model = training.without(["x"]).fit(SMALL_TREE_SETTINGS.estimator())
    assert len({row.pred for row in ablated_model.predict(df).collect()}) == 1


def test_style_clusters_are_compact_and_converged(spark, medium_dir):
    profiles_pdf = run_sql(
        build_sql_definition("season_profile"), medium_dir
    ).to_pandas()
    profiles_pdf = profiles_pdf[~profiles_pdf["team_id"].isin([1000, 3000])].dropna(
        subset=list(STYLE_FEATURES)
    )
    clusters_pdf = team_style_clusters(spark, medium_dir).toPandas()
    assert len(clusters_pdf) == len(profiles_pdf)
    for _, teams in clusters_pdf.merge(profiles_pdf).groupby("league"):
        features = teams[list(STYLE_FEATURES)]
        scaled_features = (features - features.mean()) / features.std(ddof=0)
        centroids = scaled_features.groupby(teams["cluster"]).mean()
        assert list(centroids.index) == list(range(6))
        distances = np.linalg.norm(
            scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert np.allclose(
            distances[np.arange(len(teams)), teams["cluster"]], teams["distance"]
        )
        assert np.mean(distances.argmin(axis=1) == teams["cluster"]) >= 0.95
        assert (teams["distance"] ** 2).mean() < 1.7


@pytest.mark.parametrize(("distinct_points", "clusters"), [(1, 1), (3, 3), (7, 6)])
def test_style_cluster_count_with_few_distinct_points(spark, distinct_points, clusters):
    profiles_df = spark.range(60).selectExpr(
        "'M' as league",
        "2024 as season",
        "id as team_id",
        f"double(if(id < {distinct_points}, id * id * id, 0)) as avg_poss",
        *(f"0.3d as {name}" for name in STYLE_FEATURES[1:]),
    )
    assert style_clusters(profiles_df).select("cluster").distinct().count() == clusters
