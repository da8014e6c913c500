"""Tests that histogram-based gradient boosting matches MLlib's trees at a lower cost."""

import pickle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector

from hoopcast.filesystem import SharedPath
from hoopcast.models import boosting
from hoopcast.models.training import (
    MatchupModel,
    TrainingSet,
    TreeSettings,
    imputed_feature_array,
)


@pytest.fixture(scope="module")
def training(spark):
    rng, num_rows = np.random.default_rng(7), 6000
    features = {f"d_{name}": rng.normal(size=num_rows) for name in "abc"}
    features |= {
        "d_few": rng.integers(-2, 3, num_rows),
        "d_rare": rng.normal(size=num_rows).clip(0),
    }
    target = sum(features.values()) + 3 * rng.normal(size=num_rows) > 0
    arrow_table = pa.table(
        {"game_seq": range(num_rows), "target": target.astype(int), **features}
    )
    return TrainingSet.of(spark.createDataFrame(arrow_table))


def to_training_examples(training: TrainingSet):
    label = training.rows["target"].cast("double").alias("label")
    return training.rows.select(
        imputed_feature_array(training.medians).alias("features"), label
    )


def assert_matches_mllib(training: TrainingSet, settings: TreeSettings) -> None:
    examples_df = to_training_examples(training).repartition(3)
    histogram_model = boosting.fit_gbt(
        examples_df, training.games, settings.estimator()
    )
    mllib_model = settings.estimator().fit(
        examples_df.withColumn("features", array_to_vector("features"))
    )
    actual, expected = (
        MatchupModel(training.medians, model).predict(training.rows).toPandas()["pred"]
        for model in (histogram_model, mllib_model)
    )
    assert np.abs(actual - expected).max() < 1e-12
    assert np.allclose(
        histogram_model.featureImportances.toArray(),
        mllib_model.featureImportances.toArray(),
    )


def test_trees_match_mllib(training, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 300})
    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 3)
    assert_matches_mllib(training, TreeSettings(trees=8))


def test_runs_one_stage_per_tree_level(spark, training):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_stages(num_trees: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"{num_trees} trees")
        try:
            training.fit(TreeSettings(trees=num_trees, max_depth=2).estimator())
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_ids = tracker.getJobIdsForGroup(f"{num_trees} trees")
        return sum(len(tracker.getJobInfo(job_id).stageIds) for job_id in job_ids)

    assert count_stages(11) - count_stages(1) < 1.25 * 10 * 2


def test_large_table_gets_equal_frequency_bins(spark):
    examples_df = spark.range(100_000).selectExpr("array(sqrt(id), 5d) as features")
    sqrt_edges, constant_edges = boosting._compute_bin_edges(examples_df, 100_000, 10)
    assert sqrt_edges**2 == pytest.approx(np.arange(1, 10) * 10_000, abs=100)
    assert not len(constant_edges)


def test_cached_blocks_are_checkpointed_to_truncate_lineage(training):
    with boosting._cached_blocks(
        to_training_examples(training), training.games, 32
    ) as (blocks_rdd, *_):
        assert b"ReliableCheckpointRDD" in blocks_rdd.toDebugString()
        assert blocks_rdd.map(lambda block: len(block.labels)).sum() == training.games


def test_blocks_serialize_without_features_and_histograms_cover_all_features(spark):
    features_expr = "transform(sequence(1, 300), i -> sin(i * id)) as features"
    examples_df = spark.range(3000, numPartitions=2).selectExpr(
        features_expr, "double(id % 3 > 0) as label"
    )
    with boosting._cached_blocks(examples_df, 3000, 255) as (blocks_rdd, *_):
        blocks = blocks_rdd.collect()
        (root_histogram,) = boosting._compute_histograms(
            blocks_rdd, (300, 256), [], True, boosting.Tree(), [0]
        )
    assert root_histogram.sum(axis=1).tolist() == [1000 + 3000j] * 300
    assert len(pickle.dumps(blocks)) < 10 * 3000
    assert not any(Path(block.codes).exists() for block in blocks)


def test_trees_match_mllib_without_mounted_storage(training, monkeypatch):
    monkeypatch.setattr(SharedPath, "mounted_at", lambda _: None)
    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 2)
    assert_matches_mllib(training, TreeSettings(trees=3))
