"""List-based regression trees and their conversion to MLlib models for scoring and persistence."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from hoopcast.scratch import create_temp_dir
from hoopcast.session import create_small_df

NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double,"
    " impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass(frozen=True)
class Tree:
    """A regression tree with predictions and row counts indexed by node id.

    `splits` maps each internal node to (feature index, threshold, left child, right child).
    """

    value: list[float] = field(default_factory=list)
    rows: list[int] = field(default_factory=list)
    splits: dict[int, tuple[int, float, int, int]] = field(default_factory=dict)

    def leaves(
        self, get_column: Callable[[int], np.ndarray], num_rows: int
    ) -> np.ndarray:
        """Return the leaf id of each row. `get_column` returns all values for a feature index."""
        id_type = np.min_scalar_type(-len(self.value)).type
        leaf_ids = dict(enumerate(map(id_type, range(len(self.value)))))
        for node, (feature_index, threshold, *children) in sorted(
            self.splits.items(), reverse=True
        ):
            left, right = map(leaf_ids.pop, children)
            leaf_ids[node] = left + (get_column(feature_index) > threshold).view(
                np.int8
            ) * (right - left)
        return np.broadcast_to(leaf_ids[0], num_rows).astype(np.intp)


def as_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    weights: Sequence[float],
    num_features: int,
    estimator: GBTClassifier,
) -> GBTClassificationModel:
    """Build an MLlib model by writing the weighted `trees` in its saved format and loading them."""

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": estimator.uid,
            "timestamp": 0,
        }
        body = {
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | body | sizes)

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": num_features, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, _to_node_data_row(tree, node))
        for tree_id, tree in enumerate(trees)
        for node in range(len(tree.value))
    ]
    model_dir = create_temp_dir(spark, "trees")
    for name, file_format, rows, schema in (
        ("metadata", "text", [(model_metadata,)], "value string"),
        (
            "treesMetadata",
            "parquet",
            tree_rows,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", node_rows, NODES_SCHEMA),
    ):
        create_small_df(spark, rows, schema).coalesce(1).write.save(
            f"{model_dir}/{name}", file_format
        )
    return GBTClassificationModel.load(str(model_dir))


def _to_node_data_row(tree: Tree, node: int) -> tuple:
    """Build a `nodeData` row. The node's variance is left as NaN because scoring ignores it."""
    mean, num_rows = tree.value[node], tree.rows[node]
    node_stats = (
        node,
        mean,
        math.nan,
        [float(num_rows), mean * num_rows, math.nan],
        num_rows,
    )
    if node not in tree.splits:
        return (*node_stats, -1.0, -1, -1, (-1, [], -1))
    feature_index, threshold, left, right = tree.splits[node]
    gain = (
        tree.rows[left]
        * tree.rows[right]
        * ((tree.value[left] - tree.value[right]) / num_rows) ** 2
    )
    return (*node_stats, gain, left, right, (feature_index, [threshold], -1))
