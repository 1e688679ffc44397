"""Convert trained trees to a standard MLlib model, which scores rows in the JVM and can be saved and inspected."""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from dealwright.models.trees import NO_SPLIT_BIN, Tree
from dealwright.sources.scratch import new_scratch_path, create_local_df

NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def as_mllib_model(
    spark: SparkSession, trees: Sequence[Tree], edges: Sequence[Sequence[float]]
) -> GBTClassificationModel:
    """Write the trees in MLlib's format and load them as a model.

    For each feature, `edges` holds the upper edge of every bin except the last.
    """
    model_path = new_scratch_path(spark, "forest")
    metadata = _build_metadata_json(
        spark,
        "classification.GBTClassificationModel",
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    trees_metadata = [
        (
            tree_id,
            _build_metadata_json(spark, "regression.DecisionTreeRegressionModel"),
            tree.step,
        )
        for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _flatten_tree(tree, edges)
    ]
    create_local_df(spark, [(metadata,)], "value string").coalesce(1).write.text(
        f"{model_path}/metadata"
    )
    create_local_df(spark, trees_metadata, "_1 int, _2 string, _3 double").coalesce(
        1
    ).write.parquet(f"{model_path}/treesMetadata")
    create_local_df(spark, nodes, NODES_SCHEMA).coalesce(1).write.parquet(
        f"{model_path}/data"
    )
    return GBTClassificationModel.read().session(spark).load(model_path)


def _build_metadata_json(
    spark: SparkSession, class_name: str, **extra_metadata: int
) -> str:
    base_metadata = {
        "class": f"org.apache.spark.ml.{class_name}",
        "uid": uuid4().hex,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        {
            **base_metadata,
            "timestamp": 0,
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
            **extra_metadata,
        }
    )


def _flatten_tree(
    tree: Tree,
    edges: Sequence[Sequence[float]],
    level: int = 0,
    position: int = 0,
    node_id: int = 0,
) -> list[dict]:
    """Flatten a subtree in preorder, with IDs starting at `node_id`. Impurities stay 0, as scoring doesn't use them."""
    num_rows, weight, residual = tree.sums[level][position].tolist()
    node = {
        "id": node_id,
        "prediction": residual / weight if weight else 0.0,
        "impurity": 0.0,
        "impurityStats": [weight, residual, 0.0],
        "rawCount": int(num_rows),
    }
    if level == len(tree.splits):
        return [
            node
            | {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": (-1, [], -1)}
        ]
    column, split_bin = tree.splits[level][position]
    if split_bin == NO_SPLIT_BIN:
        return _flatten_tree(tree, edges, level + 1, 2 * position, node_id)
    left = _flatten_tree(tree, edges, level + 1, 2 * position, node_id + 1)
    right = _flatten_tree(
        tree, edges, level + 1, 2 * position + 1, node_id + 1 + len(left)
    )
    gain = (node["prediction"] - left[0]["prediction"]) * (
        right[0]["prediction"] - node["prediction"]
    )
    children = {"leftChild": left[0]["id"], "rightChild": right[0]["id"]}
    return [
        node
        | children
        | {"gain": gain, "split": (column, [edges[column][split_bin]], -1)},
        *left,
        *right,
    ]
