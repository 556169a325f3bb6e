"""Regression tree structures used in training, and their serialization as an MLlib model."""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from rankcast.sources.files import StoragePath
from rankcast.sources.tables import create_local_df

# MLlib model loading is backward compatible, so later releases can still read this format.
_MODEL_SPARK_VERSION = "4.1.0"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class Split(NamedTuple):
    """A split of ``node``: values up to ``threshold``, the upper edge of ``last_bin``, go left."""

    node: int
    feature: int
    last_bin: int
    threshold: float
    gain: float


class Tree(NamedTuple):
    """Per-node row counts and mean residuals. Split ``k`` adds nodes ``2k + 1`` and ``2k + 2``."""

    weight: float
    splits: list[Split]
    counts: list[int]
    means: list[float]


def save_trees(
    spark: SparkSession,
    trees: Sequence[Tree],
    n_features: int,
    params: Mapping,
    path: str,
) -> None:
    """Write ``trees`` to a new directory in the format read by ``GBTRegressionModel.load``."""
    tree_metadata = _metadata_json("DecisionTreeRegressionModel", {})
    model_metadata = _metadata_json(
        "GBTRegressionModel", params, numFeatures=n_features, numTrees=len(trees)
    )
    weights, nodes = [], []
    for tree_id, tree in enumerate(trees):
        # In MLlib, every tree after the first predicts twice the residual at half the weight.
        scale = 2 if tree_id else 1
        weights.append((tree_id, tree_metadata, tree.weight / scale))
        nodes += [(tree_id, node) for node in _iter_node_rows(tree, scale)]
    StoragePath(spark, f"{path}/metadata/part-00000").write(model_metadata.encode())
    weights_df = create_local_df(
        spark, weights, "treeID int, metadata string, weights double"
    )
    weights_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
    create_local_df(spark, nodes, _NODES_SCHEMA).coalesce(1).write.parquet(
        f"{path}/data"
    )


def _iter_node_rows(tree: Tree, scale: int) -> Iterator[tuple]:
    """Yield MLlib node rows. Sums of squares and impurities are NaN, as training needs neither."""
    nan = float("nan")
    leaf_fields = (-1.0, -1, -1, (-1, [], -1))
    split_fields = {}
    for k, (node, feature, _, threshold, gain) in enumerate(tree.splits):
        gain_per_row = scale**2 * gain / tree.counts[node]
        split_fields[node] = (
            gain_per_row,
            2 * k + 1,
            2 * k + 2,
            (feature, [threshold], -1),
        )
    for node, (count, mean) in enumerate(zip(tree.counts, tree.means, strict=True)):
        impurity_stats = [count, scale * mean * count, nan]
        yield node, scale * mean, nan, impurity_stats, count, *split_fields.get(
            node, leaf_fields
        )


def _metadata_json(kind: str, params: Mapping, **extra_metadata: int) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "timestamp": 0,
            "sparkVersion": _MODEL_SPARK_VERSION,
            "uid": f"{kind}_{uuid4().hex[:12]}",
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
            **extra_metadata,
        }
    )
