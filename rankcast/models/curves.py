"""Compute the error after each boosting iteration in a single pass over the data.

MLlib would build a vector per row and traverse the trees row by row. Here each task evaluates a
tree on a whole batch at once and returns one sum of squared errors per tree.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row

from rankcast.errors import NotEnoughDataError
from rankcast.sources.workspace import scratch_path, ship_package


class _FlatTree(NamedTuple):
    """A tree stored as arrays indexed by node. Both ``children`` of a leaf point back to the leaf.

    A row goes right if its value in ``column`` satisfies ``low < value <= high``.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    is_leaf: np.ndarray
    prediction: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, features.size, features.shape[1])
        nodes = 0
        while not self.is_leaf.take(nodes).all():
            values = features.take(row_offsets + self.column.take(nodes))
            left = (values <= self.low.take(nodes)) | (values > self.high.take(nodes))
            nodes = self.children.take(2 * nodes + ~left)
        return self.prediction.take(nodes)


def error_curve(
    model: GBTRegressionModel, examples: DataFrame, n_numeric: int
) -> list[float]:
    """Return the ensemble's RMSE after each boosting iteration.

    ``examples`` must have a ``label``, a ``numbers`` array and a ``team`` index (-1 for none).
    """
    spark = examples.sparkSession
    ship_package(spark)
    model.save(path := scratch_path(spark, "trees"))
    nodes = sorted(
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    trees = [
        _FlatTree(
            *map(
                np.array,
                zip(*(_flatten_node(node, weight, n_numeric) for node in group)),
            )
        )
        for (_, group), weight in zip(
            groupby(nodes, itemgetter(0)), model.treeWeights, strict=True
        )
    ]
    sums_df = examples.mapInArrow(
        partial(_squared_errors, trees), "n long, sums array<double>"
    )
    partials = sums_df.collect()
    if not (n_rows := sum(row.n for row in partials)):
        raise NotEnoughDataError("Cannot judge a model: there are no rows")
    return [
        math.sqrt(math.fsum(sums) / n_rows)
        for sums in zip(*(row.sums for row in partials))
    ]


def _flatten_node(node: Row, weight: float, n_numeric: int) -> tuple:
    """Convert an MLlib node to ``_FlatTree`` fields.

    All one-hot team features map to a single team index column after the numeric features.
    """
    if node.leftChild < 0:
        return 0, 0.0, 0.0, (node.id, node.id), True, weight * node.prediction
    feature, (threshold,), _ = node.split
    team = feature - n_numeric
    condition = (
        (feature, threshold, math.inf) if team < 0 else (n_numeric, team - 1, team)
    )
    return *condition, (node.leftChild, node.rightChild), False, 0.0


def _squared_errors(
    trees: Sequence[_FlatTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_rows, sums = 0, np.zeros(len(trees))
    for batch in batches:
        numeric = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
        features = np.column_stack([numeric, batch["team"]])
        residuals = batch["label"].to_numpy()
        for i, tree in enumerate(trees):
            residuals = residuals - tree.predict(features)
            sums[i] += np.square(residuals).sum()
        n_rows += len(batch)
    yield pa.record_batch({"n": [n_rows], "sums": [sums]})
