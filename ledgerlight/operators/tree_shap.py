"""Exact Shapley values for a saved boosted-tree classifier.

The trees are read from the saved model's node table (splits, leaf values
and the training cover of each node), which is small and bounded by the
model size.  As in the path-dependent method of Lundberg, Erion and Lee
(2018), a missing feature follows both branches, weighted by the training
rows that went each way.  What a leaf contributes then depends only on which
of its conditions a row meets, so all cases are worked out once per leaf and
looked up for whole columns of rows.  For Spark's
boosted classifier the log-odds are twice the weighted sum of tree
outputs, so contributions and base value are scaled by 2 x tree weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stage_dir(spark: SparkSession, model_dir: str, kind: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{model_dir}/stages")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    for st in fs.listStatus(path):
        if kind in st.getPath().getName():
            return st.getPath().toString()
    raise FileNotFoundError(f"no {kind} stage under {model_dir}")


def load_trees(spark: SparkSession, model_dir: str) -> tuple[list[dict], list[float]]:
    """Per tree: arrays of left, right, feature, threshold, value and cover."""
    stage = _stage_dir(spark, model_dir, "GBTClassifier")
    nodes = spark.read.parquet(f"{stage}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        F.try_element_at("nodeData.impurityStats", F.lit(1)).alias("cover")).toPandas()
    weights = spark.read.parquet(f"{stage}/treesMetadata").orderBy("_1").select("_3").toPandas()["_3"].tolist()
    trees = []
    for tid in sorted(nodes["treeID"].unique()):
        t = nodes[nodes["treeID"] == tid].sort_values("id")
        n = int(t["id"].max()) + 1
        arr = {k: np.zeros(n) for k in ("value", "threshold", "cover")}
        arr.update({k: np.full(n, -1, dtype=np.int64) for k in ("left", "right", "feature")})
        for r in t.itertuples(index=False):
            arr["value"][r.id] = r.prediction
            arr["cover"][r.id] = r.cover
            arr["left"][r.id] = r.leftChild
            arr["right"][r.id] = r.rightChild
            arr["feature"][r.id] = r.feature
            arr["threshold"][r.id] = r.threshold if r.leftChild >= 0 else 0.0
        trees.append(arr)
    return trees, weights


def _expected(tree: dict, node: int = 0) -> float:
    if tree["left"][node] < 0:
        return float(tree["value"][node])
    left, right = tree["left"][node], tree["right"][node]
    c = tree["cover"][node]
    return (tree["cover"][left] * _expected(tree, left) + tree["cover"][right] * _expected(tree, right)) / c


class Leaf(NamedTuple):
    """What one leaf adds to a row's contributions.

    A row meets or misses the leaf's condition on each of its features, ``low < x <=
    high``.  ``shares`` has one row for each such combination, read as a binary
    number, and one column for each feature.
    """

    features: list[int]
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray


def _shares(value: float, passing: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf's features for every combination of met conditions.

    A known feature lets the leaf's value through if its condition is met, an unknown
    one lets through the share ``passing`` of training rows that went this way.
    """
    m = len(passing)
    numbers = np.arange(1 << m)
    bits = (numbers[:, None] >> np.arange(m) & 1).astype(bool)
    # through[met, known]: what is left of the value
    through = np.where(bits[None, :, :], bits[:, None, :], passing).prod(axis=2) * value
    out = np.zeros((1 << m, m))
    for i in range(m):
        without = numbers[~bits[:, i]]
        size = bits[without].sum(axis=1)
        weight = np.array([factorial(k) * factorial(m - k - 1) / factorial(m) for k in size])
        out[:, i] = (through[:, without | 1 << i] - through[:, without]) @ weight
    return out


def leaves(tree: dict, scale: float = 1.0) -> list[Leaf]:
    """All leaves of a tree whose conditions involve a feature, values multiplied by ``scale``."""
    found = []
    waiting: list[tuple[int, dict[int, tuple[float, float, float]]]] = [(0, {})]
    while waiting:
        node, path = waiting.pop()
        if tree["left"][node] < 0:
            if path:
                low, high, passing = (np.array(x) for x in zip(*path.values()))
                found.append(Leaf(list(path), low, high, _shares(scale * tree["value"][node], passing)))
            continue
        feature, cut = int(tree["feature"][node]), float(tree["threshold"][node])
        low, high, passing = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((tree["left"][node], (low, min(high, cut))), (tree["right"][node], (max(low, cut), high))):
            share = tree["cover"][child] / tree["cover"][node]
            waiting.append((int(child), path | {feature: (*bounds, passing * share)}))
    return found


def contributions(rows: np.ndarray, table: list[Leaf]) -> np.ndarray:
    """Contribution of every feature in every row, added up over all leaves, whole columns at a time."""
    total = np.zeros(rows.shape)
    for leaf in table:
        values = rows[:, leaf.features]
        # A missing value goes right, as in prediction.
        met = (~(values <= leaf.low)) & ((values <= leaf.high) | np.isinf(leaf.high))
        total[:, leaf.features] += leaf.shares[met @ (1 << np.arange(len(leaf.features)))]
    return total


def tree_attributions(spark: SparkSession, model_dir: str, feats: DataFrame, names: list[str],
                      key: str = "customer_id") -> DataFrame:
    """Long table (key, feature, value, contribution, base_value) for a saved boosted-tree pipeline."""
    trees, weights = load_trees(spark, model_dir)
    base = 2.0 * sum(w * _expected(t) for t, w in zip(trees, weights))
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("feature", T.StringType()),
                           T.StructField("value", T.DoubleType()), T.StructField("contribution", T.DoubleType()),
                           T.StructField("base_value", T.DoubleType())])

    table = [leaf for t, w in zip(trees, weights) for leaf in leaves(t, 2.0 * w)]

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = pdf[names].to_numpy(dtype=float)
            yield pd.DataFrame({key: np.repeat(pdf[key].to_numpy(), len(names)), "feature": np.tile(names, len(pdf)),
                                "value": rows.ravel(), "contribution": contributions(rows, table).ravel(), "base_value": base})

    return feats.select(key, *[F.col(c).cast("double") for c in names]).mapInPandas(explain, schema)
