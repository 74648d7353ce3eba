import random
from itertools import combinations
from math import factorial

import numpy as np

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerlight.operators.tree_shap import contributions, leaves, tree_attributions


def test_contributions_add_up_to_log_odds(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        a, b, c = rng.random(), rng.randint(0, 4), rng.random()
        label = 1.0 if (a > 0.6 and b >= 2) or c > 0.9 else 0.0
        rows.append((f"id{i}", a, float(b), c, 0.0, label))
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, c double, unused double, label double")
    names = ["a", "b", "c", "unused"]
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                             GBTClassifier(maxIter=8, maxDepth=3, seed=1)]).fit(df)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    attr = tree_attributions(spark, path, df, names)
    sums = attr.groupBy("customer_id").agg((F.sum("contribution") + F.first("base_value")).alias("s"))
    margin = model.transform(df).select("customer_id", (2 * vector_to_array("rawPrediction")[1]).alias("m"))
    worst = sums.join(margin, "customer_id").agg(F.max(F.abs(F.col("s") - F.col("m")))).first()[0]
    assert worst < 1e-6
    unused = attr.where(F.col("feature") == "unused").agg(F.max(F.abs("contribution"))).first()[0]
    assert unused == 0.0


def test_leaf_tables_match_all_subsets_of_features():
    rng = np.random.default_rng(6)
    tree = {k: np.full(31, -1) for k in ("left", "right", "feature")} | {
        "value": rng.normal(size=31), "threshold": rng.normal(size=31), "cover": np.zeros(31)}
    tree["cover"][0] = 1000
    for node in range(15):  # splits repeat features along a path
        tree["left"][node], tree["right"][node], tree["feature"][node] = 2 * node + 1, 2 * node + 2, rng.integers(3)
        tree["cover"][2 * node + 1] = part = tree["cover"][node] * rng.uniform(0.2, 0.8)
        tree["cover"][2 * node + 2] = tree["cover"][node] - part

    def expected(x, known, node=0):
        if tree["left"][node] < 0:
            return tree["value"][node]
        left, right, feature = tree["left"][node], tree["right"][node], tree["feature"][node]
        if feature in known:
            return expected(x, known, left if x[feature] <= tree["threshold"][node] else right)
        return sum(tree["cover"][c] * expected(x, known, c) for c in (left, right)) / tree["cover"][node]

    rows = rng.normal(size=(40, 4))
    found = contributions(rows, leaves(tree))
    for x, got in zip(rows, found):
        for i in range(4):
            others = [j for j in range(4) if j != i]
            exact = sum(factorial(n) * factorial(3 - n) / factorial(4) * (expected(x, {*s, i}) - expected(x, set(s)))
                        for n in range(4) for s in combinations(others, n))
            assert abs(got[i] - exact) < 1e-9
