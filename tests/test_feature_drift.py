"""Feature drift against a plain computation."""

import math
from collections import Counter

import numpy as np

from ledgerlight.operators.feature_drift import feature_baseline, feature_drift


def plain(before, now, edges=None):
    def shares(values):
        bins = Counter(values if edges is None else [sum(e <= v for e in edges) for v in values])
        return {b: n / len(values) for b, n in bins.items()}
    b, c = shares(before), shares(now)
    return sum((c.get(x, 0) - b.get(x, 0)) * math.log((c.get(x, 0) + 1e-8) / (b.get(x, 0) + 1e-8)) for x in {*b, *c})


def test_drift_of_numbers_and_categories(spark):
    rng = np.random.default_rng(1)
    plans = {1: ["a", "b", None], 2: ["a", "b", None], 3: ["a", "new", None, "b", "also new"]}
    rows = [(run, float(x), str(rng.choice(p)) if (p := [v for v in plans[run] if v]) and rng.random() < 0.9 else None)
            for run in plans for x in rng.integers(0, 40, 300) + 7 * (run == 3)]
    table = spark.createDataFrame(rows, "run int, amount double, plan string")
    baseline = feature_baseline(table.where("run = 1"), ["amount"], ["plan"])
    found = {(r.run, r.feature): r for r in feature_drift(table, "run", baseline).collect()}
    assert len(found) == 6
    amounts, names = ({k: [r[i] for r in rows if r[0] == k] for k in plans} for i in (1, 2))
    edges = np.percentile(amounts[1], range(10, 100, 10)).tolist()
    for run in plans:
        assert found[run, "amount"].n == found[run, "plan"].n == 300
        assert math.isclose(found[run, "amount"].psi, plain(amounts[1], amounts[run], edges), abs_tol=1e-9)
        assert math.isclose(found[run, "plan"].psi, plain(names[1], names[run]), abs_tol=1e-9)
        assert found[run, "amount"].unseen == []
    assert found[1, "amount"].psi == 0 and found[1, "plan"].status == "stable"
    assert found[3, "plan"].unseen == ["also new", "new"] and found[3, "plan"].status == "retrain"
