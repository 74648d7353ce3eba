"""Search, pages and visitor-item features on small rows made up for the tests."""

import math

import numpy as np
import pytest

from ledgerlight.operators import evaluation
from ledgerlight.plans import churn, offers
from ledgerlight.sources.tables import SCHEMAS, read_table


def test_search_takes_every_character_literally(spark, odd):
    ids = {r[0].strip().upper() for r in read_table(spark, odd, "telco_subscribers").select("customerID").collect() if r[0]}
    texts = ["7", "a", "-Z", "%", "_", ""]
    found = sorted(tuple(r) for r in churn.customer_search(spark, odd, texts).collect())
    assert found == sorted((t, i) for t in texts for i in ids if t.upper() in i)


def test_pair_features_of_a_cart_left_unbought(spark, tmp_path):
    t = 1_430_000_000_000
    events = [(t, 1, "view", 10, None), (t, 1, "view", 10, None), (t + 1, 1, "view", 10, None), (t + 5, 1, "addtocart", 10, None),
              (t + 9, 1, "transaction", 10, 1.0), (t + 10, 1, "view", 11, None), (t + 11, 1, "addtocart", 11, None),
              (t + 12, 2, "view", 12, None)]
    props = [(t, 10, "categoryid", "5"), (t, 11, "categoryid", "5")]
    for name, rows in (("site_events", events), ("item_props", props)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = sorted(tuple(r) for r in offers.offer_pair_features(spark, str(tmp_path)).collect())
    assert found == [(1, 10, 2, 1, 1 / 3, 1, 0), (1, 11, 1, 1, 1 / 3, 1, 1), (2, 12, 1, 0, None, 0, 0)]


def test_reliability_bins_hold_equal_scores_together(spark):
    rows = [(0.1, 0)] * 5 + [(0.2, 1), (0.3, 0), (0.4, 1), (0.9, 1), (0.9, 1)]
    found = evaluation.quantile_reliability(spark.createDataFrame(rows, "p double, y int"), "p", "y").orderBy("bin").collect()
    edges = np.unique(np.quantile([p for p, _ in rows], np.arange(11) / 10))
    bins = [max(1, int((edges < p).sum())) for p, _ in rows]
    assert [r.n for r in found] == [bins.count(b) for b in sorted(set(bins))]
    assert [r.bin for r in found] == list(range(1, len(found) + 1))
    assert found[0].brier == pytest.approx(sum((p - y) ** 2 for p, y in rows) / 10)
    assert found[0].ece == pytest.approx(sum(r.n / 10 * abs(r.mean_p - r.open_rate) for r in found))
