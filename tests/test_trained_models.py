"""Trained models on held-out rows, and lists made with them, on the small tables."""

import numpy as np
import pytest

from ledgerlight.plans import churn, sendtime
from ledgerlight.session import model_dir


def auc(label, score):
    above, below = np.asarray(score)[np.asarray(label) == 1], np.asarray(score)[np.asarray(label) == 0]
    return ((above[:, None] > below).mean() + (above[:, None] == below).mean() / 2)


def test_open_model_beats_the_training_rate(spark, sf001):
    scored = sendtime.load_send_model(spark, sf001)[2].toPandas()
    split = spark.read.parquet(f"{model_dir(spark, 'send_time_model', sf001)}/split").toPandas()
    assert auc(scored.opened, scored.p_open) > 0.5
    rate = split[split.part == "train"].opened.mean()
    assert ((scored.p_open - scored.opened) ** 2).mean() < ((rate - scored.opened) ** 2).mean()
    found = sendtime.precision_recall_at_k(spark, sf001).first()
    best = scored.sort_values(["p_open", "campaign_id"], ascending=[False, True]).groupby("customer_id").head(3)
    opens = scored.groupby("customer_id").opened.sum()
    hits = best.groupby("customer_id").opened.sum()
    assert found.mean_precision == pytest.approx(best.groupby("customer_id").opened.mean().mean())
    assert found.mean_recall == pytest.approx((hits / opens)[opens > 0].mean())
