"""Laws of the model-driven jobs, checked on the sf0.01 tables."""

import numpy as np
from pyspark.sql import functions as F
from ledgerlight.plans import churn, retail, sendtime
from ledgerlight.sources.tables import read_table


def test_three_distinct_non_increasing_slots_per_customer(spark, sf001):
    recs = sendtime.send_slot_recommendations(spark, sf001).toPandas()
    n_customers = retail.send_features_lazy(spark, sf001).count()
    assert recs["customer_id"].nunique() == n_customers
    for _, g in recs.sort_values("rank").groupby("customer_id"):
        assert list(g["rank"]) == [1, 2, 3]
        assert np.all(np.diff(g["p_open"].to_numpy()) <= 0)
        assert len(set(zip(g["send_dow"], g["send_hour"]))) == 3


def test_fixed_policy_row_is_a_plain_count_of_held_out_sends(spark, sf001):
    from ledgerlight.session import model_dir
    got = {r["policy"]: r for r in sendtime.send_policy_comparison(spark, sf001).collect()}
    split = spark.read.parquet(model_dir(spark, "send_time_model", sf001) + "/split")
    fixed = split.where((F.col("part") == "test") & (F.col("send_dow") == 1) & (F.col("send_hour") == 10))
    row = fixed.agg(F.count(F.lit(1)).alias("n"), F.avg("opened").alias("r")).first()
    assert got["fixed"]["n_sends"] == row["n"]
    assert (got["fixed"]["open_rate"] is None and row["r"] is None) or abs(got["fixed"]["open_rate"] - row["r"]) < 1e-12
    assert got["fixed"]["uplift"] in (0.0, None)
