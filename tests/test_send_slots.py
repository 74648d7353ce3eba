"""Send slots: each customer's matrix holds the model's score of every slot, and the best three come from it."""

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlight.operators import sendtime as st
from ledgerlight.plans import retail, sendtime
from ledgerlight.sources.io import spread


def test_matrix_and_best_slots_match_single_scores(spark, sf001):
    found = sendtime.send_slot_recommendations(spark, sf001).collect()
    model, calibrator, _ = sendtime.load_send_model(spark, sf001)
    customers = retail.send_features_lazy(spark, sf001)
    scored = st.calibrate(calibrator, st.raw_probability(model, st.slot_grid(customers)))
    slots = {}
    for row in scored.select("customer_id", "send_dow", "send_hour", "p_open").collect():
        slots.setdefault(row.customer_id, []).append((-row.p_open, row.send_dow, row.send_hour))
    expected = {(c, rank, day, hour, -p) for c, cells in slots.items() for rank, (p, day, hour) in enumerate(sorted(cells)[:3], 1)}
    assert {(r.customer_id, r.rank, r.send_dow, r.send_hour, r.p_open) for r in found} == expected
    assert all(r.day_name == st.DAY_NAMES[r.send_dow] for r in found)


def test_slots_of_a_customer_are_gathered_where_they_were_made(spark, sf001):
    model, calibrator, _ = sendtime.load_send_model(spark, sf001)
    customers = spark.range(10).select(F.col("id").alias("customer_id"), *[F.lit(1).alias(c) for c in st.SEND_FEATURES])
    plan = st.score_matrix(customers, model, calibrator)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_rows_of_a_small_file_are_dealt_out_for_training(spark, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    assert rows.rdd.getNumPartitions() == 1 == spread(rows, "id").rdd.getNumPartitions()
    dealt = spread(rows, "id", 100)
    assert max(dealt.rdd.glom().map(len).collect()) < 200
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))


def test_each_customer_keeps_their_own_slots_across_batches(spark):
    batches = [pa.RecordBatch.from_pydict({"customer_id": [i // 168 for i in part], "p_open": [float(i) for i in part]})
               for part in (range(0, 100), range(100, 400), range(400, 504))]
    rows = [row for batch in st._gathered(iter(batches)) for row in batch.to_pylist()]
    assert [r["customer_id"] for r in rows] == [0, 1, 2]
    assert all(r["matrix"][day][hour] == r["customer_id"] * 168 + day * 24 + hour for r in rows for day in range(7) for hour in range(24))
