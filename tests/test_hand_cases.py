"""Small hand-worked cases for the operators' edge semantics."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlight.operators import cleaning, evaluation as ev, features, media as mm, subscribers as sub
from ledgerlight.operators.sendtime import slot_features
from ledgerlight.plans.media import rebalance


def _lines(spark, rows):
    schema = ("invoice_id string, stock_code string, description string, quantity int, ts timestamp_ntz, "
              "unit_price double, customer_id double, country string, _file string, _row long")
    return spark.createDataFrame(rows, schema)


def test_inter_purchase_gaps_floor_whole_days(spark):
    t = [dt.datetime(2010, 1, 1, 23), dt.datetime(2010, 1, 2, 1), dt.datetime(2010, 1, 5, 1)]
    lines = spark.createDataFrame([(1, f"I{i}", ts, 1.0) for i, ts in enumerate(t)],
                                  "customer_id long, invoice_id string, ts timestamp_ntz, line_total double")
    row = features.inter_purchase_stats(lines).first()
    assert row["inter_purchase_days_avg"] == 1.5
    assert abs(row["inter_purchase_days_std"] - 2.1213203) < 1e-6


def test_mode_ties_to_smallest_and_entropy(spark):
    hours = spark.createDataFrame([(1, h) for h in [9, 3, 9, 3, 5]] + [(2, 7), (3, 1), (3, 2)], "k int, h int")
    modes = {r["k"]: r["m"] for r in features.modal_value(hours, "k", F.col("h"), "m").collect()}
    assert modes[1] == 3
    ent = {r["k"]: r["e"] for r in features.hour_entropy(hours, "k", F.col("h"), "e").collect()}
    assert ent[2] == 0.0
    assert abs(ent[3] - 0.2181) < 1e-4


def test_circular_hour_distance(spark):
    df = spark.createDataFrame([(23, 0, 1, 0, 0.5, 10, 3)], "send_hour int, send_dow int, modal_purchase_hour int, "
                               "modal_purchase_dow int, purchase_hour_entropy double, recency_days int, frequency long")
    assert slot_features(df).first()["hour_delta_from_modal"] == 2


def test_zero_price_uk_line_kept_for_engagement_dropped_for_value(spark):
    row = ("500001", "22111", "MUG", 2, dt.datetime(2010, 3, 1, 10), 0.0, 12345.0, "United Kingdom", "f", 0)
    raw = _lines(spark, [row])
    assert cleaning.clean_lines(raw, cleaning.engagement_rules()).count() == 1
    assert cleaning.clean_lines(raw, cleaning.value_rules()).count() == 0


def test_blank_charges_zero_only_at_tenure_zero(spark):
    base = ["Male", 0, "No", "No", 0, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
            "Month-to-month", "Yes", "Mailed check", 50.0, " ", "No"]
    rows = [("0001-AAAAA", *base), ("0002-BBBBB", *base[:4], 5, *base[5:])]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(sub.RAW_COLUMNS, [
        "string", "string", "int", "string", "string", "int"] + ["string"] * 12 + ["double", "string", "string"])))
    clean, quarantine = sub.clean_snapshot(raw)
    assert [(r["customer_id"], r["total_charges"]) for r in clean.collect()] == [("0001-AAAAA", 0.0)]
    assert [r["reason"] for r in quarantine.collect()] == ["missing_charges"]


def test_risk_tiers(spark):
    df = spark.createDataFrame([(0.2,), (0.4,), (0.6,), (0.61,)], "p double")
    assert [r[0] for r in df.select(sub.risk_tier(F.col("p"))).collect()] == [
        "Low Risk", "Medium-Low Risk", "Medium-High Risk", "High Risk"]


def test_constant_score_auc_half_and_prf(spark):
    df = spark.createDataFrame([("m", 0.3, i % 2) for i in range(10)], "g string, score double, label int")
    assert ev.auc_and_ap(df, ["g"]).first()["auc"] == 0.5
    rows = ([("m", 0.9, 1)] * 173 + [("m", 0.9, 0)] * 112 + [("m", 0.1, 1)] * 203 + [("m", 0.1, 0)] * 921)
    m = ev.confusion_at(spark.createDataFrame(rows, "g string, score double, label int"), ["g"], 0.5).first()
    assert (round(m["precision"], 4), round(m["recall"], 4), round(m["f1"], 4)) == (0.6070, 0.4601, 0.5234)


def test_adstock_and_saturation(spark):
    df = spark.createDataFrame([(255.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)], ", ".join(f"lag{k} double" for k in range(8)))
    alpha = 0.5
    total = sum(alpha ** k for k in range(8))
    got = df.select(mm.adstock(F.lit(alpha)).alias("a")).first()["a"]
    assert abs(got - 255.0 / total) < 1e-9
    shifted = spark.createDataFrame([(0.0, 255.0) + (0.0,) * 6], ", ".join(f"lag{k} double" for k in range(8)))
    assert abs(shifted.select(mm.adstock(F.lit(alpha))).first()[0] - 127.5 / total) < 1e-9
    assert spark.range(1).select(mm.hill(F.lit(0.7), F.lit(0.7))).first()[0] == 0.5


def test_hdi_narrowest_interval(spark):
    df = spark.createDataFrame([("k", float(v)) for v in [1, 2, 3, 4, 100]], "key string, v double")
    row = mm.hdi_bounds(df, ["key"], "v", [0.6]).first()
    assert (row["hdi_low"], row["hdi_high"]) == (1.0, 4.0)


def test_rebalance_offsets_in_proportion(spark):
    plans = spark.createDataFrame([("p", "tv", 100.0), ("p", "ooh", 60.0), ("p", "print", 40.0)],
                                  "plan string, channel string, old_spend double")
    got = {r["channel"]: r["new_spend"] for r in rebalance(plans).collect()}
    assert got == {"tv": 150, "ooh": 30, "print": 20}
