"""Per-customer feature builders over cleaned invoice lines.

All builders aggregate with ``groupBy`` (partial, map-side), so a customer
holding a large share of all lines never lands whole in one task.
Sequences inside a customer (gaps between invoices) go through the
distributed ordered scan, not a per-customer window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import ordered_scan

SEND_FEATURES = ["modal_purchase_hour", "modal_purchase_dow", "purchase_hour_entropy",
                 "avg_daily_txn_count", "recency_days", "frequency", "monetary_total",
                 "tenure_days", "country_uk", "unique_products", "cancellation_rate"]

CLV_FEATURES = ["recency_days", "frequency", "monetary_total", "monetary_avg", "monetary_max",
                "tenure_days", "purchase_velocity", "inter_purchase_days_avg",
                "inter_purchase_days_std", "unique_products", "cancellation_rate",
                "avg_quantity_per_item", "uk_customer", "acquisition_month",
                "acquisition_quarter", "purchased_in_q4", "weekend_purchase_ratio",
                "evening_purchase_ratio", "rfm_recency_score", "rfm_frequency_score",
                "rfm_monetary_score", "rfm_combined_score"]

# Observation and prediction windows of the lifetime-value labels (inclusive days).
OBSERVATION = (dt.date(2009, 12, 1), dt.date(2010, 11, 30))
PREDICTION = (dt.date(2010, 12, 1), dt.date(2011, 12, 9))


def weekday_mon0(ts: F.Column) -> F.Column:
    """Weekday with Monday = 0."""
    return F.weekday(ts)


def in_days(ts: F.Column, window: tuple[dt.date, dt.date]) -> F.Column:
    """start <= ts < end + 1 day, so the last day is whole."""
    start = F.lit(dt.datetime.combine(window[0], dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(window[1] + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def modal_value(df: DataFrame, key: str, value: F.Column, name: str) -> DataFrame:
    """Most frequent value per key, counted per row; ties to the smallest."""
    counts = df.groupBy(key, value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(
        F.max_by(F.col("_v"), F.struct(F.col("_n"), -F.col("_v"))).cast("int").alias(name))


def hour_entropy(df: DataFrame, key: str, hour: F.Column, name: str) -> DataFrame:
    """Normalised Shannon entropy of hours: -sum p log2 p / log2 24."""
    counts = df.groupBy(key, hour.alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    agg = counts.groupBy(key).agg(F.sum("_n").alias("_N"),
                                  F.sum(F.col("_n") * F.log2("_n")).alias("_S"),
                                  F.count(F.lit(1)).alias("_k"))
    ent = F.when(F.col("_k") <= 1, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0),
                (F.log2("_N") - F.col("_S") / F.col("_N")) / F.log2(F.lit(24.0)))))
    return agg.select(key, ent.alias(name))


def send_time_features(lines: DataFrame) -> DataFrame:
    """The 11 send-time features per customer from cleaned UK lines."""
    ref_day = lines.agg(F.to_date(F.max("ts")).alias("_ref"))
    base = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct(F.to_date("ts")).alias("frequency"),
        F.sum("line_total").alias("monetary_total"),
        F.count_distinct("stock_code").alias("unique_products"),
        F.to_date(F.min("ts")).alias("_first"),
        F.to_date(F.max("ts")).alias("_last"))
    base = base.join(F.broadcast(ref_day), how="inner")
    hours = modal_value(lines, "customer_id", F.hour("ts"), "modal_purchase_hour")
    dows = modal_value(lines, "customer_id", weekday_mon0(F.col("ts")), "modal_purchase_dow")
    ent = hour_entropy(lines, "customer_id", F.hour("ts"), "purchase_hour_entropy")
    tenure = F.datediff("_last", "_first")
    out = (base.join(hours, "customer_id").join(dows, "customer_id").join(ent, "customer_id")
           .select("customer_id", "modal_purchase_hour", "modal_purchase_dow",
                   "purchase_hour_entropy",
                   (F.col("_lines") / F.greatest(tenure, F.lit(1))).cast("double").alias("avg_daily_txn_count"),
                   F.datediff("_ref", "_last").cast("int").alias("recency_days"),
                   F.col("frequency").cast("long"),
                   F.col("monetary_total").cast("double"),
                   tenure.cast("int").alias("tenure_days"),
                   F.lit(1).cast("int").alias("country_uk"),
                   F.col("unique_products").cast("long"),
                   F.lit(0.0).alias("cancellation_rate")))
    return out


def inter_purchase_stats(lines: DataFrame) -> DataFrame:
    """Mean and sample std of whole-day gaps between a customer's invoice starts."""
    starts = lines.groupBy("customer_id", "invoice_id").agg(F.min("ts").alias("_start"))
    scanned = ordered_scan(starts, ["_start", "invoice_id"], ["customer_id"], lag=["_start"])
    gaps = scanned.select("customer_id", F.timestamp_diff("DAY", F.col("prev__start"), F.col("_start"))
                          .cast("double").alias("_gap"))
    return gaps.groupBy("customer_id").agg(
        F.coalesce(F.avg("_gap"), F.lit(0.0)).alias("inter_purchase_days_avg"),
        F.when(F.count("_gap") >= 2, F.stddev_samp("_gap")).otherwise(F.lit(0.0))
        .alias("inter_purchase_days_std"))


def clv_rfm_features(obs: DataFrame, reference_day: dt.date = OBSERVATION[1]) -> DataFrame:
    """Recency, frequency, monetary and rhythm features over observation lines."""
    invoice_totals = obs.groupBy("customer_id", "invoice_id").agg(F.sum("line_total").alias("_inv"))
    max_invoice = invoice_totals.groupBy("customer_id").agg(F.max("_inv").alias("monetary_max"))
    base = obs.groupBy("customer_id").agg(
        F.count_distinct("invoice_id").alias("frequency"),
        F.sum("line_total").alias("monetary_total"),
        F.count_distinct("stock_code").alias("unique_products"),
        F.avg("quantity").alias("avg_quantity_per_item"),
        F.to_date(F.min("ts")).alias("_first"),
        F.to_date(F.max("ts")).alias("_last"))
    tenure = F.datediff("_last", "_first")
    velocity = F.when(tenure == 0, F.col("frequency").cast("double")).otherwise(
        F.col("frequency") / (tenure / F.lit(30.44)))
    out = (base.join(max_invoice, "customer_id").join(inter_purchase_stats(obs), "customer_id")
           .select("customer_id",
                   F.datediff(F.lit(reference_day), F.col("_last")).cast("int").alias("recency_days"),
                   F.col("frequency").cast("long"),
                   F.col("monetary_total").cast("double"),
                   (F.col("monetary_total") / F.col("frequency")).alias("monetary_avg"),
                   F.col("monetary_max").cast("double"),
                   tenure.cast("int").alias("tenure_days"),
                   velocity.cast("double").alias("purchase_velocity"),
                   "inter_purchase_days_avg", "inter_purchase_days_std",
                   F.col("unique_products").cast("long"),
                   F.col("avg_quantity_per_item").cast("double")))
    return out


def clv_behaviour_features(obs: DataFrame) -> DataFrame:
    """Country, seasonality, weekend, evening and acquisition features."""
    dow = weekday_mon0(F.col("ts"))
    return obs.groupBy("customer_id").agg(
        F.max(F.when(F.col("country") == "United Kingdom", 1).otherwise(0)).cast("int").alias("uk_customer"),
        F.max(F.when(F.month("ts") >= 10, 1).otherwise(0)).cast("int").alias("purchased_in_q4"),
        F.avg(F.when(dow >= 5, 1.0).otherwise(0.0)).alias("weekend_purchase_ratio"),
        F.avg(F.when(F.hour("ts") >= 17, 1.0).otherwise(0.0)).alias("evening_purchase_ratio"),
        F.month(F.min("ts")).cast("int").alias("acquisition_month"),
        F.quarter(F.min("ts")).cast("int").alias("acquisition_quarter"),
        F.lit(0.0).alias("cancellation_rate"))


def clv_labels(lines: DataFrame) -> DataFrame:
    """Observed invoice count, next-year spend and cold-start flag per observed customer."""
    obs = in_days(F.col("ts"), OBSERVATION)
    pred = in_days(F.col("ts"), PREDICTION)
    agg = lines.where(obs | pred).groupBy("customer_id").agg(
        F.count_distinct(F.when(obs, F.col("invoice_id"))).alias("n_obs_purchases"),
        F.sum(F.when(pred, F.col("line_total"))).alias("_future"),
        F.max(F.when(obs, 1).otherwise(0)).alias("_seen"))
    return agg.where(F.col("_seen") == 1).select(
        "customer_id", F.col("n_obs_purchases").cast("long"),
        F.coalesce(F.col("_future"), F.lit(0.0)).cast("double").alias("clv_12m"),
        F.when(F.col("n_obs_purchases") < 2, 1).otherwise(0).cast("int").alias("is_cold_start"))
