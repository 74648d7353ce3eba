"""Ranking, bucketing and segmentation of customer tables.

Ranks come from the distributed ordered scan; quantile edges from exact
rank-based quantiles; the cut points are tiny one-row tables that are
broadcast onto the customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import ordered_scan, rank_bucket, rank_within, with_group_size
from ledgerlight.functions.quantiles import count_edges_below, quantile_row

RFM_SEGMENTS = ["Champions", "Loyal", "At Risk", "Hibernating", "Other"]
VALUE_TIERS = ["Champions", "High Value", "Growing", "Occasional", "Dormant"]


def bucket_by_rank(df: DataFrame, value: str, q: int, out: str, tie: str = "customer_id",
                   group_by: tuple[str, ...] = ()) -> DataFrame:
    """Equal-count buckets 1..q on the rank of ``value`` (ties by ``tie``)."""
    ranked = with_group_size(rank_within(df, [value, tie], group_by, "_rk"), group_by, "_n")
    return ranked.withColumn(out, rank_bucket(F.col("_rk"), F.col("_n"), q)).drop("_rk", "_n")


def rfm_scores(features: DataFrame) -> DataFrame:
    """Quintile scores of recency (5 = most recent), frequency and spend."""
    base = features.select("customer_id", "recency_days", "frequency", "monetary_total")
    r = bucket_by_rank(base.select("customer_id", "recency_days"), "recency_days", 5, "_rb")
    f = bucket_by_rank(base.select("customer_id", "frequency"), "frequency", 5, "_fb")
    m = bucket_by_rank(base.select("customer_id", "monetary_total"), "monetary_total", 5, "_mb")
    out = r.join(f, "customer_id").join(m, "customer_id").select(
        "customer_id",
        (6 - F.col("_rb")).cast("int").alias("rfm_recency_score"),
        F.col("_fb").cast("int").alias("rfm_frequency_score"),
        F.col("_mb").cast("int").alias("rfm_monetary_score"))
    return out.withColumn("rfm_combined_score", (F.col("rfm_recency_score") + F.col("rfm_frequency_score")
                                                 + F.col("rfm_monetary_score")).cast("int"))


def rfm_segments(features: DataFrame) -> DataFrame:
    """Recency quartiles (reversed) and frequency rank quartiles to five segments."""
    edges = quantile_row(features, "recency_days", {"_e1": 0.25, "_e2": 0.5, "_e3": 0.75})
    with_r = features.join(F.broadcast(edges), how="inner").withColumn(
        "r_score", (4 - count_edges_below(F.col("recency_days").cast("double"),
                                          F.array("_e1", "_e2", "_e3"))).cast("int"))
    scored = bucket_by_rank(with_r.select("customer_id", "frequency", "r_score", "monetary_total"),
                            "frequency", 4, "f_score")
    r, f = F.col("r_score"), F.col("f_score")
    segment = (F.when((r == 4) & (f >= 3), "Champions")
               .when((f >= 3) & (r >= 2), "Loyal")
               .when((r <= 2) & (f >= 2), "At Risk")
               .when((r == 1) & (f <= 2), "Hibernating")
               .otherwise("Other"))
    return scored.select("customer_id", "r_score", F.col("f_score").cast("int"),
                         F.col("monetary_total").cast("double"), segment.alias("segment"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers and revenue per RFM segment, all five segments present."""
    spark = segments.sparkSession
    dim = spark.createDataFrame([(s, i) for i, s in enumerate(RFM_SEGMENTS)], "segment string, _ord int")
    per = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"),
                                          F.sum("monetary_total").alias("revenue"))
    totals = segments.agg(F.count(F.lit(1)).alias("_all_n"), F.sum("monetary_total").alias("_all_rev"))
    out = (dim.join(per, "segment", "left").join(F.broadcast(totals), how="inner")
           .select("segment", "_ord",
                   F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers"),
                   F.coalesce("revenue", F.lit(0.0)).cast("double").alias("revenue"),
                   "_all_n", "_all_rev"))
    return out.select(
        "segment", "n_customers", "revenue",
        F.try_divide(F.col("n_customers"), F.col("_all_n")).cast("double").alias("customer_share"),
        F.try_divide(F.col("revenue"), F.col("_all_rev")).cast("double").alias("revenue_share"),
        F.coalesce(F.try_divide(F.col("revenue"), F.col("n_customers")), F.lit(0.0)).cast("double")
        .alias("avg_revenue"),
        "_ord").orderBy("_ord").drop("_ord")


def value_tier_cuts(labels: DataFrame, value: str = "clv_12m") -> DataFrame:
    """One-row table of the p90, p75, p40 and p10 cut points."""
    return quantile_row(labels, value, {"p90": 0.9, "p75": 0.75, "p40": 0.4, "p10": 0.1})


def value_tiers(labels: DataFrame, cuts: DataFrame, value: str = "clv_12m") -> DataFrame:
    """Tier each row by fixed cut points; ties at a cut go to the higher tier."""
    v = F.col(value)
    tier = (F.when(v >= F.col("p90"), "Champions").when(v >= F.col("p75"), "High Value")
            .when(v >= F.col("p40"), "Growing").when(v >= F.col("p10"), "Occasional")
            .otherwise("Dormant"))
    return labels.join(F.broadcast(cuts), how="inner").select(
        "customer_id", F.col(value).cast("double").alias(value), tier.alias("tier"),
        "p90", "p75", "p40", "p10")


def percentile_rank(df: DataFrame, value: str) -> DataFrame:
    """100 * share of rows with value <= this row's, to one decimal (half even).

    Counts per distinct value are prefix-summed by the ordered scan, so
    equal values share a percentile and no single task sees every row.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    cum = ordered_scan(counts, [value], cumsum=["_c"]).select(value, "cum__c")
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    pct = cum.join(F.broadcast(total), how="inner").select(
        F.col(value).alias("_pv"),
        F.bround(F.lit(100.0) * F.col("cum__c") / F.col("_total"), 1).alias("percentile"))
    return df.join(pct, F.col(value).eqNullSafe(F.col("_pv")), "inner").drop("_pv")
