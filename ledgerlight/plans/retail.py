"""Retail jobs: cleaning, lifetime-value labels and features, RFM segments,
cohorts and exploratory profiles of invoice lines.

Each public function takes ``(spark, source_dir)``, reads the tables it
needs from that folder and returns a DataFrame.  Jobs that persist
tables write them below the session's job folder (see ``session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import ordered_scan, rank_bucket, rank_within, with_group_size
from ledgerlight.functions.quantiles import exact_quantiles, quantile_row
from ledgerlight.operators import cleaning, contracts, features, segments
from ledgerlight.session import job_dir
from ledgerlight.sources.io import write_parquet
from ledgerlight.sources.tables import read_table

LINE_SCHEMA_COLUMNS = cleaning.LINE_COLUMNS + ["line_total"]


def raw_lines(spark: SparkSession, src: str, with_file_order: bool = False) -> DataFrame:
    return read_table(spark, src, "retail_lines", with_file_order)


def value_lines(spark: SparkSession, src: str) -> DataFrame:
    """Cleaned lifetime-value lines (lazy, not written)."""
    return cleaning.clean_lines(raw_lines(spark, src, True), cleaning.value_rules(), cleaning.prefilter("value"))


def engagement_lines(spark: SparkSession, src: str) -> DataFrame:
    """Cleaned United Kingdom lines for send-time work (lazy, not written)."""
    return cleaning.clean_lines(raw_lines(spark, src, True), cleaning.engagement_rules(), cleaning.prefilter("engagement"))


# --- cleaning jobs -------------------------------------------------------

def clv_clean_lines(spark: SparkSession, src: str) -> DataFrame:
    """Clean raw lines with the lifetime-value rules; write lines and drop report."""
    out = job_dir(spark, "clv_clean_lines", src)
    raw = raw_lines(spark, src, True)
    written = write_parquet(cleaning.clean_lines(raw, cleaning.value_rules(), cleaning.prefilter("value")), f"{out}/lines",
                            ["customer_id", "invoice_id", "stock_code"])
    write_parquet(cleaning.drop_report(raw, cleaning.value_rules()), f"{out}/drop_report", ["step"])
    contracts.enforce(written, {
        **contracts.not_null(LINE_SCHEMA_COLUMNS[:2] + ["quantity", "ts", "unit_price", "customer_id"]),
        "quantity_not_positive": F.col("quantity") <= 0,
        "price_not_positive": F.col("unit_price") <= 0,
    }, unique=cleaning.LINE_KEY)
    return written


def engagement_clean_lines(spark: SparkSession, src: str) -> DataFrame:
    """Clean raw lines with the send-time rules; write lines and drop report."""
    out = job_dir(spark, "engagement_clean_lines", src)
    raw = raw_lines(spark, src, True)
    written = write_parquet(cleaning.clean_lines(raw, cleaning.engagement_rules(), cleaning.prefilter("engagement")),
                            f"{out}/lines",
                            ["customer_id", "invoice_id", "stock_code"])
    write_parquet(cleaning.drop_report(raw, cleaning.engagement_rules()), f"{out}/drop_report", ["step"])
    contracts.enforce(written, {
        "customer_null": F.col("customer_id").isNull(),
        "cancelled": F.col("invoice_id").startswith("C"),
        "negative_quantity": F.col("quantity") < 0,
        "excluded_code": F.col("stock_code").isin(cleaning.ENGAGEMENT_EXCLUDED_CODES)
        | F.col("stock_code").startswith("TEST"),
        "non_uk": F.col("country") != "United Kingdom",
    }, unique=cleaning.LINE_KEY)
    return written


def cleaning_waterfall(spark: SparkSession, src: str) -> DataFrame:
    """Lines lost at each successive lifetime-value rule."""
    return cleaning.drop_report(raw_lines(spark, src, True), cleaning.value_rules())


# --- lifetime-value labels and features ----------------------------------

def customer_history(spark: SparkSession, src: str) -> DataFrame:
    """What labels and features need of the lifetime-value lines, kept because several jobs of a query read it."""
    return value_lines(spark, src).drop("description", "unit_price").persist()


def observation_lines(spark: SparkSession, src: str) -> DataFrame:
    return customer_history(spark, src).where(features.in_days(F.col("ts"), features.OBSERVATION))


def clv_labels(spark: SparkSession, src: str) -> DataFrame:
    """Split value lines into windows, label observed customers; write all three."""
    out = job_dir(spark, "clv_labels", src)
    lines = value_lines(spark, src)
    obs = write_parquet(lines.where(features.in_days(F.col("ts"), features.OBSERVATION)),
                        f"{out}/observation_lines", ["customer_id"])
    pred = write_parquet(lines.where(features.in_days(F.col("ts"), features.PREDICTION)),
                         f"{out}/prediction_lines", ["customer_id"])
    labels = write_parquet(features.clv_labels(obs.unionByName(pred)), f"{out}/labels", ["customer_id"])
    bounds = obs.agg(F.min("ts").alias("o_first"), F.max("ts").alias("o")).crossJoin(
        pred.agg(F.min("ts").alias("p"), F.max("ts").alias("p_last")))
    contracts.enforce(bounds, {
        "windows_overlap": F.col("o") >= F.col("p"),
        "observation_out_of_bounds": ~(features.in_days(F.col("o_first"), features.OBSERVATION)
                                       & features.in_days(F.col("o"), features.OBSERVATION)),
        "prediction_out_of_bounds": ~(features.in_days(F.col("p"), features.PREDICTION)
                                      & features.in_days(F.col("p_last"), features.PREDICTION))})
    contracts.enforce(labels, {
        "cold_start_mismatch": (F.col("is_cold_start") == 1) != (F.col("n_obs_purchases") < 2),
        "negative_label": F.col("clv_12m") < 0}, unique=["customer_id"])
    return labels


def labels_lazy(spark: SparkSession, src: str) -> DataFrame:
    return features.clv_labels(customer_history(spark, src))


def clv_rfm_features(spark: SparkSession, src: str) -> DataFrame:
    return features.clv_rfm_features(observation_lines(spark, src))


def clv_behaviour_features(spark: SparkSession, src: str) -> DataFrame:
    return features.clv_behaviour_features(observation_lines(spark, src))


def clv_feature_frame(spark: SparkSession, src: str) -> DataFrame:
    """The 22 observation-window features per customer (lazy)."""
    obs = observation_lines(spark, src)
    rfm = features.clv_rfm_features(obs).persist()
    beh = features.clv_behaviour_features(obs).drop("cancellation_rate")
    scores = segments.rfm_scores(rfm)
    table = rfm.join(beh, "customer_id").join(scores, "customer_id") \
        .withColumn("cancellation_rate", F.lit(0.0))
    return table.select("customer_id", *features.CLV_FEATURES)


def clv_feature_table(spark: SparkSession, src: str) -> DataFrame:
    """Write the 22-feature table and the non-cold-start training set; return the training set."""
    out = job_dir(spark, "clv_feature_table", src)
    feats = write_parquet(clv_feature_frame(spark, src), f"{out}/features", ["customer_id"])
    labels = labels_lazy(spark, src)
    training = feats.join(labels.where(F.col("is_cold_start") == 0), "customer_id", "inner")
    written = write_parquet(training, f"{out}/training_set", ["customer_id"])
    contracts.enforce(written, contracts.not_null(features.CLV_FEATURES), unique=["customer_id"])
    return written


def rfm_scores(spark: SparkSession, src: str) -> DataFrame:
    # The features feed three ranked scans; keep them rather than recompute from raw lines.
    return segments.rfm_scores(clv_rfm_features(spark, src).persist())


def clv_value_tiers(spark: SparkSession, src: str) -> DataFrame:
    """Tier customers by next-year value; the cut points are written for reuse."""
    labels = labels_lazy(spark, src).persist()
    cuts = write_parquet(segments.value_tier_cuts(labels), f"{job_dir(spark, 'clv_value_tiers', src)}/cuts")
    return segments.value_tiers(labels, cuts)


def spend_percentile_rank(spark: SparkSession, src: str) -> DataFrame:
    feats = clv_rfm_features(spark, src).select("customer_id", "monetary_total")
    return segments.percentile_rank(feats, "monetary_total").select(
        "customer_id", "monetary_total", F.col("percentile").cast("double"))


# --- send-time customer features and segments ----------------------------

def send_time_customer_features(spark: SparkSession, src: str) -> DataFrame:
    """The 11 send-time features per customer, written and checked."""
    out = job_dir(spark, "send_time_customer_features", src)
    feats = features.send_time_features(engagement_lines(spark, src))
    written = write_parquet(feats, f"{out}/features", ["customer_id"])
    contracts.enforce(written, {"entropy_out_of_range": ~F.col("purchase_hour_entropy").between(0.0, 1.0)},
                      unique=["customer_id"], columns=["customer_id", *features.SEND_FEATURES])
    return written


def send_features_lazy(spark: SparkSession, src: str) -> DataFrame:
    return features.send_time_features(engagement_lines(spark, src))


def rfm_segments(spark: SparkSession, src: str) -> DataFrame:
    # The features feed a quantile scan and a rank scan; keep them between the two.
    return segments.rfm_segments(send_features_lazy(spark, src).persist())


def rfm_segment_summary(spark: SparkSession, src: str) -> DataFrame:
    return segments.segment_summary(rfm_segments(spark, src))


def send_feature_medians(spark: SparkSession, src: str) -> DataFrame:
    """Median of each send-time feature; integer features rounded half to even."""
    feats = send_features_lazy(spark, src).persist()
    long_form = feats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
        for c in features.SEND_FEATURES])).alias("kv")).select("kv.*")
    med = exact_quantiles(long_form, "v", [0.5], ["feature"])
    ints = {"modal_purchase_hour": "int", "modal_purchase_dow": "int", "recency_days": "int",
            "frequency": "bigint", "tenure_days": "int", "country_uk": "int", "unique_products": "bigint"}
    cols = []
    for c in features.SEND_FEATURES:
        v = F.max(F.when(F.col("feature") == c, F.col("v")))
        cols.append((F.bround(v, 0).cast(ints[c]) if c in ints else v.cast("double")).alias(c))
    return med.agg(*cols)


# --- exploratory profiles -----------------------------------------------

def customer_cancellation_rate(spark: SparkSession, src: str) -> DataFrame:
    raw = features_id(raw_lines(spark, src).where(F.col("customer_id").isNotNull()))
    agg = raw.groupBy("customer_id").agg(
        F.count_distinct("invoice_id").alias("n_invoices"),
        F.count_distinct(F.when(F.col("invoice_id").startswith("C"), F.col("invoice_id"))).alias("n_cancelled"))
    return agg.select("customer_id", F.col("n_invoices").cast("long"), F.col("n_cancelled").cast("long"),
                      (F.col("n_cancelled") / F.col("n_invoices")).cast("double").alias("cancellation_rate"))


def features_id(df: DataFrame) -> DataFrame:
    return cleaning.whole_customer_id(df)


def cohort_retention(spark: SparkSession, src: str) -> DataFrame:
    """Share of each first-purchase cohort active in each later month."""
    lines = engagement_lines(spark, src)
    month_idx = F.year("ts") * 12 + F.month("ts")
    active = lines.select("customer_id", month_idx.alias("_m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_c"))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = active.agg(F.max("_m").alias("_last"))
    counts = active.join(first, "customer_id").groupBy("_c", (F.col("_m") - F.col("_c")).alias("month_index")) \
        .agg(F.count(F.lit(1)).alias("active"))
    grid = sizes.join(F.broadcast(last), how="inner").select(
        "_c", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("_c"))).alias("month_index"))
    out = grid.join(counts, ["_c", "month_index"], "left")
    cohort_month = F.make_date(((F.col("_c") - 1) / 12).cast("int"), ((F.col("_c") - 1) % 12 + 1).cast("int"),
                               F.lit(1))
    return out.select(cohort_month.alias("cohort_month"), F.col("month_index").cast("int"),
                      F.col("cohort_size").cast("long"),
                      F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                      (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"))


def reactivation_gaps(spark: SparkSession, src: str) -> DataFrame:
    """Share of consecutive-line gaps per customer reaching 30, 60 and 90 days."""
    lines = engagement_lines(spark, src).select("customer_id", "ts", "invoice_id", "stock_code")
    scanned = ordered_scan(lines, ["ts", "invoice_id", "stock_code"], ["customer_id"], lag=["ts"])
    gaps = scanned.where(F.col("prev_ts").isNotNull()).select(
        F.timestamp_diff("DAY", F.col("prev_ts"), F.col("ts")).alias("_g"))
    agg = gaps.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("_g") >= t).alias(f"r{t}") for t in (30, 60, 90)])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold_days"), F.col("n").alias("n_gaps"), F.col(f"r{t}").alias("n_reached"))
        for t in (30, 60, 90)])).alias("r")).select("r.*")
    return rows.select(F.col("threshold_days").cast("int"), F.col("n_gaps").cast("long"),
                       F.col("n_reached").cast("long"),
                       F.coalesce(F.try_divide(F.col("n_reached"), F.col("n_gaps")), F.lit(0.0))
                       .cast("double").alias("share"))


def purchase_patterns(spark: SparkSession, src: str) -> DataFrame:
    lines = value_lines(spark, src)
    snap = lines.agg((F.max("ts") + F.expr("INTERVAL 1 DAY")).alias("_snap"))
    agg = lines.groupBy("customer_id").agg(
        F.count_distinct("invoice_id").alias("n_invoices"), F.sum("line_total").alias("total_spend"),
        F.sum("quantity").alias("units"), F.avg("line_total").alias("avg_line_revenue"),
        F.max("ts").alias("_last"))
    return agg.join(F.broadcast(snap), how="inner").select(
        "customer_id", F.col("n_invoices").cast("long"), F.col("total_spend").cast("double"),
        F.col("units").cast("long"), F.col("avg_line_revenue").cast("double"),
        F.timestamp_diff("DAY", F.col("_last"), F.col("_snap")).cast("int").alias("days_since_last"))


def clv_label_summary(spark: SparkSession, src: str) -> DataFrame:
    labels = labels_lazy(spark, src).persist()
    med = quantile_row(labels, "clv_12m", {"median_clv": 0.5})
    v = F.col("clv_12m")
    agg = labels.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg(F.when(v == 0, 1.0).otherwise(0.0)).alias("zero_share"),
        F.avg(v).alias("mean_clv"), F.max(v).alias("max_clv"),
        F.avg(F.when(v > 0, v)).alias("mean_positive"),
        F.avg(F.when(F.col("is_cold_start") == 1, v)).alias("mean_cold_start"),
        F.avg(F.when(F.col("is_cold_start") == 0, v)).alias("mean_repeat"))
    return agg.join(F.broadcast(med), how="inner").select(
        F.col("n_customers").cast("long"), "zero_share", "mean_clv", "median_clv", "max_clv",
        "mean_positive", "mean_cold_start", "mean_repeat")


def value_concentration(spark: SparkSession, src: str) -> DataFrame:
    labels = labels_lazy(spark, src).select("customer_id", "clv_12m")
    dec = segments.bucket_by_rank(labels, "clv_12m", 10, "decile").persist()
    meds = exact_quantiles(dec, "clv_12m", [0.5], ["decile"]).select("decile", F.col("clv_12m").alias("median_clv"))
    total = dec.agg(F.sum("clv_12m").alias("_t"))
    per = dec.groupBy("decile").agg(F.count(F.lit(1)).alias("n"), F.avg("clv_12m").alias("mean_clv"),
                                     F.sum("clv_12m").alias("total_clv"))
    return per.join(meds, "decile").join(F.broadcast(total), how="inner").select(
        F.col("decile").cast("int"), F.col("n").cast("long"), "mean_clv", "median_clv",
        F.col("total_clv").cast("double"),
        F.when(F.col("_t") == 0, F.lit(0.0)).otherwise(F.col("total_clv") / F.col("_t")).alias("value_share"))


def value_histogram(spark: SparkSession, src: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of log10 of positive next-year value."""
    vals = labels_lazy(spark, src).where(F.col("clv_12m") > 0).select(F.log10("clv_12m").alias("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("_total"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = vals.join(F.broadcast(stats), how="inner").select(
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.lit(bins), F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("lo", "hi", "_total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.col("lo") + (F.col("bin") - 1) * width
    upper = F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
    n = F.coalesce(F.col("n"), F.lit(0))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"), n.cast("long").alias("n"),
        F.when(F.col("hi") == F.col("lo"), F.lit(None).cast("double"))
        .otherwise(n / (F.col("_total") * width)).alias("density"))


def value_box_stats(spark: SparkSession, src: str) -> DataFrame:
    labels = labels_lazy(spark, src).persist()
    cap = quantile_row(labels.withColumn("n_obs_d", F.col("n_obs_purchases").cast("double")),
                       "n_obs_d", {"_p95": 0.95}).select(F.floor("_p95").cast("long").alias("_cap"))
    grouped = labels.join(F.broadcast(cap), how="inner").select(
        F.least(F.col("n_obs_purchases"), F.col("_cap")).alias("purchase_group"), "clv_12m").persist()
    q = quantile_row(grouped, "clv_12m", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["purchase_group"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("clv_12m")
    stats = grouped.join(q, "purchase_group").groupBy("purchase_group", "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("n_outliers"))
    return stats.select(F.col("purchase_group").cast("long"), F.col("n").cast("long"), "q1", "median", "q3",
                        "iqr", "lower_whisker", "upper_whisker", F.col("n_outliers").cast("long"))


def retail_quality_report(spark: SparkSession, src: str) -> DataFrame:
    raw = raw_lines(spark, src)
    rev = F.col("quantity") * F.col("unit_price")
    issues = {
        "null_customer": F.col("customer_id").isNull(),
        "cancelled": F.coalesce(F.col("invoice_id").startswith("C"), F.lit(False)),
        "negative_quantity": F.coalesce(F.col("quantity") < 0, F.lit(False)),
        "non_positive_price": F.coalesce(F.col("unit_price") <= 0, F.lit(False)),
        "non_product_code": F.coalesce(F.col("stock_code").rlike("^[A-Za-z]")
                                       & ~F.col("stock_code").rlike("^C[0-9]"), F.lit(False)),
    }
    row_aggs = [F.count(F.lit(1)).alias("_total")]
    for name, cond in issues.items():
        row_aggs += [F.count_if(cond).alias(f"{name}_n"), F.sum(F.when(cond, rev)).alias(f"{name}_r")]
    per = raw.agg(*row_aggs)
    dup = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
           .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("duplicate_row_n"),
                F.sum((F.col("_c") - 1) * F.col("quantity") * F.col("unit_price")).alias("duplicate_row_r")))
    both = per.join(F.broadcast(dup), how="inner")
    names = list(issues) + ["duplicate_row"]
    rows = both.select("_total", F.explode(F.array(*[
        F.struct(F.lit(n).alias("issue"), F.col(f"{n}_n").cast("long").alias("n_rows"),
                 F.col(f"{n}_r").cast("double").alias("revenue")) for n in names])).alias("r"))
    return rows.select("r.issue", "r.n_rows", (F.col("r.n_rows") / F.col("_total")).alias("share"),
                       F.coalesce(F.col("r.revenue"), F.lit(0.0)).alias("revenue"))


def retail_null_profile(spark: SparkSession, src: str) -> DataFrame:
    raw = raw_lines(spark, src)
    cols = raw.columns
    agg = raw.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                                                         for i, c in enumerate(cols)])
    rows = agg.select("_total", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"))
        for i, c in enumerate(cols)])).alias("r"))
    return rows.select(F.col("r.position").cast("int").alias("position"), "r.column_name",
                       F.col("r.n_null").cast("long").alias("n_null"),
                       (F.lit(100.0) * F.col("r.n_null") / F.col("_total")).alias("pct_null"))


def retail_duplicate_profile(spark: SparkSession, src: str) -> DataFrame:
    raw = raw_lines(spark, src)
    total = raw.agg(F.count(F.lit(1)).alias("total_rows"))
    distinct = raw.groupBy(*raw.columns).agg(F.lit(1).alias("_x")).agg(F.count(F.lit(1)).alias("_d"))
    keys = (raw.groupBy("invoice_id", "stock_code", "customer_id").agg(F.count(F.lit(1)).alias("_c"))
            .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("key_repeats")))
    out = total.join(distinct, how="inner").join(keys, how="inner")
    return out.select(F.col("total_rows").cast("long"), (F.col("total_rows") - F.col("_d")).cast("long")
                      .alias("duplicate_rows"),
                      ((F.col("total_rows") - F.col("_d")) / F.col("total_rows")).alias("duplicate_share"),
                      F.col("key_repeats").cast("long"))


def top_countries(spark: SparkSession, src: str, n: int = 15) -> DataFrame:
    raw = raw_lines(spark, src)
    total = raw.agg(F.count(F.lit(1)).alias("_t"))
    per = raw.groupBy("country").agg(F.count(F.lit(1)).alias("n_lines"),
                                     F.count_distinct("customer_id").alias("n_customers"))
    top = per.orderBy(F.col("n_lines").desc(), F.col("country").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_lines").desc(),
                                                                         F.col("country").asc())))
    return ranked.join(F.broadcast(total), how="inner").select(
        F.col("rank").cast("int"), "country", F.col("n_lines").cast("long"), F.col("n_customers").cast("long"),
        (F.col("n_lines") / F.col("_t")).alias("line_share"))


def product_bundles(spark: SparkSession, src: str, min_baskets: int = 10) -> DataFrame:
    """Pairs of products that invoices hold together more often than chance would have it.

    A pair needs ``min_baskets`` invoices, so products with fewer are left out before
    pairs are formed.
    """
    baskets = value_lines(spark, src).select("invoice_id", "stock_code").distinct().persist()
    total = baskets.agg(F.count_distinct("invoice_id").alias("total"))
    counts = baskets.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    items = baskets.join(counts, "stock_code")
    first, second = (items.select("invoice_id", F.col("stock_code").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = first.join(second, "invoice_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("n_together"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b")).where(
        F.col("n_together") >= min_baskets)
    chance = F.col("n_a") * F.col("n_b")
    return pairs.join(F.broadcast(total), how="inner").where(F.col("n_together") * F.col("total") > chance).select(
        "product_a", "product_b", "n_together", "n_a", "n_b", (F.col("n_together") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_together") / F.col("n_b")).alias("confidence_ba"), (F.col("n_together") * F.col("total") / chance).alias("lift"))


def monthly_revenue_rollup(spark: SparkSession, src: str) -> DataFrame:
    lines = value_lines(spark, src).withColumn("month", F.trunc(F.to_date("ts"), "month")).persist()
    per = lines.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("invoice_id").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"), F.sum("line_total").alias("revenue"))
    peak = features.modal_value(lines, "month", F.hour("ts"), "peak_hour")
    return per.join(peak, "month").select("month", F.col("n_lines").cast("long"), F.col("n_invoices").cast("long"),
                                          F.col("n_customers").cast("long"), F.col("revenue").cast("double"),
                                          F.col("peak_hour").cast("int"))


def cancellations_by_year(spark: SparkSession, src: str) -> DataFrame:
    raw = raw_lines(spark, src)
    agg = raw.groupBy(F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.coalesce(F.col("invoice_id").startswith("C"), F.lit(False))).alias("cancelled_lines"))
    return agg.select(F.col("year").cast("int"), F.col("n_lines").cast("long"),
                      F.col("cancelled_lines").cast("long"),
                      (F.col("cancelled_lines") / F.col("n_lines")).alias("cancel_rate"))


def acquisition_cohorts(spark: SparkSession, src: str) -> DataFrame:
    lines = value_lines(spark, src)
    first = lines.groupBy("customer_id").agg(F.trunc(F.to_date(F.min("ts")), "month").alias("cohort_month"))
    per = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("new_customers"))
    # One row per calendar month: a small, bounded running total.
    run = Window.orderBy("cohort_month").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("cohort_month", F.col("new_customers").cast("long"),
                      F.when(F.col("cohort_month") < F.lit("2010-12-01").cast("date"), "observation")
                      .otherwise("prediction").alias("window"),
                      F.sum("new_customers").over(run).cast("long").alias("cumulative_customers"))


def clv_portfolio(spark: SparkSession, src: str) -> DataFrame:
    """Every observed customer's recency, frequency, spend, next-year value and value tier."""
    labels = labels_lazy(spark, src).persist()
    tiers = segments.value_tiers(labels, segments.value_tier_cuts(labels)).select("customer_id", "tier")
    rfm = clv_rfm_features(spark, src).select("customer_id", "recency_days", "frequency", "monetary_total")
    return (labels.join(rfm, "customer_id", "left").join(tiers, "customer_id")
            .select("customer_id", "recency_days", "frequency", "monetary_total",
                    F.bround("clv_12m", 0).alias("clv_12m_rounded"), "tier", "is_cold_start"))
