"""Churn jobs: subscriber cleaning and features, descriptive profiles, and
monitoring of the production score log (quality, lift, cost, calibration,
drift and fairness).

Score-log metrics use the scored rows: non-null score and outcome, exact
repeats once, pooled over runs per model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import join_groups, ordered_scan
from ledgerlight.functions.quantiles import quantile_row
from ledgerlight.operators import contracts, evaluation as ev, feature_drift as drift, subscribers as sub, survival
from ledgerlight.session import job_dir
from ledgerlight.sources.io import write_parquet
from ledgerlight.sources.tables import read_table

MODEL = ["model_name"]


# --- snapshot cleaning and features ----------------------------------------

def clean_subscribers(spark: SparkSession, src: str) -> DataFrame:
    return sub.clean_snapshot(read_table(spark, src, "telco_subscribers"))[0]


def churn_clean_snapshot(spark: SparkSession, src: str) -> DataFrame:
    """Clean and encode the snapshot; write the table and the quarantine."""
    out = job_dir(spark, "churn_clean_snapshot", src)
    clean, quarantine = sub.clean_snapshot(read_table(spark, src, "telco_subscribers"))
    write_parquet(quarantine, f"{out}/quarantine")
    written = write_parquet(clean, f"{out}/subscribers", ["customer_id"])
    flags = [c for c in sub.CLEAN_COLUMNS if c not in ("customer_id", "tenure", "monthly_charges",
                                                         "total_charges")]
    rules = {**contracts.not_null(sub.CLEAN_COLUMNS),
             **{f"{c}_not_binary": ~F.col(c).isin(0, 1) for c in flags}}
    for prefix in ("internet_", "contract_", "payment_"):
        dummies = [n for _, _, n in sub.ONE_HOT if n.startswith(prefix)]
        rules[f"{prefix}dummies_over_one"] = sum((F.col(c) for c in dummies[1:]), F.col(dummies[0])) > 1
    contracts.enforce(written, rules, unique=["customer_id"])
    return written


def feature_frame(spark: SparkSession, src: str) -> DataFrame:
    return sub.with_features(clean_subscribers(spark, src))


def churn_feature_table(spark: SparkSession, src: str) -> DataFrame:
    """Write the 32-feature table ordered by subscriber id."""
    out = job_dir(spark, "churn_feature_table", src)
    written = write_parquet(feature_frame(spark, src), f"{out}/features", ["customer_id"])
    contracts.enforce(written, contracts.not_null(sub.FEATURES), unique=["customer_id"],
                      columns=["customer_id", *sub.FEATURES, "churn"])
    return written


def subscriber_id_validation(spark: SparkSession, src: str) -> DataFrame:
    raw = read_table(spark, src, "telco_subscribers").select(F.col("customerID").alias("raw_id")).distinct()
    norm = sub.normalise_id(F.col("raw_id"))
    return raw.select("raw_id", norm.alias("customer_id"),
                      F.when(F.coalesce(norm.rlike(sub.ID_PATTERN), F.lit(False)), "ok")
                      .otherwise("bad_format").alias("status"),
                      (~norm.eqNullSafe(F.col("raw_id"))).alias("changed"))


def customer_search(spark: SparkSession, src: str, search_texts: Sequence[str] = ("77", "a1", "-z", "%")) -> DataFrame:
    """Subscriber ids that contain each search text, ignoring case; every character stands for itself."""
    ids = read_table(spark, src, "telco_subscribers").select(
        sub.normalise_id(F.col("customerID")).alias("customer_id")).distinct()
    texts = F.array(*(F.lit(x) for x in dict.fromkeys(search_texts))).cast("array<string>")
    found = F.filter(texts, lambda x: F.contains(F.col("customer_id"), F.upper(x)))
    return ids.select(F.explode(found).alias("search_text"), "customer_id")


def churn_time_to_leave(spark: SparkSession, src: str) -> DataFrame:
    """When remaining subscribers are likely to leave, judged by how long others with their contract stayed."""
    rows = clean_subscribers(spark, src).select("customer_id", sub.decoded("Contract").alias("contract"), "tenure", "churn")
    curves = write_parquet(survival.survival_curves(rows, "contract", "tenure", "churn"),
                           f"{job_dir(spark, 'churn_time_to_leave', src)}/curves", ["contract", "month"])
    staying = join_groups(rows.where("churn = 0"), survival.as_array(curves, "contract"), ["contract"])
    curve, tenure = F.col("curve"), F.col("tenure")
    ahead = F.sequence(F.lit(1), F.greatest(F.size(curve) - 1 - tenure, F.lit(1)))
    half = F.get(F.filter(ahead, lambda k: survival.still_here(curve, tenure, k) <= 0.5 + 1e-9), F.lit(0))
    return staying.select("customer_id", "contract", "tenure", *[
        (1 - survival.still_here(curve, tenure, k)).alias(f"leave_{k}m") for k in (1, 3, 6)], half.alias("median_months_left"))


def _with_raw_dims(spark: SparkSession, src: str) -> DataFrame:
    """Feature rows joined to their raw Contract, InternetService and PaymentMethod."""
    raw = read_table(spark, src, "telco_subscribers").select(
        sub.normalise_id(F.col("customerID")).alias("customer_id"), "Contract", "InternetService",
        "PaymentMethod").distinct()
    return feature_frame(spark, src).join(raw, "customer_id", "left")


def churn_rate_by_segment(spark: SparkSession, src: str) -> DataFrame:
    rows = _with_raw_dims(spark, src)
    dims = [("overall", F.lit("all")), ("contract", F.col("Contract")),
            ("internet_service", F.col("InternetService")), ("payment_method", F.col("PaymentMethod")),
            ("tenure_band", sub.tenure_band(F.col("tenure"))),
            ("num_services", F.col("num_services").cast("string"))]
    long_form = rows.select("churn", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in dims])).alias("d"))
    agg = long_form.groupBy("d.dimension", "d.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("churn").cast("long").alias("churners"))
    return agg.select("dimension", "value", F.col("n").cast("long"), "churners",
                      (F.col("churners") / F.col("n")).alias("churn_rate"))


def churn_two_way_grid(spark: SparkSession, src: str) -> DataFrame:
    rows = _with_raw_dims(spark, src)
    grid = rows.groupBy(F.col("Contract").alias("contract")).pivot(
        "InternetService", ["DSL", "Fiber optic", "No"]).agg(F.avg("churn"))
    return grid.select("contract", F.col("DSL").alias("dsl"), F.col("Fiber optic").alias("fiber_optic"),
                       F.col("No").alias("no_internet"))


def subscriber_describe(spark: SparkSession, src: str) -> DataFrame:
    feats = feature_frame(spark, src)
    cols = ["tenure", "monthly_charges", "total_charges"]
    long_form = feats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(g).alias("grp"), F.col(c).cast("double").alias("v"))
        for c in cols for g, cond in [("all", None), ("churn", 1), ("stay", 0)]
    ])).alias("r"), "churn").select("r.*", "churn")
    long_form = long_form.where((F.col("grp") == "all") | ((F.col("grp") == "churn") & (F.col("churn") == 1))
                                | ((F.col("grp") == "stay") & (F.col("churn") == 0))).persist()
    keys = ["column_name", "grp"]
    q = quantile_row(long_form, "v", {"q25": 0.25, "median": 0.5, "q75": 0.75}, keys)
    stats = long_form.groupBy(*keys).agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                         F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                         F.max("v").alias("max"))
    return stats.join(q, keys, "left").select(*keys, F.col("count").cast("long"), "mean", "std", "min",
                                              "q25", "median", "q75", "max")


def charge_density_by_class(spark: SparkSession, src: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density (Scott bandwidth) of monthly charges per class.

    Rows are first counted per (class, charge), so the fixed 100-point grid
    is expanded against distinct charges only; the grid is broadcast.
    """
    feats = feature_frame(spark, src).select("churn", F.col("monthly_charges").alias("v"))
    rng = feats.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    bw = feats.groupBy("churn").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s")).withColumn(
        "h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    counts = feats.groupBy("churn", "v").agg(F.count(F.lit(1)).alias("_c"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point")).join(F.broadcast(rng), how="inner") \
        .withColumn("x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(points - 1))
    contrib = counts.join(bw, "churn").join(F.broadcast(grid.select("point", "x")), how="inner")
    k = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2) / (F.col("h") * F.sqrt(F.lit(2 * 3.141592653589793)))
    return contrib.groupBy("churn", "point", "x").agg((F.sum(F.col("_c") * k) / F.max("n")).alias("density")).select(
        F.col("churn").cast("int"), "point", "x", "density")


def _pearson(a: str, b: str) -> F.Column:
    num = F.covar_samp(a, b)
    return F.try_divide(num, F.stddev_samp(a) * F.stddev_samp(b))


def churn_feature_correlations(spark: SparkSession, src: str) -> DataFrame:
    cols = ["tenure", "monthly_charges", "total_charges", "num_services", "monthly_per_tenure",
            "total_charges_gap", "churn"]
    feats = feature_frame(spark, src).select(*[F.col(c).cast("double") for c in cols])
    aggs = [_pearson(a, b).alias(f"{a}__{b}") for a in cols for b in cols]
    wide = feats.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{a}__{b}").alias("r"))
        for a in cols for b in cols])).alias("x")).select("x.*")


def churn_target_correlations(spark: SparkSession, src: str) -> DataFrame:
    feats = feature_frame(spark, src).select(*[F.col(c).cast("double") for c in sub.FEATURES + ["churn"]])
    wide = feats.agg(*[_pearson(c, "churn").alias(c) for c in sub.FEATURES])
    long_form = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("r")) for c in sub.FEATURES])).alias("x")).select("x.*")
    ranked = ordered_scan(long_form.withColumn("_a", F.abs("r")),
                          [F.col("_a").desc_nulls_last(), F.col("feature").asc()])
    return ranked.select("feature", "r", F.col("_pos").cast("int").alias("abs_rank"))


# --- score log ---------------------------------------------------------------

def scored_rows(spark: SparkSession, src: str) -> DataFrame:
    """Score-log rows with score and outcome, exact repeats once; label = churned."""
    s = read_table(spark, src, "churn_scores")
    return s.where(F.col("score").isNotNull() & F.col("churned").isNotNull()).distinct() \
        .withColumn("label", F.col("churned"))


def latest_gbm_run(spark: SparkSession, src: str) -> DataFrame:
    s = read_table(spark, src, "churn_scores").where(
        (F.col("model_name") == "churn_gbm") & F.col("score").isNotNull()).distinct()
    latest = s.agg(F.max("scored_at").alias("_t"))
    return s.join(F.broadcast(latest), F.col("scored_at") == F.col("_t")).drop("_t")


def churn_model_comparison(spark: SparkSession, src: str) -> DataFrame:
    rows = scored_rows(spark, src).persist()
    base = rows.groupBy(*MODEL).agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("positives"),
                                    F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"))
    q = ev.auc_and_ap(rows, MODEL)
    return base.join(q, MODEL).select("model_name", F.col("n").cast("long"), "positives", "auc",
                                      "average_precision", "brier")


def churn_roc_points(spark: SparkSession, src: str) -> DataFrame:
    return ev.roc_points_at(scored_rows(spark, src), MODEL, [k / 10 for k in range(11)])


def churn_threshold_metrics(spark: SparkSession, src: str) -> DataFrame:
    return ev.confusion_at(scored_rows(spark, src), MODEL, 0.5)


def churn_cost_threshold(spark: SparkSession, src: str) -> DataFrame:
    return ev.cost_grid(scored_rows(spark, src), MODEL)


def _ranked(spark: SparkSession, src: str) -> DataFrame:
    return ev.ranked_by_score(scored_rows(spark, src), MODEL, ["customer_id", "scored_at"])


def churn_top_fraction_lift(spark: SparkSession, src: str, fraction: float = 0.2) -> DataFrame:
    ranked = _ranked(spark, src)
    ranked = ranked.withColumn("_top", F.greatest(F.lit(1), F.ceil(F.col("_n") * fraction)))
    agg = ranked.groupBy(*MODEL).agg(
        F.max("_top").alias("n_top"), F.max("_n").alias("_n"), F.sum("label").alias("_P"),
        F.sum(F.when(F.col("_pos") <= F.col("_top"), F.col("label")).otherwise(0)).alias("_hit"))
    base = F.col("_P") / F.col("_n")
    top = F.col("_hit") / F.col("n_top")
    return agg.select("model_name", F.col("n_top").cast("long"), top.alias("top_rate"), base.alias("base_rate"),
                      F.when(base > 0, top / base).alias("lift"),
                      F.when(F.col("_P") > 0, F.col("_hit") / F.col("_P")).alias("capture"))


def churn_rate_deciles(spark: SparkSession, src: str) -> DataFrame:
    return ev.rate_deciles(scored_rows(spark, src).persist(), MODEL)


def churn_gain_curve(spark: SparkSession, src: str) -> DataFrame:
    rows = ev.gain_rows(_ranked(spark, src), MODEL)
    return rows.select("model_name", "pct", "n_contact", "caught",
                       F.when(F.col("_P") > 0, F.col("caught") / F.col("_P")).alias("gain"))


def churn_contact_economics(spark: SparkSession, src: str, value_saved: float = 0.4 * 200,
                            contact_cost: float = 20.0) -> DataFrame:
    rows = ev.gain_rows(_ranked(spark, src), MODEL).withColumn(
        "net", (F.col("caught") * F.lit(value_saved) - F.lit(contact_cost) * F.col("n_contact")).cast("double"))
    flagged = ev.first_and_best(rows, MODEL, "net", "pct")
    return flagged.select("model_name", "pct", "n_contact", "caught", "net", "is_first_positive", "is_best")


def churn_reliability(spark: SparkSession, src: str) -> DataFrame:
    return ev.reliability(scored_rows(spark, src), MODEL)


def churn_ks_separation(spark: SparkSession, src: str) -> DataFrame:
    return ev.ks_separation(scored_rows(spark, src).persist(), MODEL)


def _psi_table(spark: SparkSession, src: str) -> DataFrame:
    s = read_table(spark, src, "churn_scores").where(F.col("score").isNotNull()).distinct().persist()
    first = s.groupBy(*MODEL).agg(F.min("scored_at").alias("_base_run"))
    base_rows = join_groups(s, first, MODEL).where(F.col("scored_at") == F.col("_base_run"))
    edges = ev.decile_edges(base_rows, MODEL).join(first, MODEL)
    return ev.psi_against(s, MODEL, "scored_at", edges)


def churn_score_psi(spark: SparkSession, src: str) -> DataFrame:
    psi = _psi_table(spark, src)
    status = F.when(F.col("psi") < 0.1, "stable").when(F.col("psi") < 0.2, "moderate").otherwise("significant")
    return psi.select("model_name", "scored_at", F.col("n").cast("long"), "psi", status.alias("status"))


def _joined_snapshot(spark: SparkSession, src: str, rows: DataFrame) -> DataFrame:
    raw = read_table(spark, src, "telco_subscribers").select(
        sub.normalise_id(F.col("customerID")).alias("_cid"), "Contract", "InternetService", "PaymentMethod",
        "gender", "SeniorCitizen", "MonthlyCharges").distinct()
    clean = clean_subscribers(spark, src).select(F.col("customer_id").alias("_cid"), "tenure",
                                                 "monthly_charges")
    snap = clean.join(raw.dropDuplicates(["_cid"]), "_cid", "inner")
    return rows.withColumn("_cid", sub.normalise_id(F.col("customer_id"))).join(snap, "_cid", "inner")


def churn_slice_metrics(spark: SparkSession, src: str, min_size: int = 20) -> DataFrame:
    rows = _joined_snapshot(spark, src, scored_rows(spark, src))
    dims = [("contract", F.col("Contract")), ("internet_service", F.col("InternetService")),
            ("payment_method", F.col("PaymentMethod")), ("tenure_band", sub.tenure_band(F.col("tenure")))]
    long_form = rows.select("model_name", "score", "label", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in dims])).alias("d")) \
        .select("model_name", "score", "label", "d.dimension", "d.value").persist()
    keys = ["model_name", "dimension", "value"]
    base = long_form.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("churn_rate"),
                                        F.avg("score").alias("mean_score"))
    big = base.where(F.col("n") >= min_size)
    sliced = long_form.withColumn("value", F.coalesce(F.col("value"), F.lit("\u0000null")))
    auc = ev.auc_and_ap(sliced, keys).select(*keys, "auc").withColumn(
        "value", F.when(F.col("value") == "\u0000null", F.lit(None).cast("string")).otherwise(F.col("value")))
    cond = [big[k].eqNullSafe(auc[k]) for k in keys]
    return big.join(auc, cond, "left").select(big["model_name"], big["dimension"], big["value"],
                                             F.col("n").cast("long"), "churn_rate", "mean_score", "auc")


def churn_error_cohorts(spark: SparkSession, src: str) -> DataFrame:
    rows = scored_rows(spark, src).where(F.col("model_name") == "churn_gbm")
    feats = feature_frame(spark, src).select(F.col("customer_id").alias("_cid"), "is_month_to_month",
                                             "is_fiber_optic", "is_electronic_check", "tenure", "monthly_charges")
    joined = rows.withColumn("_cid", sub.normalise_id(F.col("customer_id"))).join(feats, "_cid", "inner")
    cohort = F.explode(F.array(
        F.lit("all"),
        F.when((F.col("label") == 1) & (F.col("score") < 0.3), F.lit("missed")),
        F.when((F.col("label") == 0) & (F.col("score") > 0.7), F.lit("false_alarm"))))
    tagged = joined.select("*", cohort.alias("cohort")).where(F.col("cohort").isNotNull()).persist()
    med = quantile_row(tagged.withColumn("_t", F.col("tenure").cast("double")), "_t",
                       {"median_tenure": 0.5}, ["cohort"])
    agg = tagged.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"), F.avg("is_month_to_month").alias("share_month_to_month"),
        F.avg("is_fiber_optic").alias("share_fiber"), F.avg("is_electronic_check").alias("share_electronic_check"),
        F.avg("monthly_charges").alias("mean_monthly_charges"), F.avg("score").alias("mean_score"))
    names = spark.createDataFrame([("missed",), ("false_alarm",), ("all",)], "cohort string")
    out = names.join(agg, "cohort", "left").join(med, "cohort", "left")
    return out.select("cohort", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "share_month_to_month",
                      "share_fiber", "share_electronic_check", "median_tenure", "mean_monthly_charges",
                      "mean_score")


def churn_drift_alerts(spark: SparkSession, src: str) -> DataFrame:
    s = read_table(spark, src, "churn_scores").distinct()
    per = s.groupBy("model_name", "scored_at").agg(
        F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("score").isNotNull(), F.when(F.col("score") > 0.6, 1.0).otherwise(0.0))).alias("high_share"),
        F.avg(F.when(F.col("churned").isNotNull(), F.col("churned").cast("double"))).alias("churn_rate"),
        F.avg(F.when(F.col("churned").isNotNull() & F.col("score").isNotNull(),
                     F.pow(F.col("score") - F.col("churned"), 2))).alias("brier"))
    psi = _psi_table(spark, src).select("model_name", "scored_at", "psi")
    first = per.groupBy("model_name").agg(F.min_by(F.struct("mean_score", "high_share", "churn_rate", "brier"),
                                                   F.col("scored_at")).alias("b"))
    j = per.join(psi, ["model_name", "scored_at"], "left").join(first, "model_name")

    def flag(c):
        return F.coalesce(c, F.lit(False))

    return j.select(
        "model_name", "scored_at", "mean_score", "high_share", "churn_rate", "brier", "psi",
        flag(F.abs(F.col("mean_score") - F.col("b.mean_score")) * 100 > 3).alias("score_shift"),
        flag(F.abs(F.col("high_share") - F.col("b.high_share")) * 100 > 5).alias("risk_shift"),
        flag(F.abs(F.col("churn_rate") - F.col("b.churn_rate")) * 100 > 5).alias("outcome_shift"),
        flag(F.col("psi") > 0.1).alias("psi_warn"), flag(F.col("psi") > 0.2).alias("psi_alert"),
        flag(F.col("brier") - F.col("b.brier") > 0.02).alias("brier_alert"))


def churn_feature_drift(spark: SparkSession, src: str) -> DataFrame:
    """Features of each run's subscribers against those of the first run, whose bins are written."""
    scores = read_table(spark, src, "churn_scores")
    runs = scores.select("scored_at", sub.normalise_id(F.col("customer_id")).alias("customer_id")).distinct()
    rows = _joined_snapshot(spark, src, runs).select("scored_at", "tenure", "MonthlyCharges", "Contract", "PaymentMethod")
    first = scores.agg(F.min("scored_at").alias("first"))
    population = rows.join(F.broadcast(first), F.col("scored_at") == F.col("first"))
    baseline = write_parquet(drift.feature_baseline(population, ["tenure", "MonthlyCharges"], ["Contract", "PaymentMethod"]),
                             f"{job_dir(spark, 'churn_feature_drift', src)}/baseline")
    return drift.feature_drift(rows, "scored_at", baseline)


def score_group_disparity(spark: SparkSession, src: str) -> DataFrame:
    rows = _joined_snapshot(spark, src, latest_gbm_run(spark, src))
    long_form = rows.select("score", F.explode(F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
        F.struct(F.lit("senior").alias("dimension"), F.col("SeniorCitizen").cast("string").alias("value")))).alias("d"))
    agg = long_form.groupBy("d.dimension", "d.value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("score") > 0.4, 1.0).otherwise(0.0)).alias("intervention_rate"))
    return agg.select("dimension", "value", F.col("n").cast("long"), "mean_score", "intervention_rate")


def revenue_at_risk(spark: SparkSession, src: str) -> DataFrame:
    rows = _joined_snapshot(spark, src, latest_gbm_run(spark, src)).withColumn(
        "risk_tier", sub.risk_tier(F.col("score")))
    agg = rows.rollup("risk_tier", F.col("Contract").alias("contract")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("MonthlyCharges").alias("monthly_at_risk"),
        F.avg("score").alias("mean_score"), F.avg("tenure").alias("mean_tenure"))
    return agg.select("risk_tier", "contract", F.col("n").cast("long"), "monthly_at_risk", "mean_score",
                      F.col("mean_tenure").cast("double"))


def representative_subscribers(spark: SparkSession, src: str) -> DataFrame:
    rows = latest_gbm_run(spark, src).select("customer_id", "score").persist()
    q = quantile_row(rows, "score", {"p5": 0.05, "p45": 0.45, "p55": 0.55, "p95": 0.95})
    j = rows.join(F.broadcast(q), how="inner")
    picks = []
    for kind, cond, target in [("high", F.col("score") >= F.col("p95"), F.col("p95")),
                               ("middle", F.col("score").between(F.col("p45"), F.col("p55")),
                                (F.col("p45") + F.col("p55")) / 2),
                               ("low", F.col("score") <= F.col("p5"), F.col("p5"))]:
        c = j.where(cond).withColumn("target", target)
        best = c.agg(F.min_by(F.struct("customer_id", "score", "target"),
                              F.struct(F.abs(F.col("score") - F.col("target")), F.col("customer_id"))).alias("b"))
        picks.append(best.select(F.lit(kind).alias("kind"), "b.customer_id", "b.score", "b.target"))
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out

