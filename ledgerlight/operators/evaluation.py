"""Evaluation of binary scores: ranking quality, calibration, lift and cost.

Most metrics share one table: positives and negatives per distinct score
within each group (model, slice, ...), prefix-summed in score order by
the distributed ordered scan.  That table has one row per distinct score,
so AUC, average precision, ROC points and KS come from a single
aggregation of it instead of one pass per threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import join_groups, ordered_scan, with_group_size
from ledgerlight.functions.quantiles import count_edges_below, exact_quantiles, quantile_row


def score_table(df: DataFrame, group_by: Sequence[str], score: str = "score", label: str = "label",
                descending: bool = False) -> DataFrame:
    """Per group and distinct score: pos, neg and inclusive running sums in score order."""
    group_by = list(group_by)
    counts = df.groupBy(*group_by, score).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        F.sum(1 - F.col(label)).cast("long").alias("neg"))
    order = [F.col(score).desc()] if descending else [F.col(score).asc()]
    return ordered_scan(counts, order, group_by, cumsum=["pos", "neg"]).drop("_pos")


def auc_and_ap(df: DataFrame, group_by: Sequence[str], score: str = "score",
               label: str = "label") -> DataFrame:
    """ROC AUC (ties count half) and average precision per group."""
    group_by = list(group_by)
    asc = score_table(df, group_by, score, label)
    auc = asc.groupBy(*group_by).agg(
        F.sum(F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    auc = auc.select(*group_by, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                       F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc"))
    desc = score_table(df, group_by, score, label, descending=True)
    totals = desc.groupBy(*group_by).agg(F.sum("pos").alias("_P"))
    ap = desc.join(totals, group_by, "inner")
    ap = ap.groupBy(*group_by).agg(
        F.sum(F.try_divide("pos", "_P") * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))))
        .alias("_ap"), F.max("_P").alias("_P"))
    ap = ap.select(*group_by, F.when(F.col("_P") > 0, F.col("_ap")).alias("average_precision"))
    return auc.join(ap, group_by, "full")


def roc_points_at(df: DataFrame, group_by: Sequence[str], grid: Sequence[float], score: str = "score",
                  label: str = "label") -> DataFrame:
    """TPR interpolated at fixed FPR values, from the descending score table.

    Points are (0, 0) and (FPR, TPR) per distinct score; at an FPR shared
    by several points the highest TPR is used.
    """
    group_by = list(group_by)
    desc = score_table(df, group_by, score, label, descending=True)
    tot = desc.groupBy(*group_by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    pts = desc.join(tot, group_by).where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *group_by, (F.col("cum_neg") / F.col("_N")).alias("fpr"), (F.col("cum_pos") / F.col("_P")).alias("tpr"))
    origin = tot.where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *group_by, F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    pts = pts.unionByName(origin)
    aggs = []
    for i, g in enumerate(grid):
        g = F.lit(float(g))
        aggs += [
            F.max(F.when(F.col("fpr") == g, F.col("tpr"))).alias(f"eq{i}"),
            F.max_by(F.struct("fpr", "tpr"), F.when(F.col("fpr") < g, F.struct("fpr", "tpr"))).alias(f"lo{i}"),
            F.min_by(F.struct("fpr", "tpr"), F.when(F.col("fpr") > g, F.struct("fpr", F.col("tpr")))).alias(f"hi{i}"),
        ]
    wide = pts.groupBy(*group_by).agg(*aggs)
    rows = []
    for i, g in enumerate(grid):
        lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        interp = lo["tpr"] + (F.lit(float(g)) - lo["fpr"]) * (hi["tpr"] - lo["tpr"]) / (hi["fpr"] - lo["fpr"])
        tpr = F.coalesce(F.col(f"eq{i}"), F.when(hi.isNull(), lo["tpr"]).otherwise(interp))
        rows.append(F.struct(F.lit(float(g)).alias("fpr"), tpr.alias("tpr")))
    return wide.select(*group_by, F.explode(F.array(*rows)).alias("r")).select(*group_by, "r.fpr", "r.tpr")


def confusion_at(df: DataFrame, group_by: Sequence[str], threshold: float, score: str = "score",
                 label: str = "label") -> DataFrame:
    """tp, fp, tn, fn, precision, recall and F1 when flagging score >= threshold."""
    flag = F.col(score) >= threshold
    y = F.col(label) == 1
    agg = df.groupBy(*group_by).agg(
        F.count_if(flag & y).alias("tp"), F.count_if(flag & ~y).alias("fp"),
        F.count_if(~flag & ~y).alias("tn"), F.count_if(~flag & y).alias("fn"))
    return agg.select(*group_by, *[F.col(c).cast("long") for c in ("tp", "fp", "tn", "fn")],
                      *_prf(F.col("tp"), F.col("fp"), F.col("fn")))


def _prf(tp, fp, fn):
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0)).cast("double")
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0)).cast("double")
    f1 = F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)).cast("double")
    return precision.alias("precision"), recall.alias("recall"), f1.alias("f1")


def threshold_index(score: F.Column, steps: int = 100) -> F.Column:
    """Largest k with k / steps <= score, exact in floating point."""
    k0 = F.floor(score * steps)
    return (F.when((k0 + 1) / F.lit(float(steps)) <= score, k0 + 1)
            .when(k0 / F.lit(float(steps)) > score, k0 - 1).otherwise(k0)).cast("int")


def cost_grid(df: DataFrame, group_by: Sequence[str], lo: int = 10, hi: int = 90, fn_cost: int = 200,
              fp_cost: int = 20, score: str = "score", label: str = "label") -> DataFrame:
    """Cost and F1 at thresholds k / 100, k = lo..hi, with the cheapest marked."""
    group_by = list(group_by)
    spark = df.sparkSession
    k = F.least(F.greatest(threshold_index(F.col(score)), F.lit(lo - 1)), F.lit(hi))
    per = df.groupBy(*group_by, k.alias("_k")).agg(F.sum(label).alias("_p"), F.sum(1 - F.col(label)).alias("_q"))
    ks = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("k"))
    keys = per.select(*group_by).distinct()
    grid = keys.join(F.broadcast(ks), how="inner")
    # score >= k/100 exactly when the score's threshold index is >= k.
    joined = grid.join(per, group_by, "left") if group_by else grid.join(per, how="left")
    agg = joined.groupBy(*group_by, "k").agg(
        F.coalesce(F.sum(F.when(F.col("_k") >= F.col("k"), F.col("_p"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(F.col("_k") >= F.col("k"), F.col("_q"))), F.lit(0)).alias("fp"),
        F.coalesce(F.sum(F.when(F.col("_k") < F.col("k"), F.col("_p"))), F.lit(0)).alias("fn"),
        F.coalesce(F.sum("_p"), F.lit(0)).alias("_P"))
    cost = (fn_cost * F.col("fn") + fp_cost * F.col("fp")).cast("long")
    out = agg.select(*group_by, (F.col("k") / F.lit(100.0)).alias("threshold"),
                     F.col("fn").cast("long"), F.col("fp").cast("long"), cost.alias("cost"),
                     F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")),
                                F.lit(0.0)).cast("double").alias("f1"),
                     (fn_cost * F.col("_P") - cost).cast("long").alias("saving"), "k")
    best = out.groupBy(*group_by).agg(F.min_by("k", F.struct("cost", "k")).alias("_best"))
    res = out.join(best, group_by) if group_by else out.join(F.broadcast(best), how="inner")
    return res.withColumn("is_best", F.col("k") == F.col("_best")).drop("k", "_best")


def ranked_by_score(df: DataFrame, group_by: Sequence[str], tie: Sequence[str], score: str = "score",
                    label: str = "label") -> DataFrame:
    """Rows in descending score order (ties by ``tie``) with rank, running positives and n."""
    group_by = list(group_by)
    scanned = ordered_scan(df.select(*group_by, score, label, *tie),
                           [F.col(score).desc(), *[F.col(t).asc() for t in tie]], group_by, cumsum=[label])
    return with_group_size(scanned, group_by, "_n")


def decile_edges(df: DataFrame, group_by: Sequence[str], score: str = "score") -> DataFrame:
    """Inner edges (10th..90th percentiles) per group as an array column ``edges``."""
    probs = [i / 10 for i in range(1, 10)]
    q = exact_quantiles(df, score, probs, group_by)
    return q.groupBy(*group_by).agg(F.array_sort(F.collect_list(F.struct("p", F.col(score).alias("v"))))
                                    .alias("_e")).select(*group_by, F.col("_e.v").alias("edges"))


def rate_deciles(df: DataFrame, group_by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    group_by = list(group_by)
    edges = decile_edges(df, group_by, score)
    tagged = join_groups(df, edges, group_by).withColumn(
        "decile", (F.size(F.array_distinct("edges")) + 1 - count_edges_below(F.col(score), F.col("edges")))
        .cast("int"))
    rate = df.groupBy(*group_by).agg(F.avg(label).alias("_rate"))
    per = tagged.groupBy(*group_by, "decile").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("positives"), F.avg(score).alias("mean_score"))
    return per.join(rate, group_by).select(
        *group_by, "decile", F.col("n").cast("long"), "positives",
        (F.col("positives") / F.col("n")).alias("churn_rate"),
        F.when(F.col("_rate") > 0, (F.col("positives") / F.col("n")) / F.col("_rate")).alias("lift"),
        "mean_score")


def reliability(df: DataFrame, group_by: Sequence[str], bins: int = 10, score: str = "score",
                label: str = "label") -> DataFrame:
    group_by = list(group_by)
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    per = df.groupBy(*group_by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"), F.avg(label).alias("churn_rate"))
    tot = per.groupBy(*group_by).agg(F.sum("n").alias("_N"))
    with_tot = per.join(tot, group_by)
    ece = with_tot.groupBy(*group_by).agg(
        F.sum(F.col("n") / F.col("_N") * F.abs(F.col("mean_score") - F.col("churn_rate"))).alias("ece"))
    return per.join(ece, group_by).select(*group_by, "bin", F.col("n").cast("long"), "mean_score",
                                          F.col("churn_rate").cast("double"), "ece")


def ks_separation(df: DataFrame, group_by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Two-sample KS statistic between classes, location and asymptotic p-value.

    The alternating series of the p-value converges slowly for a small statistic; below 1 its equal in
    terms of the inverse is summed. Twenty terms are exact to double precision on either side.
    """
    group_by = list(group_by)
    asc = score_table(df, group_by, score, label)
    tot = asc.groupBy(*group_by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    gaps = asc.join(tot, group_by).where((F.col("_P") > 0) & (F.col("_N") > 0)).withColumn(
        "_d", F.abs(F.col("cum_pos") / F.col("_P") - F.col("cum_neg") / F.col("_N")))
    best = gaps.groupBy(*group_by).agg(F.max("_d").alias("ks"))
    at = gaps.join(best, group_by).where(F.col("_d") >= F.col("ks") - 1e-12).groupBy(*group_by) \
        .agg(F.min(score).alias("ks_at"), F.max("ks").alias("ks"), F.max("_P").alias("_P"), F.max("_N").alias("_N"))
    means = df.groupBy(*group_by).agg(F.avg(F.when(F.col(label) == 1, F.col(score))).alias("mean_pos"),
                                      F.avg(F.when(F.col(label) == 0, F.col(score))).alias("mean_neg"))
    lam = F.sqrt(F.col("_P") * F.col("_N") / (F.col("_P") + F.col("_N"))) * F.col("ks")
    terms = F.sequence(F.lit(1), F.lit(20))
    large = 2 * F.aggregate(terms, F.lit(0.0),
                            lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(-2.0 * j * j * lam * lam))
    small = 1 - math.sqrt(2 * math.pi) / lam * F.aggregate(
        terms, F.lit(0.0), lambda acc, j: acc + F.exp(-F.pow((2 * j - 1) * math.pi / lam, F.lit(2.0)) / 8))
    p = F.when(F.col("ks") == 0, F.lit(1.0)).when(lam < 1, small).otherwise(F.greatest(F.lit(0.0), large))
    return at.join(means, group_by).select(*group_by, "ks", "ks_at", "mean_pos", "mean_neg", p.alias("p_value"))


def psi_against(df: DataFrame, group_by: Sequence[str], run: str, baseline_edges: DataFrame,
                score: str = "score", eps: float = 1e-8) -> DataFrame:
    """PSI of each run against baseline shares, bins = count of edges <= score (0..9)."""
    group_by = list(group_by)
    tagged = join_groups(df, baseline_edges, group_by).withColumn(
        "_bin", F.size(F.filter(F.col("edges"), lambda e: e <= F.col(score))))
    shares = tagged.groupBy(*group_by, run, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    runs = shares.groupBy(*group_by, run).agg(F.sum("_c").alias("_n"))
    shares = shares.join(runs, [*group_by, run]).withColumn("_share", F.col("_c") / F.col("_n"))
    base = shares.join(baseline_edges.select(*group_by, "_base_run"), group_by) \
        .where(F.col(run) == F.col("_base_run")).select(*group_by, "_bin", F.col("_share").alias("_b"))
    bins = df.sparkSession.range(0, 10).select(F.col("id").cast("int").alias("_bin"))
    grid = runs.join(F.broadcast(bins), how="inner")
    full = (grid.join(shares.select(*group_by, run, "_bin", "_share"), [*group_by, run, "_bin"], "left")
            .join(base, [*group_by, "_bin"], "left")
            .select(*group_by, run, "_n", F.coalesce("_share", F.lit(0.0)).alias("c"),
                    F.coalesce("_b", F.lit(0.0)).alias("b")))
    return full.groupBy(*group_by, run).agg(
        F.max("_n").alias("n"),
        F.sum((F.col("c") - F.col("b")) * F.log((F.col("c") + eps) / (F.col("b") + eps))).alias("psi"))


def gain_rows(ranked: DataFrame, group_by: Sequence[str], label: str = "label") -> DataFrame:
    """Per group and pct 1..100: n_contact = floor(n * pct / 100) and positives caught."""
    group_by = list(group_by)
    spark = ranked.sparkSession
    pcts = spark.range(1, 101).select(F.col("id").cast("int").alias("pct"))
    sizes = ranked.groupBy(*group_by).agg(F.max("_n").alias("_n"), F.sum(label).alias("_P"))
    want = sizes.join(F.broadcast(pcts), how="inner").withColumn(
        "n_contact", F.floor(F.col("_n") * F.col("pct") / 100).cast("long"))
    hits = ranked.select(*group_by, F.col("_pos").alias("n_contact"), F.col(f"cum_{label}").alias("_caught"))
    joined = want.join(hits, [*group_by, "n_contact"], "left")
    return joined.select(*group_by, "pct", "n_contact", F.coalesce("_caught", F.lit(0)).cast("long").alias("caught"),
                         "_P", "_n")


def first_and_best(df: DataFrame, group_by: Sequence[str], value: str, order: str) -> DataFrame:
    """Flag the lowest ``order`` with value >= 0 and the one with the greatest value (ties lowest)."""
    group_by = list(group_by)
    stats = df.groupBy(*group_by).agg(
        F.min(F.when(F.col(value) >= 0, F.col(order))).alias("_first"),
        F.max_by(F.col(order), F.struct(F.col(value), -F.col(order))).alias("_best"))
    out = df.join(stats, group_by)
    return out.withColumn("is_first_positive", F.coalesce(F.col(order) == F.col("_first"), F.lit(False))) \
        .withColumn("is_best", F.col(order) == F.col("_best")).drop("_first", "_best")


def quantile_reliability(rows: DataFrame, score: str, label: str, bins: int = 10) -> DataFrame:
    """Mean prediction against observed rate in equal-count bins, with the calibration error and Brier score.

    Equal quantiles are merged, so equal scores share a bin; bins are numbered from the lowest score.
    """
    rows = rows.select(F.col(score).alias("_score"), F.col(label).alias("_label"))
    names = {f"_edge{k}": k / bins for k in range(bins + 1)}
    edges = F.broadcast(quantile_row(rows, "_score", names))
    raw = F.greatest(F.lit(1), count_edges_below(F.col("_score"), F.array(*names)))
    per = rows.join(edges, how="inner").groupBy(raw.alias("_raw")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_score").alias("mean_p"), F.avg("_label").alias("open_rate"),
        F.sum(F.pow(F.col("_score") - F.col("_label"), 2)).alias("_squares"))
    # One row per bin.
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    return per.select(
        F.row_number().over(Window.orderBy("_raw")).alias("bin"), "n", "mean_p", "open_rate",
        (F.sum(F.col("n") * F.abs(F.col("mean_p") - F.col("open_rate"))).over(everything) / total).alias("ece"),
        (F.sum("_squares").over(everything) / total).alias("brier"))
