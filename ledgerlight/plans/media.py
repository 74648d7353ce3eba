"""Media-mix jobs: reshaping and profiling weekly media tables, per-draw
decomposition, return on spend, parameter intervals and diagnostics, the
spend simulator and budget allocation, and the per-market model fit.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.operators import media as mm
from ledgerlight.session import checkpoint_dir, job_dir
from ledgerlight.sources.io import write_json, write_parquet
from ledgerlight.sources.tables import read_table

M = ["market"]
MC = ["market", "channel"]


def _weeks(spark: SparkSession, src: str) -> DataFrame:
    return mm.dedupe_weeks(read_table(spark, src, "media_weeks"))


def _draws(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "media_draws")


def media_channels_long(spark: SparkSession, src: str) -> DataFrame:
    w = _weeks(spark, src)
    return w.select("market", "date_week", "revenue", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c}_spend").alias("spend")) for c in mm.CHANNELS])).alias("c")
    ).select("market", "date_week", "c.channel", "c.spend", "revenue")


def media_trend_fourier(spark: SparkSession, src: str) -> DataFrame:
    g = mm.week_grid(_weeks(spark, src))
    i = F.col("i").cast("double")
    ang = 2 * np.pi * i / 52
    return g.select("market", "date_week", F.col("i").cast("int"),
                    (i / F.greatest(F.col("n") - 1, F.lit(1))).alias("t"),
                    F.sin(ang).alias("sin1"), F.cos(ang).alias("cos1"),
                    F.sin(2 * ang).alias("sin2"), F.cos(2 * ang).alias("cos2"), "present")


def _scaled(spark: SparkSession, src: str) -> DataFrame:
    return mm.scaled_spend(mm.grid_long(_weeks(spark, src)))


def media_adstock_saturation(spark: SparkSession, src: str) -> DataFrame:
    scaled = _scaled(spark, src)
    means = mm.posterior_means(_draws(spark, src))
    j = scaled.join(means, MC)
    a = mm.adstock(F.col("alpha"))
    return j.select("market", "date_week", "channel", "x", a.alias("adstock"),
                    mm.hill(a, F.col("lam")).alias("saturated"))


def _decomposition(spark: SparkSession, src: str) -> DataFrame:
    """Mean contribution of each channel per present week, and what they leave of the revenue as base."""
    per = mm.mean_contributions(_scaled(spark, src).persist(), _draws(spark, src))
    parts = per.groupBy("market", "date_week").agg(
        F.first("i").alias("i"), F.first("revenue").alias("revenue"), F.sum("contribution").alias("_media"),
        F.collect_list(F.struct(F.col("channel").alias("component"), "contribution")).alias("_channels"))
    base = F.struct(F.lit("base").alias("component"), (F.col("revenue") - F.col("_media")).alias("contribution"))
    return parts.select("market", "date_week", "i", "revenue", F.inline(F.concat("_channels", F.array(base))))


def media_decomposition(spark: SparkSession, src: str) -> DataFrame:
    return _decomposition(spark, src).select("market", "date_week", "component", "contribution")


def media_contribution_shares(spark: SparkSession, src: str) -> DataFrame:
    dec = _decomposition(spark, src).persist()
    revenue = dec.where(F.col("component") == "base").groupBy("market").agg(F.sum("revenue").alias("_rev"))
    tot = dec.groupBy("market", "component").agg(F.sum("contribution").alias("total"))
    media = tot.where(F.col("component") != "base").groupBy("market").agg(
        F.sum("total").alias("_media"),
        F.min_by("component", F.struct(-F.col("total"), F.col("component"))).alias("_top"))
    return (tot.join(revenue, "market").join(media, "market")
            .select("market", "component", "total", (F.col("total") / F.col("_rev")).alias("share"),
                    (F.col("_media") / F.col("_rev")).alias("media_share"),
                    (F.col("component") == F.col("_top")).alias("is_top")))


def media_parameter_hdi(spark: SparkSession, src: str) -> DataFrame:
    d = _draws(spark, src)
    keys = ["market", "param", "channel"]
    hdi = mm.hdi_bounds(d, keys, "value", [0.94, 0.95])
    means = d.groupBy(*keys).agg(F.avg("value").alias("mean"))
    cond = [hdi[k].eqNullSafe(means[k]) for k in keys]
    return hdi.join(means, cond).select(hdi["market"], hdi["param"], hdi["channel"], "prob", "mean", "hdi_low",
                                        "hdi_high")


def media_roas(spark: SparkSession, src: str) -> DataFrame:
    per_draw = mm.draw_contributions(_scaled(spark, src).persist(), _draws(spark, src)).withColumnsRenamed(
        {"contribution": "_c", "spend": "_s"})
    per_draw = per_draw.withColumn("roas", F.when(F.col("_s") > 0, F.col("_c") / F.col("_s")).otherwise(0.0)) \
        .persist()
    hdi = mm.hdi_bounds(per_draw, MC, "roas", [0.94])
    summary = per_draw.groupBy(*MC).agg(F.avg("roas").alias("roas_mean"), F.max("_s").alias("total_spend"),
                                        F.avg("_c").alias("contribution_mean"))
    return summary.join(hdi, MC).select("market", "channel", "roas_mean", F.col("hdi_low").alias("roas_low"),
                                        F.col("hdi_high").alias("roas_high"), "total_spend", "contribution_mean")


def media_decay_profile(spark: SparkSession, src: str) -> DataFrame:
    alpha = _draws(spark, src).where(F.col("param") == "alpha")
    hdi = mm.hdi_bounds(alpha, MC, "value", [0.94])
    mean = alpha.groupBy(*MC).agg(F.avg("value").alias("alpha_mean"))
    j = mean.join(hdi, MC)
    ks = F.sequence(F.lit(0), F.lit(mm.LAGS - 1))
    den = F.aggregate(ks, F.lit(0.0), lambda acc, k: acc + F.pow(F.col("alpha_mean"), k))
    weights = F.transform(ks, lambda k: F.pow(F.col("alpha_mean"), k) / den)
    return j.select("market", "channel", "alpha_mean", F.col("hdi_low").alias("alpha_low"),
                    F.col("hdi_high").alias("alpha_high"), weights.alias("weights"))


def _rhat_table(draws: DataFrame) -> DataFrame:
    keys = ["market", "param", "channel"]
    chain_keys = keys + ["chain"]
    # Bounded window: the draws of one chain of one parameter.
    w = Window.partitionBy(*chain_keys).orderBy("draw")
    ranked = draws.withColumn("_r", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*chain_keys)))
    ranked = ranked.withColumn("_L", F.floor(F.col("_n") / 2))
    half = (F.when(F.col("_r") <= F.col("_L"), F.lit(0))
            .when(F.col("_r") > F.col("_n") - F.col("_L"), F.lit(1)))
    halves = ranked.where(half.isNotNull()).groupBy(*chain_keys, half.alias("_h")).agg(
        F.avg("value").alias("_m"), F.var_samp("value").alias("_v"), F.max("_L").alias("_L"))
    per = halves.groupBy(*keys).agg(
        F.avg("_v").alias("W"), F.var_samp("_m").alias("_vm"), F.max("_L").alias("L"),
        F.count_distinct("chain").alias("n_chains"))
    b = F.col("L") * F.col("_vm")
    rhat = F.when(F.col("W") > 0, F.sqrt(((F.col("L") - 1) / F.col("L") * F.col("W") + b / F.col("L")) / F.col("W")))
    return per.select(*keys, F.col("n_chains").cast("int"), rhat.alias("rhat"))


def _ess_schema() -> T.StructType:
    return T.StructType([T.StructField("market", T.StringType()), T.StructField("param", T.StringType()),
                         T.StructField("channel", T.StringType()), T.StructField("ess_bulk", T.DoubleType()),
                         T.StructField("ess_tail", T.DoubleType())])


def _ess(chains: np.ndarray) -> float:
    """Effective sample size of an (m, n) draw matrix with Geyer's initial monotone sequence."""
    m, n = chains.shape
    if n < 4 or np.var(chains) == 0:
        return float("nan")
    centred = chains - chains.mean(axis=1, keepdims=True)
    size = 1 << int(np.ceil(np.log2(2 * n)))
    f = np.fft.rfft(centred, n=size, axis=1)
    acov = np.fft.irfft(f * np.conj(f), n=size, axis=1)[:, :n] / n
    chain_var = acov[:, 0] * n / (n - 1)
    w = chain_var.mean()
    var_plus = w * (n - 1) / n + (chains.mean(axis=1).var(ddof=1) if m > 1 else 0.0)
    rho = 1 - (w - acov.mean(axis=0)) / var_plus
    rho[0] = 1.0
    total, prev = 0.0, np.inf
    for t in range(0, n - 1, 2):
        pair = rho[t] + rho[t + 1]
        if pair < 0:
            break
        pair = min(pair, prev)
        prev = pair
        total += pair
    tau = -1 + 2 * total
    return float(m * n / max(tau, 1.0 / np.log10(m * n)))


def _normal_scores(x: np.ndarray) -> np.ndarray:
    """Rank-normalise with a rational inverse normal CDF (Acklam's approximation)."""
    ranks = pd.Series(x.ravel()).rank(method="average").to_numpy()
    p = (ranks - 3.0 / 8) / (ranks.size + 0.25)
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02, 1.383577518672690e+02,
         -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02, 6.680131188771972e+01,
         -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00, -2.549732539343734e+00,
         4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    z = np.empty_like(p)
    lo, hi = p < 0.02425, p > 1 - 0.02425
    mid = ~(lo | hi)
    q = np.sqrt(-2 * np.log(p[lo]))
    z[lo] = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
        ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    q = np.sqrt(-2 * np.log(1 - p[hi]))
    z[hi] = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
        ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    q = p[mid] - 0.5
    r = q * q
    z[mid] = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
        (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    return z.reshape(x.shape)


def _ess_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Bulk and tail ESS (rank-normalised split chains) of one parameter's draws.

    Draws are lined up by their order in each chain.  Of chains with more draws than
    the shortest, the middle ones are left out.
    """
    chains = [chain["value"].to_numpy() for _, chain in pdf.sort_values("draw").groupby("chain")]
    shortest = min(map(len, chains))
    half = shortest // 2
    split = np.vstack([part for x in chains for part in (x[:half], x[len(x) - half:])] if half >= 2
                      else [x[:shortest] for x in chains])
    bulk = _ess(_normal_scores(split))
    q05, q95 = np.quantile(split, [0.05, 0.95])
    tail = min(_ess((split <= q05).astype(float)), _ess((split >= q95).astype(float)))
    row = pdf.iloc[0]
    return pd.DataFrame([{"market": row["market"], "param": row["param"], "channel": row["channel"],
                          "ess_bulk": bulk, "ess_tail": tail}])


def media_draw_diagnostics(spark: SparkSession, src: str) -> DataFrame:
    """Split-chain R-hat per parameter and market pass flag; writes bulk and tail ESS."""
    draws = _draws(spark, src)
    ess = draws.groupBy("market", "param", "channel").applyInPandas(_ess_group, _ess_schema())
    write_parquet(ess, f"{job_dir(spark, 'media_draw_diagnostics', src)}/ess")
    r = _rhat_table(draws)
    worst = r.groupBy("market").agg(F.max("rhat").alias("market_max_rhat"))
    return r.join(worst, "market").select("market", "param", "channel", "n_chains", "rhat", "market_max_rhat",
                                          F.coalesce(F.col("market_max_rhat") < 1.05, F.lit(False)).alias("passes"))


def parameter_recovery(draws: DataFrame, truth: DataFrame) -> DataFrame:
    """Does the 95% interval of each fitted parameter cover its known value?

    Takes draws (market, param, channel, value) and truth (param, channel, true_value).
    """
    keys = ["market", "param", "channel"]
    known = draws.join(F.broadcast(truth), ["param", "channel"], "left_semi")
    means = known.groupBy(*keys).agg(F.avg("value").alias("mean"))
    j = mm.hdi_bounds(known, keys, "value", [0.95]).join(means, keys).join(F.broadcast(truth), ["param", "channel"])
    covered = F.col("true_value").between(F.col("hdi_low"), F.col("hdi_high"))
    out = j.select(*keys, "true_value", "mean", "hdi_low", "hdi_high", covered.alias("covered"))
    count = out.groupBy("market").agg(F.count_if("covered").alias("n_recovered"), F.count(F.lit(1)).alias("n_checked"))
    return out.join(count, "market")


def fit_replicates(spark: SparkSession, src: str) -> DataFrame:
    """The parameter replicates that ``media_mix_fit`` wrote for the tables of a folder."""
    return spark.read.parquet(f"{job_dir(spark, 'media_mix_fit', src)}/replicates")


def _betas(spark: SparkSession, src: str) -> DataFrame:
    """Effective betas, base and posterior means per market and channel, computed once for all their readers."""
    checkpoint_dir(spark)
    scaled = _scaled(spark, src).persist()
    draws = _draws(spark, src)
    train = mm.mean_contributions(scaled, draws).where(F.col("i") < mm.TRAIN_WEEKS).checkpoint()
    mean_c = train.groupBy(*MC).agg(F.avg("contribution").alias("mean_contribution"))
    base = train.groupBy("market", "date_week").agg((F.first("revenue") - F.sum("contribution")).alias("_b")) \
        .groupBy("market").agg(F.avg("_b").alias("base"))
    means = mm.posterior_means(draws)
    a = mm.adstock(F.col("alpha"))
    sat = scaled.where(F.col("present") & (F.col("i") < mm.TRAIN_WEEKS)).join(means, MC) \
        .groupBy(*MC).agg(F.avg(mm.hill(a, F.col("lam"))).alias("mean_saturated"),
                          F.avg("spend").alias("mean_spend"), F.max("max_spend").alias("max_spend"))
    return (mean_c.join(sat, MC).join(base, "market").join(means, MC)
            .select("market", "channel",
                    F.when(F.col("mean_saturated") != 0, F.col("mean_contribution") / F.col("mean_saturated"))
                    .alias("beta_eff"), "base", "alpha", "lam", "mean_spend", "max_spend", "mean_contribution")
            .checkpoint())


def media_effective_betas(spark: SparkSession, src: str) -> DataFrame:
    return _betas(spark, src).drop("mean_contribution")


def media_response_curves(spark: SparkSession, src: str, points: int = 50) -> DataFrame:
    return response_curves(_betas(spark, src), points)


def response_curves(b: DataFrame, points: int = 50) -> DataFrame:
    """Response of each channel from no spend to twice its maximum."""
    pts = b.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    j = b.join(F.broadcast(pts), how="inner")
    m = F.when(F.col("max_spend") > 0, F.col("max_spend")).otherwise(F.lit(1.0))
    spend = 2 * F.col("max_spend") * F.col("point") / F.lit(points - 1)
    s = spend / m
    return j.select("market", "channel", "point", spend.alias("spend"),
                    (F.coalesce(F.col("beta_eff"), F.lit(0.0)) * s / (s + F.col("lam"))).alias("response"),
                    F.col("mean_spend").alias("current_spend"))


def _plan_spend() -> dict[str, F.Column]:
    s = F.col("mean_spend")
    tv = F.col("channel") == "tv"
    search = F.col("channel") == "search"
    return {
        "current": s,
        "minus_20": s * 0.8,
        "plus_20": s * 1.2,
        "tv_to_search": F.when(tv, s * 0.8).when(search, s + F.col("_tv_cut")).otherwise(s),
    }


def media_score_spend_plans(spark: SparkSession, src: str) -> DataFrame:
    b = _betas(spark, src)
    tv_cut = b.where(F.col("channel") == "tv").select("market", (F.col("mean_spend") * 0.2).alias("_tv_cut"))
    b = b.join(tv_cut, "market", "left").withColumn("_tv_cut", F.coalesce("_tv_cut", F.lit(0.0)))
    plans = b.select("*", F.explode(F.array(*[F.struct(F.lit(n).alias("plan"), c.alias("spend"))
                                              for n, c in _plan_spend().items()])).alias("p"))
    m = F.when(F.col("max_spend") > 0, F.col("max_spend")).otherwise(F.lit(1.0))
    a = F.col("p.spend") / m / (1 - F.least(F.col("alpha"), F.lit(0.99)))
    sat = a / (a + F.col("lam"))
    scored = plans.select("market", "p.plan", "base", sat.alias("sat"),
                          (F.coalesce(F.col("beta_eff"), F.lit(0.0)) * sat).alias("resp"))
    agg = scored.groupBy("market", "plan").agg(
        (F.first("base") + F.sum("resp")).alias("revenue"),
        F.count_if(F.col("sat") > 0.8).cast("int").alias("n_high"),
        F.count_if((F.col("sat") > 0.6) & (F.col("sat") <= 0.8)).cast("int").alias("n_moderate"))
    cur = agg.where(F.col("plan") == "current").select("market", F.col("revenue").alias("_cur"))
    return agg.join(cur, "market").select(
        "market", "plan", "revenue", (F.col("revenue") - F.col("_cur")).alias("delta"),
        (100 * (F.col("revenue") - F.col("_cur")) / F.col("_cur")).alias("delta_pct"), "n_high", "n_moderate")


def _round_half_up(c: F.Column) -> F.Column:
    return F.floor(c + 0.5)


def rebalance(plans: DataFrame, channel: str = "tv", factor: float = 1.5) -> DataFrame:
    """Set one channel to round(factor * value) and offset the others in proportion.

    ``plans`` has (plan key columns..., channel, old_spend); others become
    round(old - d * old / others_total), floored at 0, or stay when the
    others total 0.
    """
    keys = [c for c in plans.columns if c not in ("channel", "old_spend")]
    target = plans.where(F.col("channel") == channel).select(
        *keys, (_round_half_up(F.col("old_spend") * factor) - F.col("old_spend")).alias("_d"))
    others = plans.where(F.col("channel") != channel).groupBy(*keys).agg(F.sum("old_spend").alias("_others"))
    j = plans.join(target, keys, "left").join(others, keys, "left")
    new = (F.when(F.col("channel") == channel, F.col("old_spend") + F.col("_d"))
           .when(F.coalesce(F.col("_others"), F.lit(0)) == 0, F.col("old_spend"))
           .otherwise(F.greatest(F.lit(0.0), _round_half_up(
               F.col("old_spend") - F.col("_d") * F.col("old_spend") / F.col("_others")))))
    return j.select(*keys, "channel", F.col("old_spend").cast("long"), new.cast("long").alias("new_spend"))


def media_plan_rebalance(spark: SparkSession, src: str) -> DataFrame:
    long_form = media_channels_long(spark, src)
    plans = long_form.groupBy("market", "channel").agg(
        _round_half_up(F.avg(F.coalesce(F.col("spend"), F.lit(0.0)))).alias("old_spend"))
    return rebalance(plans)


def _allocate(pdf: pd.DataFrame) -> pd.DataFrame:
    """Concave allocation for one market: water-filling on the marginal response."""
    budget = float(pdf["mean_spend"].fillna(0).sum())
    beta = pdf["beta_eff"].fillna(0).to_numpy(dtype=float)
    lam = pdf["lam"].to_numpy(dtype=float)
    m = pdf["max_spend"].to_numpy(dtype=float)
    m = np.where(m > 0, m, 1.0)
    active = beta > 0

    def spend_at(mu: float) -> np.ndarray:
        s = np.zeros_like(beta)
        s[active] = m[active] * np.maximum(np.sqrt(beta[active] * lam[active] / (m[active] * mu)) - lam[active], 0)
        return s

    if not active.any() or budget <= 0:
        opt = np.full_like(beta, budget / len(beta)) if budget > 0 else np.zeros_like(beta)
    else:
        lo, hi = 1e-300, float(np.max(beta[active] / (lam[active] * m[active]))) * 1.000001
        for _ in range(400):
            mid = np.sqrt(lo * hi) if lo > 0 else hi / 2
            if spend_at(mid).sum() > budget:
                lo = mid
            else:
                hi = mid
            if hi / lo - 1 < 1e-15:
                break
        opt = spend_at(hi)
        opt = opt * (budget / opt.sum()) if opt.sum() > 0 else opt
    x = opt / m
    response = np.where(active, beta * x / (x + lam), 0.0)
    return pd.DataFrame({"market": pdf["market"], "channel": pdf["channel"],
                         "current": pdf["mean_spend"].astype(float), "optimal": opt, "response": response})


def _allocation(b: DataFrame) -> DataFrame:
    schema = "market string, channel string, current double, optimal double, response double"
    return b.select("market", "channel", "beta_eff", "lam", "max_spend", "mean_spend") \
        .groupBy("market").applyInPandas(_allocate, schema)


def media_allocate_budget(spark: SparkSession, src: str) -> DataFrame:
    return _allocation(_betas(spark, src))


def media_allocation_advice(spark: SparkSession, src: str) -> DataFrame:
    return allocation_advice(_betas(spark, src))


def allocation_advice(b: DataFrame) -> DataFrame:
    """Whether to raise, lower or keep each channel's spend, by its best share of the budget."""
    j = _allocation(b).join(b.select("market", "channel", "mean_contribution"), MC)
    change = F.when(F.col("current") != 0, 100 * (F.col("optimal") - F.col("current")) / F.col("current"))
    action = (F.when((F.col("current") == 0) & (F.col("optimal") > 0), "increase")
              .when(change > 5, "increase").when(change < -5, "decrease").otherwise("maintain"))
    est = j.groupBy("market").agg(
        F.sum(F.when(F.col("current") > 0, F.col("mean_contribution") * F.sqrt(F.col("optimal") / F.col("current")))
              .otherwise(0.0)).alias("est_media"), F.sum("mean_contribution").alias("_mc"))
    return j.join(est, "market").select(
        "market", "channel", "current", "optimal", change.alias("change_pct"), action.alias("action"),
        "est_media", (100 * (F.col("est_media") / F.col("_mc") - 1)).alias("lift_pct"))


def media_seasonal_profile(spark: SparkSession, src: str) -> DataFrame:
    w = _weeks(spark, src)
    rev = w.groupBy("market", F.weekofyear("date_week").alias("period")).agg(
        F.avg("revenue").alias("value"), F.count(F.lit(1)).alias("n")).select(
        "market", F.lit("revenue_by_week").alias("kind"), F.col("period").cast("int"),
        F.lit(None).cast("string").alias("channel"), "value", F.col("n").cast("long"))
    long_form = media_channels_long(spark, src)
    spend = long_form.groupBy("market", F.quarter("date_week").alias("period"), "channel").agg(
        F.avg("spend").alias("value"), F.count("spend").alias("n")).select(
        "market", F.lit("spend_by_quarter").alias("kind"), F.col("period").cast("int"), "channel", "value",
        F.col("n").cast("long"))
    return rev.unionByName(spend)


def media_spend_trendline(spark: SparkSession, src: str) -> DataFrame:
    long_form = media_channels_long(spark, src).where(F.col("spend").isNotNull())
    agg = long_form.groupBy(*MC).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("spend").alias("_v"),
        F.regr_slope("revenue", "spend").alias("slope"), F.regr_intercept("revenue", "spend").alias("intercept"),
        F.try_divide(F.covar_samp("revenue", "spend"), F.stddev_samp("revenue") * F.stddev_samp("spend")).alias("r"))
    const = F.coalesce(F.col("_v") == 0, F.lit(True))
    return agg.select("market", "channel", F.col("n").cast("long"),
                      F.when(const, None).otherwise(F.col("slope")).alias("slope"),
                      F.when(const, None).otherwise(F.col("intercept")).alias("intercept"),
                      F.when(const, None).otherwise(F.col("r")).alias("r"))


def media_split_comparison(spark: SparkSession, src: str) -> DataFrame:
    w = _weeks(spark, src)
    g = mm.week_grid(w).select("market", "date_week", "i")
    cols = ["revenue"] + [f"{c}_spend" for c in mm.CHANNELS] + ["newsletter_sends", "competitor_index"]
    j = w.join(g, ["market", "date_week"]).withColumn("side", F.when(F.col("i") < mm.TRAIN_WEEKS, "train")
                                                      .otherwise("test"))
    long_form = j.select("market", "side", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("c")) \
        .select("market", "side", "c.column_name", "c.v")
    stats = long_form.groupBy("market", "column_name", "side").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    means = stats.groupBy("market", "column_name").agg(
        F.max(F.when(F.col("side") == "train", F.col("mean"))).alias("_tr"),
        F.max(F.when(F.col("side") == "test", F.col("mean"))).alias("_te"))
    return stats.join(means, ["market", "column_name"]).select(
        "market", "column_name", "side", "mean", "std", "min", "max",
        F.when(F.col("_tr") != 0, 100 * (F.col("_te") - F.col("_tr")) / F.col("_tr")).alias("pct_diff"))


# --- per-market model fit ------------------------------------------------------

_FIT_COLUMNS = ["market", "date_week", "i", "n", "present", "revenue", *[f"{c}_spend" for c in mm.CHANNELS],
                *mm.CONTROLS]
_ALPHAS = np.round(np.arange(0.0, 0.95, 0.05), 2)
_LAMS = np.array([0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.5, 2.0, 3.0])


def _adstock_np(x: np.ndarray, alpha: float) -> np.ndarray:
    w = alpha ** np.arange(mm.LAGS)
    w = w / w.sum()
    return np.convolve(x, w)[: len(x)]


def _saturated(x: np.ndarray) -> np.ndarray:
    """Carried-over and saturated spend for every pair of decay and half-saturation on the grid."""
    carried = np.column_stack([_adstock_np(x, alpha) for alpha in _ALPHAS])[:, :, None]
    return (carried / (carried + _LAMS)).reshape(len(x), -1)


def _nnls_media(X: np.ndarray, y: np.ndarray, ridge: float = 1e-6) -> np.ndarray:
    """Least squares with media coefficients (columns 1..5) held non-negative."""
    free = np.ones(X.shape[1], dtype=bool)
    for _ in range(len(mm.CHANNELS) + 1):
        Xa = X[:, free]
        coef_a = np.linalg.solve(Xa.T @ Xa + ridge * np.eye(Xa.shape[1]), Xa.T @ y)
        coef = np.zeros(X.shape[1])
        coef[free] = coef_a
        neg = [j for j in range(1, 1 + len(mm.CHANNELS)) if free[j] and coef[j] < 0]
        if not neg:
            return coef
        free[min(neg, key=lambda j: coef[j])] = False
    return coef


def _fit_rows(media: list[np.ndarray], squares: list[np.ndarray], ctrl: np.ndarray, y: np.ndarray, weight: np.ndarray,
              chosen: list[int], sweeps: int = 6) -> tuple[list[int], np.ndarray]:
    """Grid places of each channel's decay and half-saturation, and all coefficients, for weighted weeks.

    Channel by channel, the best place on the grid is the one whose column explains
    most of what the other channels and the controls leave over, with an effect
    that is not negative.  ``squares`` are the squared values of ``media``.
    """
    root = np.sqrt(weight)
    chosen, coef = list(chosen), np.ones(1 + len(media) + ctrl.shape[1])
    one = np.ones((len(y), 1))
    squares = [weight @ square for square in squares]
    for _ in range(sweeps):
        before = list(chosen)
        for j, grid in enumerate(media):
            others = [media[k][:, chosen[k]] for k in range(len(media)) if k != j and coef[1 + k] > 0]
            basis, _ = np.linalg.qr(np.column_stack([one, *others, ctrl]) * root[:, None])
            rest = root * y - basis @ (basis.T @ (root * y))
            # What a column adds to the basis follows from its products with it; the column itself is not worked out.
            products = (np.column_stack([basis, rest]) * root[:, None]).T @ grid
            size = squares[j] - (products[:-1]**2).sum(axis=0)
            gain = np.where(size > 1e-9, np.maximum(products[-1], 0.0)**2 / np.maximum(size, 1e-9), 0.0)
            chosen[j] = int(gain.argmax())
            X = np.column_stack([one, *(media[k][:, chosen[k]] for k in range(len(media))), ctrl])
            coef = _nnls_media(X * root[:, None], y * root)
        if chosen == before:
            break
    return chosen, coef


def _fit_market(pdf: pd.DataFrame, replicates: int = 100) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = pdf.sort_values("i").reset_index(drop=True)
    train = (pdf["i"] < mm.TRAIN_WEEKS).to_numpy()
    present = pdf["present"].to_numpy(dtype=bool)
    xs = {}
    for c in mm.CHANNELS:
        s = pdf[f"{c}_spend"].fillna(0).to_numpy(dtype=float)
        mx = s[train].max() if train.any() else 0.0
        xs[c] = s / (mx if mx > 0 else 1.0)
    ymax = pdf.loc[train & present, "revenue"].max()
    ymax = ymax if ymax and ymax > 0 else 1.0
    y = pdf["revenue"].fillna(0).to_numpy(dtype=float) / ymax
    n = int(pdf["n"].iloc[0])
    i = pdf["i"].to_numpy(dtype=float)
    ctrl_raw = np.column_stack([pdf[c].fillna(0).to_numpy(dtype=float) for c in mm.CONTROLS])
    mu = ctrl_raw[train].mean(axis=0)
    sd = ctrl_raw[train].std(axis=0)
    ctrl = (ctrl_raw - mu) / np.where(sd > 0, sd, 1.0)
    ang = 2 * np.pi * i / 52
    ctrl = np.column_stack([ctrl, i / max(n - 1, 1), np.sin(ang), np.cos(ang), np.sin(2 * ang), np.cos(2 * ang)])
    fit_rows = train & present

    media = [_saturated(xs[c]) for c in mm.CHANNELS]
    rows = [grid[fit_rows] for grid in media]
    squares = [grid**2 for grid in rows]
    k = int(fit_rows.sum())
    chosen, coef = _fit_rows(rows, squares, ctrl[fit_rows], y[fit_rows], np.ones(k), [0] * len(media))
    X = np.column_stack([np.ones(len(y)), *(grid[:, place] for grid, place in zip(media, chosen)), ctrl])
    pred = X @ coef * ymax
    hold = (~train) & present
    forecast = pd.DataFrame({"market": pdf["market"][hold], "date_week": pdf["date_week"][hold],
                             "revenue": pdf["revenue"][hold].astype(float), "predicted_revenue": pred[hold]})
    reps = []
    rng = np.random.default_rng(zlib.crc32(str(pdf["market"].iloc[0]).encode()))
    block = 8
    for rep in range(replicates):
        starts = rng.integers(0, max(k - block, 1), size=int(np.ceil(k / block)))
        idx = np.concatenate([np.arange(s, s + block) for s in starts])[:k] % k
        weight = np.bincount(idx, minlength=k).astype(float)
        places, cf = _fit_rows(rows, squares, ctrl[fit_rows], y[fit_rows], weight, chosen)
        for j, c in enumerate(mm.CHANNELS):
            reps.append((rep, "alpha", c, float(_ALPHAS[places[j] // len(_LAMS)])))
            reps.append((rep, "lam", c, float(_LAMS[places[j] % len(_LAMS)])))
            reps.append((rep, "beta", c, float(cf[1 + j])))
        reps.append((rep, "intercept", None, float(cf[0])))
    draws = pd.DataFrame(reps, columns=["replicate", "param", "channel", "value"])
    draws.insert(0, "market", pdf["market"].iloc[0])
    return forecast, draws


_FIT_SCHEMA = ("market string, kind string, date_week date, revenue double, predicted_revenue double, "
               "replicate int, param string, channel string, value double")


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    forecast, draws = _fit_market(pdf)
    forecast = forecast.assign(kind="forecast")
    draws = draws.assign(kind="replicate")
    return pd.concat([forecast, draws], ignore_index=True).reindex(
        columns=["market", "kind", "date_week", "revenue", "predicted_revenue", "replicate", "param", "channel",
                 "value"])


def media_mix_fit(spark: SparkSession, src: str) -> DataFrame:
    """Fit each market's adstock-saturation regression on its training weeks; forecast hold-out weeks.

    Each market's weekly series (a few hundred rows) is one pandas group;
    markets are fitted in parallel across the cluster.  Decay and
    half-saturation are searched per channel over a grid; the regression
    has non-negative media effects.  Block-bootstrap replicates, which search
    decay and half-saturation anew, are written as the model's draws.
    """
    out = job_dir(spark, "media_mix_fit", src)
    w = _weeks(spark, src)
    grid = mm.week_grid(w)
    full = grid.join(w, ["market", "date_week"], "left").select(*_FIT_COLUMNS)
    write_parquet(full.withColumn("side", F.when(F.col("i") < mm.TRAIN_WEEKS, "train").otherwise("test")),
                  f"{out}/split", ["market", "date_week"])
    # A market takes long to fit but has few bytes, by which Spark would put hundreds of them into one task.
    full = full.repartition(w.select("market").distinct().count() // 4 + spark.sparkContext.defaultParallelism, "market")
    # Written as it comes: sorting would fit every market twice, first to find the ranges.
    fitted = write_parquet(full.groupBy("market").applyInPandas(_fit_group, _FIT_SCHEMA), f"{out}/fit_output")
    write_parquet(fitted.where(F.col("kind") == "replicate").select("market", "replicate", "param", "channel",
                                                                   "value"), f"{out}/replicates")
    forecast = fitted.where(F.col("kind") == "forecast").select("market", "date_week", "revenue",
                                                               "predicted_revenue")
    err = F.abs(F.col("revenue") - F.col("predicted_revenue"))
    metrics = forecast.groupBy("market").agg(
        F.avg(err).alias("mae"), F.avg(F.when(F.col("revenue") != 0, err / F.abs(F.col("revenue")))).alias("_mape"),
        F.sum(F.pow(F.col("revenue") - F.col("predicted_revenue"), 2)).alias("_sse"),
        F.var_pop("revenue").alias("_var"), F.count(F.lit(1)).alias("_n"))
    metrics = metrics.select("market", "mae", (100 * F.col("_mape")).alias("mape"),
                             F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("_n")))
                             .otherwise(0.0).alias("r2"))
    write_parquet(metrics, f"{out}/metrics", ["market"])
    return forecast


def media_results_export(spark: SparkSession, src: str) -> DataFrame:
    """Nested result documents per market, written as JSON lines and returned."""
    out = job_dir(spark, "media_results_export", src)
    betas = _betas(spark, src)
    docs = {
        "decomposition": media_decomposition(spark, src).groupBy("market").agg(F.sort_array(F.collect_list(
            F.struct("date_week", "component", "contribution"))).alias("doc")),
        "roas": media_roas(spark, src).groupBy("market").agg(F.sort_array(F.collect_list(
            F.struct("channel", "roas_mean", "roas_low", "roas_high", "total_spend", "contribution_mean"))).alias("doc")),
        "response_curves": response_curves(betas).groupBy("market").agg(F.sort_array(F.collect_list(
            F.struct("channel", "point", "spend", "response", "current_spend"))).alias("doc")),
        "adstock": media_decay_profile(spark, src).groupBy("market").agg(F.sort_array(F.collect_list(
            F.struct("channel", "alpha_mean", "alpha_low", "alpha_high", "weights"))).alias("doc")),
        "simulator_params": betas.groupBy("market").agg(F.sort_array(F.collect_list(
            F.struct("channel", "beta_eff", "base", "alpha", "lam", "mean_spend", "max_spend"))).alias("doc")),
        "optimal_allocation": allocation_advice(betas).groupBy("market").agg(F.sort_array(
            F.collect_list(F.struct("channel", "current", "optimal", "change_pct", "action", "est_media",
                                    "lift_pct"))).alias("doc")),
    }
    parts = [d.select("market", F.lit(name).alias("document"), F.to_json("doc", {"ignoreNullFields": "false"}).alias("body"))
             for name, d in docs.items()]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    written = write_json(table, f"{out}/documents", ["market", "document"])
    return written


def parse_document(body: str) -> list:
    """Decode one exported document body."""
    return json.loads(body)
