"""Media-mix building blocks: weekly grid, adstock, saturation and draws.

Every operator is keyed by ``market`` so many markets run in one job.
Per-market series are short (one row per week), so windows partitioned
by (market, channel) hold a bounded number of rows.  Every week meets every
draw of its channel in a matrix inside a task, never in a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ledgerlight.functions.ordered import rank_within

CHANNELS = ["tv", "ooh", "print", "facebook", "search"]
CONTROLS = ["newsletter_sends", "competitor_index", "event_flag"]
TRAIN_WEEKS = 156
LAGS = 8
DRAWS_AT_ONCE = 2000


def dedupe_weeks(weeks: DataFrame) -> DataFrame:
    """One row per (market, date_week); repeats are exact copies."""
    return weeks.dropDuplicates(["market", "date_week"])


def week_grid(weeks: DataFrame) -> DataFrame:
    """Every Monday from each market's first to last week, with i, n and presence."""
    span = weeks.groupBy("market").agg(F.min("date_week").alias("_first"), F.max("date_week").alias("_last"))
    grid = span.select("market", "_first", F.explode(
        F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 7 DAYS"))).alias("date_week"))
    grid = grid.withColumn("i", (F.datediff("date_week", "_first") / 7).cast("int"))
    n = span.select("market", ((F.datediff("_last", "_first") / 7).cast("int") + 1).alias("n"))
    present = weeks.select("market", "date_week", F.lit(True).alias("present"))
    return (grid.join(n, "market").join(present, ["market", "date_week"], "left")
            .select("market", "date_week", "i", "n", F.coalesce("present", F.lit(False)).alias("present")))


def grid_long(weeks: DataFrame) -> DataFrame:
    """Grid weeks x channels with raw spend (missing and null as 0) and revenue."""
    weeks = dedupe_weeks(weeks)
    grid = week_grid(weeks)
    full = grid.join(weeks, ["market", "date_week"], "left")
    return full.select("market", "date_week", "i", "n", "present", "revenue", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.coalesce(F.col(f"{c}_spend"), F.lit(0.0)).alias("spend"))
        for c in CHANNELS])).alias("c")).select("market", "date_week", "i", "n", "present", "revenue",
                                                 "c.channel", "c.spend")


def scaled_spend(long_form: DataFrame) -> DataFrame:
    """x = spend / training maximum of the channel (1 when not positive), with the lag array."""
    maxes = long_form.where(F.col("i") < TRAIN_WEEKS).groupBy("market", "channel").agg(
        F.max("spend").alias("max_spend"))
    scaled = long_form.join(maxes, ["market", "channel"]).withColumn(
        "x", F.col("spend") / F.when(F.col("max_spend") > 0, F.col("max_spend")).otherwise(F.lit(1.0)))
    # Bounded window: one market-channel series of weekly rows.
    w = Window.partitionBy("market", "channel").orderBy("i")
    return scaled.withColumns({f"lag{k}": F.lag("x", k, 0.0).over(w) for k in range(LAGS)})


def adstock(alpha: F.Column) -> F.Column:
    """sum alpha^i x(w - i) / sum alpha^i over the 8 lags, for rows carrying lag0..lag7."""
    den = sum((F.pow(alpha, j) for j in range(1, LAGS)), F.lit(1.0))
    return sum((F.pow(alpha, k) * F.col(f"lag{k}") for k in range(1, LAGS)), F.col("lag0")) / den


def hill(a: F.Column, lam: F.Column) -> F.Column:
    return a / (a + lam)


def draws_wide(draws: DataFrame) -> DataFrame:
    """Per (market, chain, draw, channel): alpha, lam and beta side by side."""
    ch = draws.where(F.col("channel").isNotNull())
    return ch.groupBy("market", "chain", "draw", "channel").agg(
        F.max(F.when(F.col("param") == "alpha", F.col("value"))).alias("alpha"),
        F.max(F.when(F.col("param") == "lam", F.col("value"))).alias("lam"),
        F.max(F.when(F.col("param") == "beta", F.col("value"))).alias("beta"))


def posterior_means(draws: DataFrame) -> DataFrame:
    """Mean alpha, lam and beta per (market, channel) over all chains and draws."""
    ch = draws.where(F.col("channel").isNotNull())
    return ch.groupBy("market", "channel").agg(
        F.avg(F.when(F.col("param") == "alpha", F.col("value"))).alias("alpha"),
        F.avg(F.when(F.col("param") == "lam", F.col("value"))).alias("lam"),
        F.avg(F.when(F.col("param") == "beta", F.col("value"))).alias("beta"))


def revenue_max(long_form: DataFrame) -> DataFrame:
    return long_form.where(F.col("i") < TRAIN_WEEKS).groupBy("market").agg(F.max("revenue").alias("ymax"))


def _contributions(weeks: pd.DataFrame, draws: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
    """Contribution of every week (row) under every draw (column) of one channel, some draws at a time."""
    lags = weeks[[f"lag{k}" for k in range(LAGS)]].to_numpy(dtype=float)
    ymax = weeks["ymax"].to_numpy(dtype=float)[:, None]
    alpha, lam, beta = (draws[c].to_numpy(dtype=float) for c in ("alpha", "lam", "beta"))
    for start in range(0, len(draws), DRAWS_AT_ONCE):
        part = slice(start, start + DRAWS_AT_ONCE)
        powers = alpha[part] ** np.arange(LAGS)[:, None]
        carried = np.einsum("wk,kd->wd", lags, powers / powers.sum(axis=0))
        yield part, ymax * beta[part] * hill(carried, lam[part])


def _week_means(weeks: pd.DataFrame, draws: pd.DataFrame) -> pd.DataFrame:
    total, known = np.zeros(len(weeks)), np.zeros(len(weeks))
    for _, values in _contributions(weeks, draws):
        total += np.nansum(values, axis=1)
        known += np.isfinite(values).sum(axis=1)
    means = np.divide(total, known, out=np.full(len(weeks), np.nan), where=known > 0)
    found = weeks[["market", "date_week", "i", "channel", "revenue"]].assign(contribution=means)
    return found if len(draws) else found.head(0)


def _draw_sums(weeks: pd.DataFrame, draws: pd.DataFrame) -> pd.DataFrame:
    total = np.full(len(draws), np.nan)
    for part, values in _contributions(weeks, draws):
        total[part] = np.where(np.isfinite(values).any(axis=0), np.nansum(values, axis=0), np.nan)
    found = draws[["market", "channel", "chain", "draw"]].assign(contribution=total, spend=weeks["spend"].sum())
    return found if len(weeks) else found.head(0)


def _by_channel(scaled: DataFrame, draws: DataFrame) -> PandasCogroupedOps:
    """The weeks with revenue and the draws of each market's channels, side by side.

    A channel's weeks and draws are few, but their product is by far the largest
    table of a media model, so it only exists within a task.
    """
    present = scaled.where(F.col("present")).join(revenue_max(scaled), "market")
    keys = ["market", "channel"]
    return present.groupBy(*keys).cogroup(draws_wide(draws).groupBy(*keys))


def mean_contributions(scaled: DataFrame, draws: DataFrame) -> DataFrame:
    """Contribution per (market, week, channel), averaged over all draws, on weeks with revenue present."""
    return _by_channel(scaled, draws).applyInPandas(
        _week_means, "market string, date_week date, i int, channel string, revenue double, contribution double")


def draw_contributions(scaled: DataFrame, draws: DataFrame) -> DataFrame:
    """Contribution and spend per (market, channel, chain, draw), added up over the weeks with revenue present."""
    return _by_channel(scaled, draws).applyInPandas(
        _draw_sums, "market string, channel string, chain int, draw int, contribution double, spend double")


def hdi_bounds(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Narrowest interval holding p of the sorted values per group: [v_i, v_(i+k)], k = floor(p n)."""
    base = df.select(*keys, value).withColumn("_tie", F.monotonically_increasing_id())
    safe = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")).alias(f"_k{j}") for j, k in enumerate(keys)]
    base = base.select(*keys, *safe, value, "_tie")
    kcols = [f"_k{j}" for j in range(len(keys))]
    ranked = rank_within(base, [value, "_tie"], kcols, "_rk").persist()
    sizes = ranked.groupBy(*kcols).agg(F.count(F.lit(1)).alias("_n"))
    spark = df.sparkSession
    pdf = spark.createDataFrame([(float(p),) for p in probs], "prob double")
    want = sizes.join(F.broadcast(pdf), how="inner").withColumn("_k", F.floor(F.col("prob") * F.col("_n")).cast("long"))
    lo = ranked.join(want, kcols).where(F.col("_rk") + F.col("_k") <= F.col("_n")).select(
        *keys, *kcols, "prob", "_rk", (F.col("_rk") + F.col("_k")).alias("_rk_hi"), F.col(value).alias("_lo"))
    hi = ranked.select(*kcols, F.col("_rk").alias("_rk_hi"), F.col(value).alias("_hi"))
    pairs = lo.join(hi, [*kcols, "_rk_hi"])
    best = pairs.groupBy(*kcols, "prob").agg(
        F.first(F.struct(*[F.col(k) for k in keys])).alias("_keys"),
        F.min_by(F.struct("_lo", "_hi"), F.struct(F.col("_hi") - F.col("_lo"), F.col("_rk"))).alias("_b"))
    return best.select(*[F.col(f"_keys.{k}").alias(k) for k in keys], "prob",
                       F.col("_b._lo").alias("hdi_low"), F.col("_b._hi").alias("hdi_high"))
