"""Exact quantiles with linear interpolation, computed by rank.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory.  Here each requested quantile is two rank look-ups: rows
are ranked with the distributed ordered scan and the two neighbouring
order statistics are fetched by an equi-join, so a group of any size is
handled across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.functions.ordered import rank_within


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_by: Sequence[str] = (), tie: Sequence[str] = ()) -> DataFrame:
    """One row per (group, p) with ``value`` at quantile p (linear interpolation).

    Nulls are ignored.  ``tie`` columns make the order total when values
    repeat; ties do not change the result, only the rank bookkeeping.
    """
    spark = df.sparkSession
    group_by = list(group_by)
    base = df.where(F.col(value).isNotNull()).select(*group_by, value, *tie)
    if not tie:
        base = base.withColumn("_tie", F.monotonically_increasing_id())
        tie = ["_tie"]
    ranked = rank_within(base, [value, *tie], group_by, "_rk").select(*group_by, value, "_rk")
    sizes = ranked.groupBy(*group_by).agg(F.max("_rk").alias("_n"))
    probs_df = spark.createDataFrame([(float(p),) for p in probs],
                                     T.StructType([T.StructField("p", T.DoubleType())]))
    targets = (sizes.join(F.broadcast(probs_df), how="inner")
               .withColumn("_h", (F.col("_n") - 1) * F.col("p"))
               .withColumn("_lo", F.floor("_h").cast("long") + 1)
               .withColumn("_hi", F.ceil("_h").cast("long") + 1)
               .withColumn("_frac", F.col("_h") - F.floor("_h")))
    wanted = targets.select(*group_by, "p", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rk"))
    gk = [f"_g{i}" for i in range(len(group_by))]
    ranked_r = ranked.select(*[F.col(c).alias(k) for c, k in zip(group_by, gk)],
                             F.col("_rk").alias("_rk_r"), F.col(value).alias("_v"))
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_by, gk)] + [F.col("_rk") == F.col("_rk_r")]
    picked = wanted.join(ranked_r, cond, "inner").select(*group_by, "p", "_rk", "_v")
    picked_r = picked.select(*[F.col(c).alias(k) for c, k in zip(group_by, gk)],
                             F.col("p").alias("_p_r"), "_rk", "_v")
    cond2 = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_by, gk)] + [F.col("p") == F.col("_p_r")]
    joined = targets.join(picked_r, cond2, "inner")
    agg = joined.groupBy(*group_by, "p", "_frac").agg(
        F.max(F.when(F.col("_rk") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_rk") == F.col("_hi"), F.col("_v"))).alias("_vhi"))
    return agg.select(*group_by, "p",
                      (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias(value))


def quantile_row(df: DataFrame, value: str, probs: dict[str, float],
                 group_by: Sequence[str] = ()) -> DataFrame:
    """Quantiles as columns: one row per group, one column per named prob."""
    q = exact_quantiles(df, value, list(probs.values()), group_by)
    cols = [F.max(F.when(F.col("p") == float(p), F.col(value))).alias(name) for name, p in probs.items()]
    if group_by:
        return q.groupBy(*group_by).agg(*cols)
    return q.agg(*cols)


def count_edges_below(x, edges) -> F.Column:
    """Number of distinct edges strictly below x (right-closed binning)."""
    return F.size(F.filter(F.array_distinct(edges), lambda e: e < x))
