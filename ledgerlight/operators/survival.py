"""How long customers stay: product-limit survival curves by group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_curves(rows: DataFrame, group: str, months: str, left: str) -> DataFrame:
    """Share that stays beyond each month: group, month, staying, one row for each month up to the group's longest.

    ``months`` is how long a customer has stayed, ``left`` is 1 for those who then left.
    The share is the product over all months so far of one minus those leaving in
    it over those who stayed at least as long.  Null is a group too.
    """
    counts = rows.groupBy(group, F.col(months).alias("month")).agg(F.sum(left).alias("leaving"), F.count("*").alias("here"))
    longest = counts.groupBy(group).agg(F.max("month").alias("last"))
    grid = longest.select(group, F.explode(F.sequence(F.lit(0), "last")).alias("month"), F.lit(0).alias("leaving"), F.lit(0).alias("here"))
    full = counts.unionByName(grid).groupBy(group, "month").agg(F.sum("leaving").alias("leaving"), F.sum("here").alias("here"))
    # Windows over the months of one group, a few hundred rows at most.
    onwards = Window.partitionBy(group).orderBy(F.desc("month"))
    so_far = Window.partitionBy(group).orderBy("month")
    return full.withColumn("staying", 1 - F.col("leaving") / F.sum("here").over(onwards)).select(
        group, "month", F.product("staying").over(so_far).alias("staying"))


def as_array(curves: DataFrame, group: str) -> DataFrame:
    """One row per group with its curve as an array that starts with month 0."""
    return curves.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("month", "staying")))["staying"].alias("curve"))


def still_here(curve: Column, months: Column, later: Column | int) -> Column:
    """Chance to stay ``later`` more months after ``months``; beyond its end a curve keeps its last value."""
    return F.get(curve, F.least(months + later, F.size(curve) - 1)) / F.get(curve, months)
