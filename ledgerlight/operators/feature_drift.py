"""Drift of model inputs: how later populations differ from a baseline, feature by feature.

The baseline is a small table with one row per feature: cut points of a number
or nothing for a category, and the share of rows in each bin.  It can be stored
and used for any later run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECILES = [k / 10 for k in range(1, 10)]
EPS = 1e-8


def _bin_counts(rows: DataFrame, edges: dict[str, list[float]], categories: Sequence[str],
                group_by: Sequence[str]) -> DataFrame:
    """Rows per group, feature and bin; a null is a bin of its own."""
    def number_bin(name: str) -> Column:
        cuts = F.array(*map(F.lit, edges[name])).cast("array<double>")
        return F.when(F.col(name).isNotNull(), F.size(F.filter(cuts, lambda e: e <= F.col(name)))).cast("string")

    bins = {**{c: number_bin(c) for c in edges}, **{c: F.col(c) for c in categories}}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), b.alias("bin")) for c, b in bins.items()]))
    return rows.select(*group_by, pairs.alias("f")).groupBy(*group_by, "f.feature", "f.bin").agg(F.count("*").alias("n"))


def feature_baseline(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Bins of every feature with their shares: feature, edges (null for categories), bins (bin, share).

    Numbers are cut at their deciles, with linear interpolation.
    """
    found = rows.agg(*[F.percentile(c, DECILES).alias(c) for c in numbers]).first()
    edges = {c: list(found[c] or []) for c in numbers}
    counts = _bin_counts(rows, edges, categories, [])
    cuts = F.lit(None).cast("array<double>")
    for name, values in edges.items():
        cuts = F.when(F.col("feature") == name, F.array(*map(F.lit, values)).cast("array<double>")).otherwise(cuts)
    return counts.groupBy("feature").agg(F.sum("n").alias("total"), F.collect_list(F.struct("bin", "n")).alias("counts")).select(
        "feature", cuts.alias("edges"),
        F.transform("counts", lambda b: F.struct(b["bin"].alias("bin"), (b["n"] / F.col("total")).alias("share"))).alias("bins"))


def feature_drift(rows: DataFrame, run: str, baseline: DataFrame) -> DataFrame:
    """Compare each run's rows with a baseline: run, feature, n, psi, unseen, status.

    ``psi`` is the population stability index over the bins of either side.
    ``unseen`` lists categories that the baseline lacks.  ``status`` is
    ``retrain`` above 0.2 or with unseen categories, ``warning`` above 0.1, else
    ``stable``.
    """
    stored = {row["feature"]: row["edges"] for row in baseline.select("feature", "edges").collect()}
    edges = {name: cuts for name, cuts in stored.items() if cuts is not None}
    categories = [name for name, cuts in stored.items() if cuts is None]
    counts = _bin_counts(rows, edges, categories, [run])
    per = counts.groupBy(run, "feature").agg(F.sum("n").alias("n"), F.collect_list(F.struct("bin", "n")).alias("now"))
    joined = per.join(F.broadcast(baseline), "feature")

    def share(bins: Column, name: Column, value: str) -> Column:
        found = F.filter(bins, lambda b: b["bin"].eqNullSafe(name))
        return F.coalesce(F.get(found, F.lit(0))[value].cast("double"), F.lit(0.0))

    names = F.array_union(F.transform("bins", lambda b: b["bin"]), F.transform("now", lambda b: b["bin"]))

    def term(name: Column) -> Column:
        before, after = share(F.col("bins"), name, "share"), share(F.col("now"), name, "n") / F.col("n")
        return (after - before) * F.log((after + EPS) / (before + EPS))

    psi = F.aggregate(F.transform(names, term), F.lit(0.0), lambda a, b: a + b)
    new = F.array_except(F.transform("now", lambda b: b["bin"]), F.transform("bins", lambda b: b["bin"]))
    unseen = F.when(F.col("edges").isNull(), F.array_sort(F.array_compact(new))).otherwise(F.array().cast("array<string>"))
    status = F.when((F.col("psi") > 0.2) | (F.size("unseen") > 0), "retrain").when(F.col("psi") > 0.1, "warning").otherwise(
        "stable")
    return joined.select(run, "feature", "n", psi.alias("psi"), unseen.alias("unseen")).withColumn("status", status)
