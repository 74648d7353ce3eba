import random

import pandas as pd
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import ordered_scan, rank_bucket, with_group_size
from ledgerlight.functions.quantiles import exact_quantiles


def _frame(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = 1 if i % 3 else rng.randint(2, 40)  # group 1 is a hot key
        rows.append((g, i, rng.randint(0, 50), rng.random()))
    rows.append((None, 5000, 3, 0.5))
    return spark.createDataFrame(rows, "g int, k int, v long, x double"), rows


def test_scan_matches_pandas(spark):
    df, rows = _frame(spark)
    out = ordered_scan(df, ["v", "k"], ["g"], lag=["x"], cumsum=["v"], num_partitions=7).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "k", "v", "x"]).sort_values(["g", "v", "k"], na_position="first")
    pdf["g"] = pdf["g"].fillna(-1)
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    pdf["cum"] = pdf.groupby("g")["v"].cumsum()
    pdf["prev"] = pdf.groupby("g")["x"].shift(1)
    got = out.assign(g=out["g"].fillna(-1)).set_index("k").sort_index()
    exp = pdf.set_index("k").sort_index()
    assert (got["_pos"] == exp["pos"]).all()
    assert (got["cum_v"] == exp["cum"]).all()
    both = got["prev_x"].isna() & exp["prev"].isna()
    assert (both | (got["prev_x"].astype(float) - exp["prev"]).abs().lt(1e-12)).all()


def test_rank_bucket_published_sizes(spark):
    df = spark.range(563).withColumn("v", F.col("id") * 3)
    ranked = with_group_size(ordered_scan(df, ["v", "id"]))
    sizes = (ranked.select(rank_bucket(F.col("_pos"), F.col("_n"), 10).alias("b"))
             .groupBy("b").count().orderBy("b").toPandas()["count"].tolist())
    assert sizes == [57, 56, 56, 56, 57, 56, 56, 56, 56, 57]


def test_exact_quantiles_linear(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 100]] + [(2, 5.0)], "g int, v double")
    q = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["g"]).toPandas()
    q = q.set_index(["g", "p"])["v"]
    assert q[(1, 0.25)] == 2.0 and q[(1, 0.5)] == 3.0 and abs(q[(1, 0.9)] - 61.6) < 1e-9
    assert q[(2, 0.5)] == 5.0 and q[(1, 1.0)] == 100.0


def test_large_numbers_survive_beside_nulls(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(1, 1, big), (1, 2, None), (1, 3, big + 1), (None, 4, big + 2), (None, 5, None)], "g int, k int, v long")
    out = ordered_scan(df, ["k"], ["g"], lag=["v"], num_partitions=2).orderBy("k").collect()
    assert [(r.v, r.prev_v) for r in out] == [(big, None), (None, big), (big + 1, None), (big + 2, None), (None, big + 2)]


def test_gaps_are_counted_across_partitions(spark):
    rng = random.Random(9)
    rows = [(rng.choice([1, 1, 1, 2, 3]), t) for t in rng.sample(range(100_000), 900)]
    found = ordered_scan(spark.createDataFrame(rows, "g int, t long"), ["t"], ["g"], num_partitions=9, gap=("t", 150)).collect()
    expected, last = {}, {}
    for g, t in sorted(rows):
        expected[g, t] = 0 if g not in last else expected[g, last[g]] + (t - last[g] > 150)
        last[g] = t
    assert {(r.g, r.t): r.cum_gaps for r in found} == expected
