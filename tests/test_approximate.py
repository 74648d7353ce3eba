"""Approximate counts and quantiles stay inside their stated error bounds."""

import datetime as dt
import math

import pyarrow.parquet as pq

from ledgerlight.plans import offers


def test_daily_visitors_within_bounds(spark, sf001):
    raw = pq.read_table(f"{sf001}/site_events.parquet").to_pandas()
    raw["day"] = (raw["timestamp"] // 86_400_000)
    exact = raw.groupby("day").agg(events=("visitorid", "size"), visitors=("visitorid", "nunique"))
    buyers = raw[raw["event"] == "transaction"].groupby("day")["visitorid"].nunique()
    got = offers.daily_visitors_approx(spark, sf001).toPandas()
    got["day"] = got["day"].map(lambda d: (d - dt.date(1970, 1, 1)).days)
    got = got.set_index("day")
    assert len(got) == len(exact)
    for day, row in exact.iterrows():
        g = got.loc[day]
        assert g["events"] == row["events"]
        assert abs(g["visitors_approx"] - row["visitors"]) <= 0.05 * row["visitors"]
        b = buyers.get(day, 0)
        assert abs(g["buyers_approx"] - b) <= (2 if b < 40 else 0.05 * b)


def test_view_quantiles_within_rank_tolerance(spark, sf001):
    raw = pq.read_table(f"{sf001}/site_events.parquet").to_pandas()
    counts = sorted(raw[raw["event"] == "view"].groupby("itemid").size().tolist())
    n = len(counts)
    got = offers.item_view_quantiles_approx(spark, sf001).toPandas().sort_values("p")
    assert (got["n_items"] == n).all()
    assert got["value"].is_monotonic_increasing
    for p, value in zip(got["p"], got["value"]):
        target = math.ceil(p * n)
        positions = [i + 1 for i, c in enumerate(counts) if c == value]
        assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n
