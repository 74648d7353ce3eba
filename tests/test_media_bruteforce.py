"""Media adstock and decomposition against a plain NumPy loop over the same tables."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from ledgerlight.plans import media

CH = ["tv", "ooh", "print", "facebook", "search"]


def _expected(src):
    w = pq.read_table(f"{src}/media_weeks.parquet").to_pandas().drop_duplicates(["market", "date_week"])
    d = pq.read_table(f"{src}/media_draws.parquet").to_pandas()
    out = []
    for market, mw in w.groupby("market"):
        mw = mw.set_index(pd.to_datetime(mw["date_week"]))
        grid = pd.date_range(mw.index.min(), mw.index.max(), freq="7D")
        full = mw.reindex(grid)
        train = np.arange(len(grid)) < 156
        ymax = full["revenue"][train].max()
        dm = d[d["market"] == market]
        for c in CH:
            s = full[f"{c}_spend"].fillna(0).to_numpy()
            mx = s[train].max()
            x = s / (mx if mx > 0 else 1.0)
            draws = dm[dm["channel"] == c].pivot_table(index=["chain", "draw"], columns="param", values="value")
            contrib = np.zeros(len(grid))
            for alpha, lam, beta in draws[["alpha", "lam", "beta"]].to_numpy():
                wts = alpha ** np.arange(8)
                a = np.convolve(x, wts / wts.sum())[: len(x)]
                contrib += ymax * beta * a / (a + lam)
            contrib /= len(draws)
            for k, day in enumerate(grid):
                if not np.isnan(full["revenue"].iloc[k]):
                    out.append((market, day.date(), c, contrib[k]))
    return pd.DataFrame(out, columns=["market", "date_week", "component", "contribution"])


def test_decomposition_matches_numpy(spark, sf001):
    exp = _expected(sf001)
    got = media.media_decomposition(spark, sf001).where("component != 'base'").toPandas()
    merged = exp.merge(got, on=["market", "date_week", "component"], suffixes=("_e", "_g"))
    assert len(merged) == len(exp) == len(got)
    assert np.allclose(merged["contribution_e"], merged["contribution_g"], rtol=1e-9, atol=1e-6)


def test_allocation_sums_to_budget_and_equalises_marginal_response(spark, sf001):
    alloc = media.media_allocate_budget(spark, sf001).toPandas()
    betas = media.media_effective_betas(spark, sf001).toPandas()
    j = alloc.merge(betas, on=["market", "channel"])
    for _, g in j.groupby("market"):
        assert abs(g["optimal"].sum() - g["current"].sum()) <= 1e-6 * max(1.0, g["current"].sum())
        m = np.where(g["max_spend"] > 0, g["max_spend"], 1.0)
        x = g["optimal"] / m
        marginal = g["beta_eff"] * g["lam"] / (m * (x + g["lam"]) ** 2)
        funded = g["optimal"] > 1e-9 * g["current"].sum()
        if funded.sum() > 1:
            top = marginal[funded]
            assert (top.max() - top.min()) <= 1e-4 * top.max()
        if (~funded).any() and funded.any():
            assert marginal[~funded].max() <= marginal[funded].min() * (1 + 1e-4)
