"""Media-mix fit on a made-up market with known parameters, and sample sizes of chains numbered apart."""

import numpy as np
import pandas as pd

from ledgerlight.operators import media as mm
from ledgerlight.plans import media


def test_fit_finds_planted_parameters():
    rng = np.random.default_rng(0)
    n, known = 208, {"tv": (0.6, 0.5, 0.8), "ooh": (0.3, 0.8, 0.4), "print": (0.2, 0.4, 0.3), "facebook": (0.4, 0.3, 0.5),
                     "search": (0.1, 0.5, 0.6)}
    table = {"market": ["m"] * n, "i": np.arange(n), "n": [n] * n, "present": [True] * n,
             "date_week": pd.date_range("2016-01-04", periods=n, freq="7D").date}
    revenue = np.ones(n)
    for channel, (alpha, lam, beta) in known.items():
        spend = rng.gamma(1.2, 1.0, n) * (rng.random(n) < 0.8)
        table[f"{channel}_spend"] = spend * 1000
        weights = alpha ** np.arange(mm.LAGS)
        carried = np.convolve(spend / spend[:mm.TRAIN_WEEKS].max(), weights / weights.sum())[:n]
        revenue += beta * carried / (carried + lam)
    table |= {c: rng.normal(size=n) for c in mm.CONTROLS}
    table["revenue"] = (revenue + rng.normal(0, 0.01, n)) * 1e5
    forecast, draws = media._fit_market(pd.DataFrame(table))
    assert (abs(forecast.revenue - forecast.predicted_revenue) / forecast.revenue).mean() < 0.01
    wide = covered = 0
    for channel, values in known.items():
        for param, value in zip(("alpha", "lam"), values):
            found = draws[(draws.param == param) & (draws.channel == channel)].value
            wide += found.nunique() > 1
            covered += found.min() <= value <= found.max()
    assert wide >= 8 and covered >= 9


def test_sample_sizes_do_not_depend_on_how_draws_are_numbered():
    rng = np.random.default_rng(1)
    chains = [rng.normal(size=400) for _ in range(2)]

    def sizes(starts, lengths=(400, 400)):
        rows = [("m", "alpha", "tv", c, start + k, x[k]) for c, (x, start, length) in enumerate(zip(chains, starts, lengths))
                for k in range(length)]
        return media._ess_group(pd.DataFrame(rows, columns=["market", "param", "channel", "chain", "draw", "value"])).iloc[0]

    together, apart = sizes((0, 0)), sizes((0, 400))
    assert together.ess_bulk == apart.ess_bulk > 300 and together.ess_tail == apart.ess_tail
    assert sizes((0, 400), (400, 350)).ess_bulk > 250
