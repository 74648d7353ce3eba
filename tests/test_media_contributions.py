"""Contributions of media draws against a plain loop over weeks and draws."""

import datetime as dt
import math

import numpy as np

from ledgerlight.operators import media as mm

WEEKS, DRAWS = 12, 5


def _tables(spark):
    # Made-up weekly spend and sampler draws; draw 4 lacks its effect.
    monday = dt.date(2020, 1, 6)
    weeks = [("m", monday + dt.timedelta(days=7 * i), 100.0 + i, *[float((i * (c + 3)) % 7) for c in range(5)])
             for i in range(WEEKS) if i != 6]
    columns = "market string, date_week date, revenue double, " + ", ".join(f"{c}_spend double" for c in mm.CHANNELS)
    draws = [("m", 0, d, param, "tv", value) for d in range(DRAWS)
             for param, value in (("alpha", 0.1 * d), ("lam", 0.5 + d), ("beta", 1.0 + d)) if (d, param) != (4, "beta")]
    return (mm.scaled_spend(mm.grid_long(spark.createDataFrame(weeks, columns))),
            spark.createDataFrame(draws, "market string, chain int, draw int, param string, channel string, value double"))


def _expected():
    spend = [0.0 if i == 6 else float((i * 3) % 7) for i in range(WEEKS)]
    x, ymax = [s / max(spend) for s in spend], 100.0 + WEEKS - 1
    found = {}
    for d in range(DRAWS - 1):
        weights = [(0.1 * d) ** k for k in range(mm.LAGS)]
        for i in range(WEEKS):
            a = sum(w * x[i - k] for k, w in enumerate(weights) if i >= k) / sum(weights)
            if i != 6:
                found[d, i] = ymax * (1.0 + d) * a / (a + 0.5 + d)
    return found, sum(spend)


def test_contributions_match_a_loop(spark):
    expected, spend = _expected()
    scaled, draws = _tables(spark)
    means = {r["i"]: r["contribution"] for r in mm.mean_contributions(scaled, draws).collect()}
    assert sorted(means) == [i for i in range(WEEKS) if i != 6]
    for i, mean in means.items():
        assert math.isclose(mean, sum(expected[d, i] for d in range(DRAWS - 1)) / (DRAWS - 1), rel_tol=1e-12, abs_tol=1e-12)
    sums = {r["draw"]: r for r in mm.draw_contributions(scaled, draws).collect()}
    assert sorted(sums) == list(range(DRAWS)) and sums[4]["contribution"] is None
    for d in range(DRAWS - 1):
        assert math.isclose(sums[d]["contribution"], sum(v for (e, _), v in expected.items() if e == d), rel_tol=1e-12)
        assert sums[d]["spend"] == spend


def test_parts_of_the_draws_add_up_to_all(spark, monkeypatch):
    scaled, draws = _tables(spark)
    weeks = scaled.where("channel = 'tv'").join(mm.revenue_max(scaled), "market").toPandas()
    wide = mm.draws_wide(draws).toPandas()
    whole = mm._week_means(weeks, wide)["contribution"], mm._draw_sums(weeks, wide)["contribution"]
    monkeypatch.setattr(mm, "DRAWS_AT_ONCE", 2)
    parts = mm._week_means(weeks, wide)["contribution"], mm._draw_sums(weeks, wide)["contribution"]
    assert all(np.allclose(a, b, rtol=1e-12, equal_nan=True) for a, b in zip(whole, parts))
