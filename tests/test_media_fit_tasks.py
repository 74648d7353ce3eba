"""Markets are fitted once each, and side by side; the weeks are made up for the test."""

import datetime as dt

import pandas as pd
from pyspark import TaskContext

from ledgerlight.plans import media
from ledgerlight.sources.tables import SCHEMAS


def test_each_market_is_fitted_once_and_not_all_in_one_task(spark, tmp_path, monkeypatch):
    weeks = [(f"m{m}", dt.date(2020, 1, 6) + dt.timedelta(weeks=w), 100.0 + w, *[1.0 * w] * 7, 0)
             for m in range(8) for w in range(4)]
    spark.createDataFrame(weeks, SCHEMAS["media_weeks"]).write.parquet(f"{tmp_path}/media_weeks.parquet")
    log = tmp_path / "fits"
    log.mkdir()

    def note(pdf):
        context = TaskContext.get()
        (log / f"{pdf.market.iloc[0]}-{context.taskAttemptId()}-{context.partitionId()}").touch()
        return pd.DataFrame({"market": pdf.market, "kind": "forecast", "date_week": pdf.date_week, "revenue": pdf.revenue,
                             "predicted_revenue": pdf.revenue, "replicate": 0, "param": "", "channel": "", "value": 0.0})

    monkeypatch.setattr(media, "_fit_group", note)
    assert media.media_mix_fit(spark, str(tmp_path)).count() == len(weeks)
    fits = [p.name.split("-") for p in log.iterdir()]
    assert sorted(market for market, _, _ in fits) == [f"m{m}" for m in range(8)]
    assert len({part for _, _, part in fits}) > 1
