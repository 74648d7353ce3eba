import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlight.sources.tables import SCHEMAS
from ledgerlight.streaming import jobs, sinks


def _sends(rows):
    # Made-up send log rows for the test.
    df = pd.DataFrame(rows, columns=["campaign_id", "customer_id", "send_datetime", "send_hour", "send_dow",
                                     "opened", "clicked", "purchased", "channel"])
    schema = pa.schema([("campaign_id", pa.string()), ("customer_id", pa.int64()), ("send_datetime", pa.timestamp("us")),
                        ("send_hour", pa.int32()), ("send_dow", pa.int32()), ("opened", pa.int32()),
                        ("clicked", pa.int32()), ("purchased", pa.int32()), ("channel", pa.string())])
    return pa.Table.from_pandas(df, schema=schema, preserve_index=False)


T0 = dt.datetime(2010, 1, 4, 9)
FIRST = [("c1", 1, T0, 9, 0, 1, 1, 0, "email"), ("c2", 1, T0, 9, 0, 0, 0, 0, "email"),
         ("c3", 2, T0, 9, 0, 1, 0, 0, "EMAIL"), ("c4", 2, T0, 9, 0, 0, 1, 0, "email"),
         ("c1", 1, T0, 9, 0, 1, 1, 0, "email")]
SECOND = [("c5", 3, T0, 9, 0, 1, 1, 1, "email"), ("c2", 1, T0, 9, 0, 0, 0, 0, "email"),
          ("c6", 2, T0 - dt.timedelta(days=30), 9, 0, 1, 0, 0, None), ("c7", 3, T0, 9, 0, 2, 0, 0, "email")]


def _batch_truth(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["campaign_sends"]).dropDuplicates(["campaign_id"])
    ok = (F.col("opened").isin(0, 1) & F.col("clicked").isin(0, 1) & F.col("purchased").isin(0, 1)
          & (F.col("clicked") <= F.col("opened")) & (F.col("purchased") <= F.col("clicked")))
    return sorted(tuple(r) for r in df.where(ok).groupBy("customer_id").agg(
        F.count(F.lit(1)), F.sum("opened"), F.sum("clicked"), F.sum("purchased")).collect())


def _result(spark, out):
    return sorted(tuple(r)[:5] for r in jobs.send_log_counts(spark, out).collect())


def test_send_log_restart_matches_single_run_and_batch(spark, tmp_path):
    src, src_once = tmp_path / "src", tmp_path / "src_once"
    os.makedirs(src)
    os.makedirs(src_once)
    pq.write_table(_sends(FIRST), src / "campaign_sends.parquet")
    out = str(tmp_path / "job")
    jobs.run_send_log(spark, str(src), out)
    pq.write_table(_sends(SECOND), src / "campaign_sends-2.parquet")
    jobs.run_send_log(spark, str(src), out)
    jobs.run_send_log(spark, str(src), out)
    restarted = _result(spark, out)

    pq.write_table(_sends(FIRST), src_once / "campaign_sends.parquet")
    pq.write_table(_sends(SECOND), src_once / "campaign_sends-2.parquet")
    once_out = str(tmp_path / "once")
    jobs.run_send_log(spark, str(src_once), once_out)
    assert restarted == _result(spark, once_out) == _batch_truth(spark, FIRST + SECOND)
    quarantined = spark.read.parquet(f"{out}/quarantine").select("campaign_id").collect()
    assert sorted(r[0] for r in quarantined) == ["c4", "c7"]


def test_clickstream_streams_equal_batch(spark, sf001, tmp_path):
    from ledgerlight.operators import clickstream as cs
    from ledgerlight.plans import offers
    from ledgerlight.sources.tables import read_table

    events = cs.clean_events(read_table(spark, sf001, "site_events"))
    out = str(tmp_path / "daily")
    jobs.run_item_daily(spark, sf001, out)
    got = sorted(tuple(r) for r in jobs.item_daily_counts(spark, out).collect())
    exp = sorted(tuple(r) for r in events.groupBy("itemid", cs.utc_day(F.col("timestamp")).alias("day")).agg(
        F.count_if(F.col("event") == "view"), F.count_if(F.col("event") == "addtocart"),
        F.count_if(F.col("event") == "transaction"), F.count_distinct("visitorid")).collect())
    assert got == exp

    out2 = str(tmp_path / "weights")
    jobs.run_interactions(spark, sf001, out2)
    got2 = jobs.interaction_weights(spark, out2)
    active = offers.active_visitors(events)
    exp2 = events.join(active, "visitorid", "left_semi").groupBy("visitorid", "itemid").agg(
        (F.count_if(F.col("event") == "view") + 2 * F.count_if(F.col("event") == "addtocart")
         + 3 * F.count_if(F.col("event") == "transaction")).alias("weight"), F.max("timestamp").alias("last_ts"))
    assert sorted(tuple(r) for r in got2.select("visitorid", "itemid", "weight", "last_ts").collect()) == \
        sorted(tuple(r) for r in exp2.collect())


def test_parts_are_stored_once_and_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 3)
    table = str(tmp_path / "sums")

    def combine(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))
    assert sinks.totals(spark, table, combine) is None
    for batch in (0, 1, 1, 2, 2, 3):
        sinks.add_batch(spark.createDataFrame([(1, 10 ** batch)], "k long, n long"), batch, table, combine)
    assert [tuple(r) for r in sinks.totals(spark, table, combine).collect()] == [(1, 1111)]
    assert sorted(x for x in os.listdir(table) if "=" in x) == ["batch=0", "batch=1", "batch=2", "batch=3", "upto=2"]


def test_small_files_share_a_batch(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "job")
    os.makedirs(src)
    for k, row in enumerate(FIRST + SECOND):
        pq.write_table(_sends([row]), src / f"campaign_sends-{k}.parquet")
    jobs.run_send_log(spark, str(src), out)
    assert [x for x in os.listdir(f"{out}/counts") if "=" in x] == ["batch=0"]
    assert _result(spark, out) == _batch_truth(spark, FIRST + SECOND)


def test_small_files_of_shop_events_share_a_batch(spark, tmp_path):
    # Made-up shop events, one file each; the last one repeats the first.
    src = tmp_path / "src"
    os.makedirs(src)
    for k, (ms, visitor) in enumerate([(1000, 1), (2000, 1), (3000, 2), (1000, 1)]):
        rows = {"timestamp": [ms], "visitorid": [visitor], "event": ["addtocart"], "itemid": [5],
                "transactionid": pa.array([None], pa.float64())}
        pq.write_table(pa.table(rows), src / f"site_events-{k}.parquet")
    weights, daily = str(tmp_path / "weights"), str(tmp_path / "daily")
    jobs.run_interactions(spark, str(src), weights)
    jobs.run_item_daily(spark, str(src), daily)
    for table in (f"{weights}/interactions", f"{daily}/item_day_visitor"):
        assert [x for x in os.listdir(table) if "=" in x] == ["batch=0"]
    assert sorted(tuple(r)[:3] for r in jobs.interaction_weights(spark, weights).collect()) == [(1, 5, 0), (2, 5, 0)]
    assert [tuple(r)[2:] for r in jobs.item_daily_counts(spark, daily).collect()] == [(0, 3, 0, 2)]
