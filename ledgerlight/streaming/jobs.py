"""Streaming jobs over the send log and the shop clickstream.

Each job reads its table as a parquet file stream with an explicit
schema, drops exact replays with Spark's de-duplication state (no
watermark: a replay is dropped however late it arrives), and adds each
micro-batch's partial sums to a table through the idempotent sink.  The
checkpoint lives below the session's job folder, so running a job again
resumes from it and only new files are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators import clickstream as cs
from ledgerlight.session import job_dir
from ledgerlight.sources.tables import read_stream
from ledgerlight.streaming.sinks import add_batch, append_batch, totals

FLAGS = ["opened", "clicked", "purchased"]


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _binary(c: str) -> F.Column:
    return F.coalesce(F.col(c).isin(0, 1), F.lit(False))


def _send_sums(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in ["n_sends", "n_opened", "n_clicked",
                                                                        "n_purchased"]])


def run_send_log(spark: SparkSession, source_dir: str, out: str) -> None:
    """Process all available send-log files into the per-customer counts table."""
    stream = read_stream(spark, source_dir, "campaign_sends").dropDuplicates(["campaign_id"])
    valid = _binary("opened") & _binary("clicked") & _binary("purchased") \
        & (F.col("clicked") <= F.col("opened")) & (F.col("purchased") <= F.col("clicked"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_valid", valid).persist()
        append_batch(tagged.where(~F.col("_valid")).drop("_valid"), batch_id, f"{out}/quarantine")
        counts = tagged.where(F.col("_valid")).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("n_sends"), F.sum("opened").cast("long").alias("n_opened"),
            F.sum("clicked").cast("long").alias("n_clicked"), F.sum("purchased").cast("long").alias("n_purchased"))
        add_batch(counts, batch_id, f"{out}/counts", _send_sums)
        tagged.unpersist()

    _run(stream.writeStream.foreachBatch(sink), f"{out}/checkpoint")


def send_log_counts(spark: SparkSession, out: str) -> DataFrame:
    counts = totals(spark, f"{out}/counts", _send_sums)
    schema = "customer_id bigint, n_sends bigint, n_opened bigint, n_clicked bigint, n_purchased bigint"
    if counts is None:
        counts = spark.createDataFrame([], schema)
    return counts.select("customer_id", *[F.col(c).cast("long") for c in ["n_sends", "n_opened", "n_clicked",
                                                                           "n_purchased"]],
                         (F.col("n_opened") / F.col("n_sends")).alias("open_rate"),
                         (F.col("n_clicked") / F.col("n_sends")).alias("click_rate"))


def send_log_stream(spark: SparkSession, src: str) -> DataFrame:
    """Stream the send log into per-customer response counts; invalid sends are quarantined."""
    out = job_dir(spark, "send_log_stream", src)
    run_send_log(spark, src, out)
    return send_log_counts(spark, out)


def _clean_events(stream: DataFrame) -> DataFrame:
    norm = stream.withColumn("event", F.lower(F.trim(F.col("event"))))
    return norm.where(F.col("event").isin(cs.KINDS)).dropDuplicates(
        ["timestamp", "visitorid", "event", "itemid", "transactionid"])


def _pair_sums(df: DataFrame) -> DataFrame:
    return df.groupBy("visitorid", "itemid").agg(
        F.sum("n_views").alias("n_views"), F.sum("n_carts").alias("n_carts"),
        F.sum("n_transactions").alias("n_transactions"), F.max("last_ts").alias("last_ts"))


def run_interactions(spark: SparkSession, source_dir: str, out: str) -> None:
    stream = _clean_events(read_stream(spark, source_dir, "site_events"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.groupBy("visitorid", "itemid").agg(
            F.count_if(F.col("event") == "view").alias("n_views"),
            F.count_if(F.col("event") == "addtocart").alias("n_carts"),
            F.count_if(F.col("event") == "transaction").alias("n_transactions"),
            F.max("timestamp").alias("last_ts"))
        add_batch(pairs, batch_id, f"{out}/interactions", _pair_sums)

    _run(stream.writeStream.foreachBatch(sink), f"{out}/checkpoint")


def interaction_weights(spark: SparkSession, out: str) -> DataFrame:
    pairs = totals(spark, f"{out}/interactions", _pair_sums)
    if pairs is None:
        return spark.createDataFrame([], "visitorid bigint, itemid bigint, n_views bigint, n_carts bigint, "
                                         "n_transactions bigint, weight bigint, last_ts bigint")
    active = pairs.groupBy("visitorid").agg(F.sum("n_views").alias("_v"),
                                            (F.sum("n_carts") + F.sum("n_transactions")).alias("_o")) \
        .where((F.col("_v") >= 5) | (F.col("_o") > 0)).select("visitorid")
    return pairs.join(active, "visitorid", "left_semi").select(
        "visitorid", "itemid", F.col("n_views").cast("long"), F.col("n_carts").cast("long"),
        F.col("n_transactions").cast("long"),
        (F.col("n_views") + 2 * F.col("n_carts") + 3 * F.col("n_transactions")).cast("long").alias("weight"),
        F.col("last_ts").cast("long"))


def clickstream_interactions_stream(spark: SparkSession, src: str) -> DataFrame:
    """Stream shop events into implicit-feedback weights of active visitors."""
    out = job_dir(spark, "clickstream_interactions_stream", src)
    run_interactions(spark, src, out)
    return interaction_weights(spark, out)


def _visitor_day_sums(df: DataFrame) -> DataFrame:
    return df.groupBy("itemid", "day", "visitorid").agg(
        F.sum("views").alias("views"), F.sum("carts").alias("carts"), F.sum("transactions").alias("transactions"))


def run_item_daily(spark: SparkSession, source_dir: str, out: str) -> None:
    stream = _clean_events(read_stream(spark, source_dir, "site_events")).withColumn(
        "day", cs.utc_day(F.col("timestamp")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        per = batch.groupBy("itemid", "day", "visitorid").agg(
            F.count_if(F.col("event") == "view").alias("views"),
            F.count_if(F.col("event") == "addtocart").alias("carts"),
            F.count_if(F.col("event") == "transaction").alias("transactions"))
        add_batch(per, batch_id, f"{out}/item_day_visitor", _visitor_day_sums)

    _run(stream.writeStream.foreachBatch(sink), f"{out}/checkpoint")


def item_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = totals(spark, f"{out}/item_day_visitor", _visitor_day_sums)
    if rows is None:
        return spark.createDataFrame([], "itemid bigint, day date, views bigint, carts bigint, transactions bigint, "
                                         "visitors bigint")
    return rows.groupBy("itemid", "day").agg(
        F.sum("views").cast("long").alias("views"), F.sum("carts").cast("long").alias("carts"),
        F.sum("transactions").cast("long").alias("transactions"), F.count(F.lit(1)).cast("long").alias("visitors"))


def item_daily_activity_stream(spark: SparkSession, src: str) -> DataFrame:
    """Stream shop events into daily per-item counts; late events update their day."""
    out = job_dir(spark, "item_daily_activity_stream", src)
    run_item_daily(spark, src, out)
    return item_daily_counts(spark, out)
