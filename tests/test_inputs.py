"""Inputs that are incomplete, odd or stored in another layout."""

import pytest
from pyspark.sql import functions as F

from ledgerlight.operators import evaluation, subscribers
from ledgerlight.session import job_dir
from ledgerlight.sources import tables


def test_inputs_never_share_a_job_folder(spark):
    assert job_dir(spark, "x", "/d/sf-1") != job_dir(spark, "x", "/d/sf_1")
    assert job_dir(spark, "x", "s3://a/" + "b" * 99) != job_dir(spark, "x", "s3://c/" + "b" * 99)


def test_a_missing_column_fails(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/churn_scores.parquet").drop("churned").write.parquet(f"{tmp_path}/churn_scores.parquet")
    with pytest.raises(ValueError, match="churned"):
        tables.read_table(spark, str(tmp_path), "churn_scores")


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    events = tables.read_table(spark, sf001, "site_events").limit(500)
    events.repartition(3).write.parquet(f"{tmp_path}/in/site_events.parquet")
    query = tables.read_stream(spark, f"{tmp_path}/in", "site_events").writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint").format("parquet").start(f"{tmp_path}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 500


def test_white_space_around_subscriber_ids_is_removed(spark):
    rows = spark.createDataFrame([("\t1234-abcde\n",), ("1234-ABCDE x",)], "id string")
    found = rows.select(subscribers.normalise_id(F.col("id")).alias("id")).withColumn(
        "ok", F.col("id").rlike(subscribers.ID_PATTERN)).collect()
    assert [tuple(x) for x in found] == [("1234-ABCDE", True), ("1234-ABCDE X", False)]


def test_average_precision_is_null_without_positives(spark):
    rows = spark.createDataFrame([("m", 0.1, 0), ("m", 0.4, 0)], "model string, score double, label int")
    assert evaluation.auc_and_ap(rows, ["model"]).first()["average_precision"] is None
