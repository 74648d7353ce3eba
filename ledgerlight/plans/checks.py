"""Checks of the tables against each other, run before models are trained."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators import contracts, features, subscribers as sub
from ledgerlight.plans import retail
from ledgerlight.session import job_dir
from ledgerlight.sources.io import write_parquet
from ledgerlight.sources.tables import read_table


def _link_rules(spark: SparkSession, src: str) -> dict[str, DataFrame]:
    """Rows of one table whose key the other table lacks, for each link between two tables."""
    def table(name: str) -> DataFrame:
        return read_table(spark, src, name)

    tree, props = table("category_tree"), table("item_props")
    number = F.trim("value").try_cast("double")
    # A category that is no number is in no tree: it stands for itself and is never found.
    category = F.when(number.isNotNull(), number.cast("string")).otherwise(F.concat(F.lit("not a number: "), "value"))
    return {
        "send_customer": contracts.missing_keys(table("campaign_sends"), F.col("customer_id").cast("double"),
                                                table("retail_lines"), F.col("customer_id")),
        "score_subscriber": contracts.missing_keys(table("churn_scores"), sub.normalise_id(F.col("customer_id")),
                                                   table("telco_subscribers"), sub.normalise_id(F.col("customerID"))),
        "parent_category": contracts.missing_keys(tree, F.col("parentid"), tree, F.col("categoryid").cast("double")),
        "item_category": contracts.missing_keys(props.where("property = 'categoryid'"), category, tree,
                                                F.col("categoryid").cast("double").cast("string")),
        "event_item": contracts.missing_keys(table("site_events"), F.col("itemid"), props, F.col("itemid")),
        "draw_market": contracts.missing_keys(table("media_draws"), F.col("market"), table("media_weeks"), F.col("market")),
    }


def cross_table_checks(spark: SparkSession, src: str) -> DataFrame:
    """One row per rule: broken links as a number of rows, figures out of their range as a value."""
    lines = retail.value_lines(spark, src).select("customer_id", "invoice_id", "ts", "line_total").persist()
    labels = write_parquet(features.clv_labels(lines), f"{job_dir(spark, 'cross_table_checks', src)}/labels")
    training = retail.clv_feature_table(spark, src)
    day = F.to_date("ts")
    windows = {name: features.in_days(F.col("ts"), days) for name, days in (
        ("observation_lines", features.OBSERVATION), ("prediction_lines", features.PREDICTION))}
    links = _link_rules(spark, src) | {
        "training_customer": contracts.missing_keys(training, F.col("customer_id"), labels.where("is_cold_start = 0"),
                                                    F.col("customer_id")),
        "window_overlap": lines.groupBy(day).agg(*[F.max(w).alias(name) for name, w in windows.items()]).agg(
            F.count_if(F.col("observation_lines") & F.col("prediction_lines")).alias("violations")),
    }
    counts = lines.agg(*[F.count_if(w).cast("double").alias(name) for name, w in windows.items()])
    rate = read_table(spark, src, "campaign_sends").agg(F.avg("opened").alias("value"))
    value = F.col("value")
    figures = {
        "observation_lines": (counts.select(F.col("observation_lines").alias("value")), contracts.in_band(value, 100_000, above=True)),
        "prediction_lines": (counts.select(F.col("prediction_lines").alias("value")), contracts.in_band(value, 100_000, above=True)),
        "labelled_customers": (labels.agg(F.count("*").cast("double").alias("value")), contracts.in_band(value, 3000, above=True)),
        "open_rate": (rate, contracts.in_band(value, 0.22, 0.28)),
    }
    rows = [found.select(F.lit(name).alias("rule"), F.col("violations").cast("long"), F.lit(None).cast("double").alias("value"),
                         (F.col("violations") == 0).alias("passed")) for name, found in links.items()]
    rows += [found.select(F.lit(name).alias("rule"), F.lit(None).cast("long").alias("violations"), "value",
                          passed.alias("passed")) for name, (found, passed) in figures.items()]
    return write_parquet(reduce(DataFrame.unionByName, rows), f"{job_dir(spark, 'cross_table_checks', src)}/report", ["rule"])
