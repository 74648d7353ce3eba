"""Explicit schemas and readers for the input tables.

Every table is read with a fixed schema, so a drifted file fails loudly
instead of silently changing types.  ``with_file_order`` adds the parquet
file path and row position, which define "first in file order" for
de-duplication without collecting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D, TS, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.TimestampNTZType(), T.DateType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "retail_lines": _schema(
        ("invoice_id", S), ("stock_code", S), ("description", S), ("quantity", I),
        ("ts", TS), ("unit_price", D), ("customer_id", D), ("country", S)),
    "campaign_sends": _schema(
        ("campaign_id", S), ("customer_id", L), ("send_datetime", TS), ("send_hour", I),
        ("send_dow", I), ("opened", I), ("clicked", I), ("purchased", I), ("channel", S)),
    "telco_subscribers": _schema(
        ("customerID", S), ("gender", S), ("SeniorCitizen", I), ("Partner", S),
        ("Dependents", S), ("tenure", I), ("PhoneService", S), ("MultipleLines", S),
        ("InternetService", S), ("OnlineSecurity", S), ("OnlineBackup", S),
        ("DeviceProtection", S), ("TechSupport", S), ("StreamingTV", S),
        ("StreamingMovies", S), ("Contract", S), ("PaperlessBilling", S),
        ("PaymentMethod", S), ("MonthlyCharges", D), ("TotalCharges", S), ("Churn", S)),
    "churn_scores": _schema(
        ("scored_at", TS), ("model_name", S), ("customer_id", S), ("score", D), ("churned", I)),
    "media_weeks": _schema(
        ("market", S), ("date_week", DT), ("revenue", D), ("tv_spend", D), ("ooh_spend", D),
        ("print_spend", D), ("facebook_spend", D), ("search_spend", D),
        ("newsletter_sends", D), ("competitor_index", D), ("event_flag", I)),
    "media_draws": _schema(
        ("market", S), ("chain", I), ("draw", I), ("param", S), ("channel", S), ("value", D)),
    "site_events": _schema(
        ("timestamp", L), ("visitorid", L), ("event", S), ("itemid", L), ("transactionid", D)),
    "item_props": _schema(
        ("timestamp", L), ("itemid", L), ("property", S), ("value", S)),
    "category_tree": _schema(("categoryid", L), ("parentid", D)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, with_file_order: bool = False) -> DataFrame:
    """Read one input table with its fixed schema.

    With ``with_file_order`` the columns ``_file`` and ``_row`` give each
    row's file path and position in it; sorting by them is file order.
    """
    path = table_path(base, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if with_file_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df


def read_stream(spark: SparkSession, base: str, name: str, max_bytes: int = 256 << 20) -> DataFrame:
    """Read one table as a stream: the files, or the folders of files, named ``<name>*.parquet`` in ``base``.

    A micro-batch takes files of ``max_bytes`` together, so that many small files cost no more than a few large ones.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", max_bytes)
            .parquet(f"{base.rstrip('/')}/{name}*.parquet"))
