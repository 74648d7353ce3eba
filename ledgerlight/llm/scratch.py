"""Written tables that cut lineage, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlight.session import checkpoint_dir


FEW_ROWS = 2_000_000


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run below the session's shared folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerlight-llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that a lost executor costs no recomputation."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(keys: DataFrame, name: str) -> DataFrame:
    """Write a narrow table that a join looks up.

    Up to ``FEW_ROWS`` rows it is sent to all executors, so that the rows of the other
    side, often whole texts, stay where they are; a larger one meets them by a shuffle.
    """
    keys = written(keys, name)
    return F.broadcast(keys) if keys.count() <= FEW_ROWS else keys
