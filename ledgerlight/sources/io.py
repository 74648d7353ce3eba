"""Sinks: sorted parquet, CSV and JSON tables, read back lazily.

Writes range-partition on the sort key and sort inside partitions, so
the files are globally ordered without funnelling rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_A_PART = 250_000


def _ordered(df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    if not sort_by:
        return df
    return df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)


def write_parquet(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` (ordered by ``sort_by``) and return the written table."""
    _ordered(df, list(sort_by)).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with a headed CSV of ``df`` and return it read back with its schema."""
    _ordered(df, list(sort_by)).write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)


def write_json(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with JSON lines of ``df`` (ISO dates) and return it read back."""
    (_ordered(df, list(sort_by)).write.mode("overwrite")
     .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .json(path))
    return df.sparkSession.read.schema(df.schema).json(path)


def spread(df: DataFrame, key: str, rows: int = ROWS_A_PART) -> DataFrame:
    """Deal out rows by ``key`` if the partitions of a read table hold more than ``rows`` each on average.

    Parquet files are split by their compressed size, and a few megabytes can hold
    millions of rows, which a model keeps and reads again many times.
    """
    parts = df.count() // rows + 1
    return df.repartition(parts, key) if parts > df.rdd.getNumPartitions() else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whichever store the path names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
