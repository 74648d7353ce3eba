"""Idempotent tables for ``foreachBatch``, kept as parts that readers add up.

Each micro-batch writes only its own partial sums, so its cost follows the
batch and not the table.  Every ``FOLD_EVERY`` batches the parts so far are
folded into one, which keeps their number small.  A part appears by one
rename and is never written again: a replayed batch finds its part there
and changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FOLD_EVERY = 50


def _numbers(spark: SparkSession, table_dir: str, kind: str) -> list[int]:
    """Batch ids of the parts named ``<kind>=<batch id>``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(name.partition("=")[2]) for name in names if name.startswith(f"{kind}="))


def _commit(part: DataFrame, table_dir: str, name: str) -> None:
    """Write a part aside and give it its name, unless the table has it already."""
    spark = part.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    target, aside = path(f"{table_dir}/{name}"), f"{table_dir}/_attempt-{uuid.uuid4().hex}"
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    part.write.parquet(aside)
    if not files.rename(path(aside), target):
        raise OSError(f"could not commit {name} to {table_dir}")


def append_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Store one batch's rows as their own part."""
    _commit(batch, table_dir, f"batch={batch_id}")


def add_batch(sums: DataFrame, batch_id: int, table_dir: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Store one batch's partial sums; now and then fold all parts so far into one."""
    append_batch(sums, batch_id, table_dir)
    if (batch_id + 1) % FOLD_EVERY == 0:
        _commit(totals(sums.sparkSession, table_dir, combine), table_dir, f"upto={batch_id}")


def totals(spark: SparkSession, table_dir: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """All parts added up by ``combine``, or None before the first batch."""
    folded = _numbers(spark, table_dir, "upto")[-1:]
    paths = [f"{table_dir}/upto={k}" for k in folded]
    paths += [f"{table_dir}/batch={k}" for k in _numbers(spark, table_dir, "batch") if not folded or k > folded[0]]
    return combine(spark.read.parquet(*paths)) if paths else None
