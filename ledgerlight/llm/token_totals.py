"""Running token totals of a corpus, maintained from batches of changes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlight.llm.packing import encoder, read_vocabulary, token_ids
from ledgerlight.llm.words import bound_batches, text_slices

KEYS = ["source", "lang", "tokenizer"]


def signed_counts(changes: DataFrame, tokenizer_dir: str, tokenizer: str) -> DataFrame:
    """Additive documents and tokens per source, language and tokenizer version.

    ``changes`` has change, source, lang and text.  An ``insert`` and the new
    state of a revised row (``update_after``) add; a ``delete`` and the old state
    (``update_before``) take away.  A null text has no tokens; null sources and
    languages are groups of their own.
    """
    bound_batches(changes.sparkSession)
    shared = changes.sparkSession.sparkContext.broadcast(read_vocabulary(changes.sparkSession, tokenizer_dir))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(shared.value)
        for batch in text_slices(batches):
            tokens = [len(token_ids(encoding, x)) for x in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())],
                                             ["source", "lang", "sign", "tokens"])

    sign = F.when(F.col("change").isin("insert", "update_after"), 1).when(
        F.col("change").isin("delete", "update_before"), -1).otherwise(
        F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))).cast("int"))
    return changes.select("source", "lang", sign.alias("sign"), "text").mapInArrow(
        count, "source string, lang string, sign int, tokens long").groupBy(
        "source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum(F.col("sign").cast("long")).alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def commit_batch(counts: DataFrame, table_dir: str, batch_id: str) -> bool:
    """Store a batch's signed counts once; False if that batch was committed before.

    The counts are written aside and appear under the batch's name in one
    rename, so a failed attempt leaves nothing that counts and a batch can be
    sent again at any time.
    """
    if not re.fullmatch(r"[A-Za-z0-9_-]+", batch_id):
        raise ValueError(f"batch_id may have letters, digits, _ and - only: {batch_id!r}")
    spark, aside = counts.sparkSession, f"{table_dir}/_attempt-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(f"{table_dir}/batch={batch_id}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return False
    counts.write.parquet(aside)
    if not files.rename(hadoop_path(aside), target):
        raise OSError(f"batch {batch_id} could not be committed to {table_dir}")
    return True


def token_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches."""
    return spark.read.schema("source string, lang string, tokenizer string, documents long, tokens long").parquet(
        f"{table_dir}/batch=*").groupBy(KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
