"""Groups of documents with identical texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlight.llm.scratch import looked_up


def copy_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which document of every group of equal texts stays.

    Takes doc_id and text (null counts as empty); ``keep`` is ``smallest`` or
    ``largest`` id.  Texts meet by a 128-bit content hash; inside groups of more
    than one row the texts themselves are compared, so that a collision of the
    hash joins nothing.  Returns one row per input row: doc_id, keep_id,
    group_size, kept, text_sha256.  Repeated rows of one id and text are all
    marked alike.  A row without doc_id stays only if no copy has one.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content_key", F.unhex(F.md5("text")))
    rows = texts.select("doc_id", "content_key", F.sha2("text", 256).alias("text_sha256"))
    repeated = rows.groupBy("content_key").agg(F.count("*").alias("n")).where("n > 1").select("content_key")
    equal = texts.join(looked_up(repeated, "repeated-keys"), "content_key", "left_semi").groupBy("content_key", "text").agg(
        chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = equal.select("content_key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    return rows.join(groups, ["content_key", "text_sha256"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")
