"""From raw documents to packed training sequences, stage by stage.

A stage takes (spark, docs, source_dir).  Each but the last returns the documents
that it keeps, with the columns that they came with.  Documents without an id
are judged like all others; among copies, one with an id is preferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlight.llm import decontamination, exact_copies, language, packing, shingle_join
from ledgerlight.llm.scratch import looked_up, written


def _keyed(docs: DataFrame) -> DataFrame:
    """Each whole row as ``doc`` beside a key of what it is judged by, as an id may be missing or stand for several texts."""
    judged = [x for x in ("doc_id", "text", "lang", "source") if x in docs.columns]
    return docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(*judged).alias("row_key"))


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents of all rows but those with one of the keys."""
    return rows.join(looked_up(keys.select("row_key").distinct(), "dropped"), "row_key", "left_anti").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without letters.

    If no document declares a language, only those without letters go.
    """
    rows = _keyed(docs)
    found = language.identify_languages(rows.select(
        F.col("row_key").alias("row_id"), "doc.text", F.col("doc.lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("doc.source").alias("host")))
    rejected = found.where((F.col("language") == language.UNKNOWN) & F.col("probability").isNotNull())
    return _without(rows, rejected.withColumnRenamed("row_id", "row_key"))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of identical texts, also where a row is repeated with its id."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
                       .alias("row_key"))
    copies = written(exact_copies.copy_groups(docs).where("group_size > 1").groupBy(
        F.xxhash64("doc_id", "text_sha256").alias("row_key")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "copies")
    repeated = looked_up(copies.where("kept").select("row_key"), "repeated-rows")
    again = rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return _without(rows, copies).unionByName(again.select("doc.*"))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    rows = _keyed(docs)
    others = written(shingle_join.similarity_components(rows.select(F.col("row_key").alias("doc_id"), "doc.text")).where(
        "component_id <> doc_id").select(F.col("doc_id").alias("row_key"), "component_id"), "near-copies")
    members = others.unionByName(others.select(F.col("component_id").alias("row_key"), "component_id").distinct())
    members = written(rows.select("row_key", "doc.doc_id").join(looked_up(members, "near-copy-groups"), "row_key"),
                      "near-copy-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))["row_key"]
    kept = members.groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    return _without(rows, members.select("row_key").join(kept, "row_key", "left_anti"))


def without_evaluation_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the evaluation set."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    rows = _keyed(docs)
    found = decontamination.contaminated(rows.select(F.col("row_key").alias("doc_id"), "doc.text"), items)
    return _without(rows, found.withColumnRenamed("doc_id", "row_key"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2,048 tokens."""
    return packing.best_two_fit(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("without_evaluation_passages", without_evaluation_passages),
    ("packed", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name)
    return docs
