"""Jobs that apply the text operators to the tables of a folder.

Each takes (spark, source_dir).  Tokenizer files are found through the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlight.llm import (collocations, decontamination, exact_copies, html_content, language, ngram_model, packing,
                             secret_scan, shingle_join, whitening)
from ledgerlight.llm.scratch import scratch_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def held_out_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on nine tenths of them."""
    return ngram_model.held_out_scores(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(_table(spark, source_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return packing.best_two_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page from its text, markup and address."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = _table(spark, source_dir, "pages").select(
        F.col("page_id").alias("row_id"),
        F.regexp_replace("html", r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[^>]*>", " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"))
    return language.identify_languages(pages).withColumnRenamed("row_id", "page_id")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return shingle_join.similarity_components(_table(spark, source_dir, "documents"), words=4, percent=85)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the base kinds, and all spans."""
    versions = _table(spark, source_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secret_scan.scan_versions(versions, scratch_folder(spark, "secret-ledger"))

    def joined(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))
    base = of(*secret_scan.BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_content.extract_main_text(_table(spark, source_dir, "pages"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of each group of identical documents stays: the one with the largest id."""
    return exact_copies.copy_groups(_table(spark, source_dir, "documents"), keep="largest")


def evaluation_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of the evaluation set."""
    return decontamination.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return collocations.collocations(_table(spark, source_dir, "documents"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the four directions of largest variance, one row for each direction.

    ``deviation`` is null where the exact distance needs more than 64 bits;
    ``exact_deviation`` has up to 38 digits.
    """
    vectors = whitening.whole_vectors(_table(spark, source_dir, "embeddings"))
    model = whitening.fit(vectors)
    explained = F.array(*map(F.lit, model.explained[:4])).cast("array<double>")
    return whitening.whiten(vectors, model, 4).select(
        "vec_id", "deviation", F.posexplode("coordinates").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"), F.col("deviation").alias("exact_deviation"))
