"""Credentials in versioned texts, found once per distinct content and rule version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlight.llm.scratch import written

RULE_VERSION = "2"
BASE_KINDS = ("assign", "access", "hex")
#: Kind, pattern, and the group and least length that make a match a finding.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("key_block", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
    ("bearer", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
)
FINDINGS = "blob string, rule_version string, spans array<struct<start:long,rank:int,kind:string,end:long>>"


def _matches(blobs: DataFrame, rank: int) -> DataFrame:
    """Findings of one rule: blob, start, rank, kind, end in code points."""
    kind, pattern, group, least = RULES[rank]
    regex = F.lit(pattern)
    found = blobs.where(F.col("text").rlike(pattern)).select("blob", F.posexplode(F.arrays_zip(
        F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", regex, F.lit(0)).alias("whole"),
        F.regexp_extract_all("text", regex, F.lit(group)).alias("part"))).alias("at", "x"))
    before = Window.partitionBy("blob").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("x.gap") + F.coalesce(F.length("x.whole"), F.lit(0))).over(before)
    return found.select("blob", "x.part", F.length("x.whole").alias("size"), end.alias("end")).where(
        F.length("part") >= least).select("blob", (F.col("end") - F.col("size")).alias("start"),
                                          F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), "end")


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """All findings of each distinct text (blob, text), in order of their start; blobs without any have none."""
    found = _matches(blobs, 0)
    for rank in range(1, len(RULES)):
        found = found.unionByName(_matches(blobs, rank))
    spans = found.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    return blobs.select("blob").join(spans, "blob", "left").select(
        "blob", F.lit(RULE_VERSION).alias("rule_version"),
        F.coalesce("spans", F.expr("array()").cast("array<struct<start:long,rank:int,kind:string,end:long>>")).alias("spans"))


def scan_versions(versions: DataFrame, ledger_dir: str) -> DataFrame:
    """Findings for every path and historical version, scanning only unseen contents.

    ``versions`` has path and text; a null text counts as empty.  The ledger in
    ``ledger_dir`` lists which content was scanned under which rule version, with
    what was found; contents that it lacks are scanned and added.  Returns one
    row per input row: path, blob (SHA-256 of the text) and spans.
    """
    spark = versions.sparkSession
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger_dir)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    ledger = spark.read.schema(FINDINGS).parquet(ledger_dir) if exists else spark.createDataFrame([], FINDINGS)
    seen = ledger.where(F.col("rule_version") == RULE_VERSION)
    unseen = written(texts.select("blob", "text").join(seen.select("blob"), "blob", "left_anti").dropDuplicates(["blob"]),
                     "unseen-blobs")
    scan_blobs(unseen).write.mode("append").parquet(ledger_dir)
    known = spark.read.schema(FINDINGS).parquet(ledger_dir).where(F.col("rule_version") == RULE_VERSION)
    return texts.select("path", "blob").join(known.dropDuplicates(["blob"]).select("blob", "spans"), "blob").select(
        "path", "blob", "spans")
