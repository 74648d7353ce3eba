"""Documents that hold passages of evaluation sets, by SimHash of item-sized windows."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlight.llm.columns import once
from ledgerlight.llm.scratch import written

SHINGLE = 5
LITERAL_SHINGLES = 200_000


def words_of(text: Column) -> Column:
    """Lower-case words between white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda x: x != "")


def _shingles(words: Column, step: int = 1) -> Column:
    """Hashes of the 5-word shingles that begin at every ``step``-th word."""
    def of(known: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(known) - SHINGLE, F.lit(step))
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(known, i + k) for k in range(SHINGLE))))
        return F.when(F.size(known) >= SHINGLE, hashes).otherwise(F.array().cast("array<bigint>"))
    return once(words, of)


def _fingerprint(shingles: Column) -> Column:
    """64-bit SimHash: each bit is the majority of that bit over all shingles."""
    def bit(known: Column, b: int) -> Column:
        votes = F.aggregate(known, F.lit(0), lambda n, x: n + F.when(
            F.shiftrightunsigned(x, b).bitwiseAND(F.lit(1)) == 1, 1).otherwise(-1))
        return F.when(votes > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    return once(shingles, lambda known: reduce(lambda x, y: x.bitwiseOR(y), (bit(known, b) for b in range(64))))


def _blocks(radius: int) -> Column:
    """The fingerprint cut into ``radius`` + 1 numbered blocks: within the radius one block is equal."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(
        F.lit((1 << (b - a)) - 1)).alias("value")) for k, (a, b) in enumerate(zip(edges, edges[1:]))))


def _touching(docs: DataFrame, shingles: DataFrame, step: int) -> DataFrame:
    """Documents (doc_id, words, key) with an item's shingle at one of every ``step`` positions.

    The key stands for id and words together, as an id may be missing or used twice.
    """
    words = words_of(F.col("text"))
    if shingles.count() <= LITERAL_SHINGLES:
        known = [row[0] for row in shingles.collect()]
        found = docs.where(F.exists(_shingles(words, step), lambda x: x.isin(known)))
    else:
        key = F.xxhash64("doc_id", "text")
        ids = docs.select(key.alias("key"), F.explode(_shingles(words, step)).alias("shingle")).join(
            shingles, "shingle", "left_semi").select("key").distinct()
        found = docs.withColumn("key", key).join(ids, "key", "left_semi")
    return found.select("doc_id", words.alias("words")).withColumn("key", F.xxhash64("doc_id", "words")).dropDuplicates(["key"])


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two shingle arrays; a shingle weighs as often as it occurs."""
    def total(pick: Callable[..., Column]) -> Column:
        return F.aggregate(F.array_union(a, b), F.lit(0), lambda n, s: n + pick(
            *(F.size(F.filter(x, lambda y: y == s)) for x in (a, b))))
    return total(F.least) / total(F.greatest)


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 19) -> DataFrame:
    """Pairs of documents and evaluation items whose passage they hold.

    Takes doc_id and text, and item_id and text.  A window as long as the item
    that is similar to it shares most shingles with it, so one of every few
    positions of the document has an item's shingle; windows are laid there.
    Equal windows count once.  Their fingerprints meet those of the items of their
    length within ``radius`` bits by equal blocks, and the shingles of each such pair
    are compared.  Returns doc_id, item_id, similarity (of the best window).  Null
    texts and items of fewer than five words match nothing; documents without an id
    that hold an item share one row.
    """
    listed = written(items.select("item_id", words_of(F.col("text")).alias("words")).where(
        F.size("words") >= SHINGLE), "evaluation-items")
    sized = written(listed.select("item_id", F.size("words").alias("length"), _shingles(F.col("words")).alias("shingles"))
                    .withColumn("fingerprint", _fingerprint(F.col("shingles"))), "evaluation-items")
    step = max(1, min(4, (sized.agg(F.min("length")).first()[0] or SHINGLE) - SHINGLE + 1))
    anchors = sized.select("length", F.posexplode("shingles").alias("behind", "shingle")).distinct()
    hits = written(_touching(docs, anchors.select("shingle").distinct(), step), "touching-documents")
    starts = hits.select("key", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle")).join(
        anchors, "shingle").select("key", F.greatest(F.col("at") - F.col("behind"), F.lit(0)).alias("begin"),
                                   "length").distinct()
    laid = starts.join(hits, "key").select("doc_id", "length", F.slice("words", F.col("begin") + 1, F.col("length")).alias("words"))
    windows = written(laid.select("doc_id", "length", _shingles(F.col("words")).alias("shingles")), "windows").withColumn(
        "window", F.xxhash64("length", "shingles"))
    distinct = written(windows.dropDuplicates(["window"]).select(
        "window", "length", "shingles", _fingerprint(F.col("shingles")).alias("fingerprint")), "fingerprints")
    left = distinct.select("window", "length", "fingerprint", F.inline(_blocks(radius)))
    right = sized.select("item_id", "length", F.col("fingerprint").alias("other"), F.inline(_blocks(radius)))
    near = left.join(right, ["length", "block", "value"]).where(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius).select("window", "item_id").distinct()
    same = near.join(distinct.select("window", F.col("shingles").alias("a")), "window").join(
        sized.select("item_id", F.col("shingles").alias("b")), "item_id").select(
        "window", "item_id", _similarity("a", "b").alias("similarity")).where(F.col("similarity") >= similarity)
    return windows.select("doc_id", "window").join(same, "window").groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"))
