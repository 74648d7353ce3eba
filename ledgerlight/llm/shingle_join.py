"""Exact Jaccard similarity join on word shingles, by grouped prefixes.

Shingles are put into one total order, from rare to frequent.  Two sets can
only be similar enough if their prefixes in that order share a shingle.
Documents with equal sets count once, and sets with the same prefix and size
form one group; groups that share a prefix shingle meet in the bundle of the
first group having it, are expanded to their members and verified on whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlight.llm import count_vectors
from ledgerlight.llm.components import component_labels
from ledgerlight.llm.scratch import written
from ledgerlight.llm.words import bound_batches, shingle_sets, text_slices

BUCKET_BITS = 20
BLOCK_SHINGLES = 4_000_000
BROADCAST_IDS = 2_000_000


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _bucket_counts(docs: DataFrame, words: int) -> np.ndarray:
    """Documents per hash bucket of shingles, over all texts: a table of fixed size that orders shingles."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column(0), words)
            if sets:
                total += np.bincount(_buckets(np.concatenate(sets)), minlength=len(total))
        yield from count_vectors.sliced(total)

    return count_vectors.summed(docs.select("text").mapInArrow(count, count_vectors.SCHEMA), 1 << BUCKET_BITS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles per hash bucket, with two to four buckets for each shingle.

    Two sets differ in at least as many shingles as their signatures in buckets.
    """
    depth = max(6, (2 * len(shingles)).bit_length())
    return (np.bincount((shingles >> np.uint64(64 - depth)).astype(np.int64), minlength=1 << depth) & 1).astype(np.uint8)


def may_link(sizes: np.ndarray, signatures: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have another one that sizes and signatures don't rule out; the sets come in order of size."""
    found = np.zeros(len(sizes), bool)
    depths = np.array([len(x) for x in signatures])
    ends = np.searchsorted(sizes * percent, 100 * sizes, "right")
    for depth in np.unique(depths):
        rows = np.flatnonzero(depths == depth)
        first = rows[0]
        folded = np.stack([np.packbits(np.bitwise_xor.reduce(x.reshape(depth, -1), axis=1))
                           for x in signatures[first:ends[rows[-1]]]])
        for k in rows:
            apart = np.bitwise_count(folded[k + 1 - first:ends[k] - first] ^ folded[k - first]).sum(axis=1, dtype=np.int64)
            near = k + 1 + np.flatnonzero(apart * (100 + percent) <= (100 - percent) * (sizes[k + 1:ends[k]] + sizes[k]))
            found[near] = True
            found[k] |= len(near) > 0
    return found


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, digests of the set and of its group, and the prefix, rarest shingles first."""
    shared = docs.sparkSession.sparkContext.broadcast(_bucket_counts(docs, words))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in text_slices(batches):
            sizes, keys, groups, prefixes, signatures = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                n = len(shingles)
                order = np.argsort(counts[_buckets(shingles)], kind="stable")
                prefix = shingles[order[:n + (-percent * n // 100) + 1 if n else 0]].tobytes()
                sizes.append(n)
                keys.append(hashlib.md5(shingles.tobytes()).digest())
                groups.append(hashlib.md5(prefix + n.to_bytes(8, "little")).digest())
                prefixes.append(prefix)
                signatures.append(np.packbits(signature(shingles)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(groups, pa.binary()), pa.array(prefixes, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "group_key", "prefix", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        features, "doc_id long, n_shingles long, set_key binary, group_key binary, prefix binary, "
        "signature binary")


def _postings(groups: DataFrame) -> DataFrame:
    """One row per group and shingle of its prefix."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [np.frombuffer(x, np.int64) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *prefixes])),
                 pa.array(np.repeat(batch.column(0).to_numpy(), [len(x) for x in prefixes]))], ["shingle", "lead"])

    return groups.select("lead", "prefix").mapInArrow(spread, "shingle long, lead long")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [x.tobytes() for x in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["member", "shingles"])

    return docs.select("member", "text").mapInArrow(convert, "member long, shingles binary")


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs whose intersection is at least ``percent`` of their union."""
    sizes = np.array([len(x) for x in sets], np.int64)
    local = np.unique(np.concatenate(sets), return_inverse=True)[1] if sets else np.empty(0, np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    present = np.zeros(int(local.max()) + 1 if len(local) else 0, np.int32)
    waiting, links = np.flatnonzero(sizes), []
    while len(waiting):
        frontier, waiting = [int(waiting[0])], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            own = local[starts[at]:starts[at + 1]]
            near = waiting[(sizes[waiting] * 100 >= percent * sizes[at]) & (sizes[at] * 100 >= percent * sizes[waiting])]
            if not len(near):
                continue
            present[own] = 1
            flat = np.concatenate([local[starts[k]:starts[k + 1]] for k in near])
            common = np.add.reduceat(present[flat], np.concatenate(([0], np.cumsum(sizes[near])[:-1])))
            present[own] = 0
            found = near[100 * common >= percent * (sizes[at] + sizes[near] - common)]
            links += [(at, int(k)) for k in found]
            frontier += found.tolist()
            waiting = np.setdiff1d(waiting, found, assume_unique=True)
    return links


def _dealt(bundles: DataFrame, percent: int) -> DataFrame:
    """Members that have another one of similar size in their bundle.

    In order of size, the next or the one before is then similar too.  A large
    bundle is dealt out as pairs of blocks of bounded size.
    """
    by_size = Window.partitionBy("bundle").orderBy("n_shingles")
    smaller, larger = F.lag("n_shingles").over(by_size), F.lead("n_shingles").over(by_size)
    bundles = written(bundles.withColumn("smaller", smaller).withColumn("larger", larger).where(
        f"100 * smaller >= {percent} * n_shingles or 100 * n_shingles >= {percent} * larger").drop("smaller", "larger"),
        "bundles")
    blocks = F.greatest(F.lit(1), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sized = bundles.join(bundles.groupBy("bundle").agg(blocks.alias("blocks")), "bundle")
    own = F.pmod(F.hash("member"), F.col("blocks"))
    return sized.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "bundle", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "member", "n_shingles")


def _promising(dealt: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Members that have another one in their pair of blocks that their signatures don't rule out."""
    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("n_shingles")
        bits = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8)) for x in table.column("signature")]
        keep = may_link(table.column("n_shingles").to_numpy(), bits, percent)
        return table.select(["bundle", "x", "y", "member"]).filter(pa.array(keep))

    return dealt.join(signatures, "member").groupBy("bundle", "x", "y").applyInArrow(
        choose, "bundle long, x int, y int, member long")


def _links(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """A spanning forest of the links inside each pair of blocks."""
    def verify(table: pa.Table) -> pa.Table:
        ids = table.column("member").to_pylist()
        pairs = linked_sets([np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()], percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()),
                         "b": pa.array([ids[k] for _, k in pairs], pa.int64())})

    return dealt.join(sets, "member").groupBy("bundle", "x", "y").applyInArrow(verify, "a long, b long")


def similarity_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable
    by links).  Texts without words, null ones included, are linked with
    nothing.  Rows that share a doc_id are each judged by their own text; a row
    without doc_id gets the component of documents with an equal set, or null.
    """
    bound_batches(docs.sparkSession)
    features = written(_prefixes(docs, words, percent), "prefixes")
    sets = features.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "group_key", "n_shingles").agg(
        F.min("doc_id").alias("member"))
    groups = sets.groupBy("group_key").agg(F.min("member").alias("lead"), F.count("*").alias("members"))
    prefixes = features.select("group_key", "doc_id", "prefix").join(
        groups.withColumn("doc_id", F.col("lead")), ["group_key", "doc_id"]).dropDuplicates(["group_key"])
    postings = _postings(prefixes)
    firsts = postings.groupBy("shingle").agg(F.min("lead").alias("bundle"), F.count("*").alias("sharing")).where(
        "sharing > 1").select("shingle", "bundle")
    met = postings.join(firsts, "shingle").select("bundle", "lead").unionByName(
        groups.where("members > 1").select(F.col("lead").alias("bundle"), "lead")).distinct()
    dealt = written(_dealt(met.join(groups, "lead").join(sets, "group_key").select(
        "bundle", "member", "n_shingles"), percent), "dealt-bundles")
    signatures = features.select(F.col("doc_id").alias("member"), "set_key", "signature").join(
        sets, ["set_key", "member"]).dropDuplicates(["member", "set_key"]).select("member", "signature")
    dealt = written(_promising(dealt, signatures, percent), "promising-members")
    members = dealt.select("member").distinct()
    if members.count() <= BROADCAST_IDS:
        members = F.broadcast(members)
    texts = docs.select(F.col("doc_id").alias("member"), "text").join(members, "member", "left_semi")
    links = _links(dealt, _sets(texts, words), percent)
    labels = component_labels(links).withColumnRenamed("node", "member")
    members = sets.join(labels, "member", "left").select("set_key", F.coalesce("label", "member").alias("component"))
    return features.join(members, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
