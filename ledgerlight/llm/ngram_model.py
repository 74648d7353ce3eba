"""Bigram language model of a corpus: counted, stored as trie shards, and applied to whole texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from ledgerlight.llm import ngram_trie
from ledgerlight.llm.scratch import scratch_folder
from ledgerlight.llm.words import bound_batches, hashed_words, text_slices

END = np.uint64(0x5851F42D4C957F2D)
ADDED = 0.1
DISCOUNT = 0.75
FLUSH_TOKENS = 4_000_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and where each text begins."""
    words, starts = hashed_words(texts)
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts))


def _contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text begins after an END."""
    return np.concatenate(([END], tokens[:-1])) if len(tokens) else tokens


def _shard_of(tokens: np.ndarray, bits: int) -> np.ndarray:
    return (tokens >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(tokens), np.int64)


def _counted(tokens: np.ndarray, bits: int) -> pa.RecordBatch:
    """Distinct contexts with counts, and their followers with counts, as one row per shard."""
    contexts, followers = _contexts(tokens), (tokens >> np.uint64(32)).astype(np.uint32)
    order = np.lexsort((followers, contexts))
    contexts, followers = contexts[order], followers[order]
    fresh = np.concatenate(([True], contexts[1:] != contexts[:-1]))
    pair = np.flatnonzero(fresh | np.concatenate(([True], followers[1:] != followers[:-1])))
    first = np.flatnonzero(fresh)
    times = np.diff(np.append(pair, len(contexts))).astype(np.uint32)
    kinds = np.diff(np.append(np.searchsorted(pair, first), len(pair))).astype(np.uint32)
    edges = np.searchsorted(_shard_of(contexts[first], bits), np.arange((1 << bits) + 1))
    ends = np.concatenate(([0], np.cumsum(kinds, dtype=np.int64)))[edges]
    rows = [(k, contexts[first[a:b]].tobytes(), kinds[a:b].tobytes(), followers[pair[c:d]].tobytes(), times[c:d].tobytes())
            for k, (a, b, c, d) in enumerate(zip(edges, edges[1:], ends, ends[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["shard", "words", "kinds", "followers", "times"])


def _merged(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Words with counts and (context, follower) pairs with counts of one shard."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])
    contexts = np.repeat(column("words", np.uint64), column("kinds", np.uint32))
    followers, times = column("followers", np.uint32), column("times", np.uint32)
    order = np.lexsort((followers, contexts))
    contexts, followers, times = contexts[order], followers[order], times[order].astype(np.int64)
    fresh = np.concatenate(([True], contexts[1:] != contexts[:-1]))
    first = np.flatnonzero(fresh)
    pair = np.flatnonzero(fresh | np.concatenate(([True], followers[1:] != followers[:-1])))
    return contexts[first], np.add.reduceat(times, first), contexts[pair], followers[pair], np.add.reduceat(times, pair)


@dataclass(frozen=True)
class NgramModel:
    """Where the shards are, and the number of tokens and distinct tokens that they were made from."""

    shards: dict[int, str]
    bits: int
    tokens: int
    distinct: int
    shared: bool


def train(docs: DataFrame) -> NgramModel:
    """Count all words and word pairs of ``docs`` (column text) and store them as trie shards.

    The number of shards follows the number of input partitions, so that each is
    built in bounded memory.  Shards are files in the session's shared folder.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    bits = max(0, (docs.rdd.getNumPartitions() - 1).bit_length())
    folder = scratch_folder(spark, "ngram-trie")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in text_slices(batches):
            waiting.append(_tokens(batch.column(0))[0])
            if sum(map(len, waiting)) >= FLUSH_TOKENS:
                yield _counted(np.concatenate(waiting), bits)
                waiting = []
        if waiting and sum(map(len, waiting)):
            yield _counted(np.concatenate(waiting), bits)

    def build(table: pa.Table) -> pa.Table:
        words, counts, *pairs = _merged(table)
        name = f"{path}/{uuid.uuid4().hex}.arrow"
        with fs.FileSystem.from_uri(folder)[0].open_output_stream(name) as sink:
            ngram_trie.save_shard(ngram_trie.build_shard(words, counts, *pairs, bits, DISCOUNT), sink)
        return pa.table({"shard": table.column("shard")[:1], "file": [name], "tokens": [int(counts.sum())],
                         "distinct": [len(words)]})

    parts = docs.select("text").mapInArrow(
        count, "shard long, words binary, kinds binary, followers binary, times binary")
    built = parts.groupBy("shard").applyInArrow(build, "shard long, file string, tokens long, distinct long").collect()
    shared = isinstance(store, fs.LocalFileSystem)
    if not shared:
        for row in built:
            spark.sparkContext.addFile(f"{folder}/{row['file'].rpartition('/')[2]}")
    return NgramModel({row["shard"]: row["file"] for row in built}, bits, sum(row["tokens"] for row in built),
                      sum(row["distinct"] for row in built), shared)


def _score(tokens: np.ndarray, model: NgramModel, shards: dict[int, ngram_trie.Shard]) -> tuple[np.ndarray, ...]:
    """Per token: training count, probability by itself, and probability after its context."""
    words, places = np.unique(tokens, return_inverse=True)
    ranks, counts, free = np.full(len(words), -1), np.zeros(len(words), np.int64), np.ones(len(words))
    owners = _shard_of(words, model.bits)
    for k, shard in shards.items():
        a, b = np.searchsorted(owners, (k, k + 1))
        ranks[a:b] = shard.rank(words[a:b])
        known = a + np.flatnonzero(ranks[a:b] >= 0)
        counts[known] = shard.count[ranks[known]]
        free[known] = ngram_trie.restored(shard.free[ranks[known]])
    alone = (counts + ADDED) / (model.tokens + ADDED * (model.distinct + 1))
    before = np.concatenate((places[tokens == END][:1], places[:-1]))
    share = np.zeros(len(tokens))
    order = np.argsort(before, kind="stable")
    edges = np.searchsorted(owners[before[order]], np.arange((1 << model.bits) + 1))
    for k, shard in shards.items():
        at = order[edges[k]:edges[k + 1]]
        at = at[ranks[before[at]] >= 0]
        share[at] = shard.follower_share(ranks[before[at]], (tokens[at] >> np.uint64(32)).astype(np.uint32))
    return counts[places], alone[places], share + free[before] * alone[places]


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probability of every whole text under the model.

    Takes doc_id and text (null counts as empty).  Returns one row per input row:
    doc_id, n_tokens (words and one end), n_known, train_tokens, base_score (each
    token by itself) and score (each token after the one before it).
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {k: ngram_trie.Shard(file if model.shared else SparkFiles.get(file.rpartition("/")[2]), model.bits)
                  for k, file in sorted(model.shards.items())}
        for batch in text_slices(batches):
            tokens, starts = _tokens(batch.column(1))
            if not len(tokens):
                continue
            counts, alone, after = _score(tokens, model, shards)
            sums = [np.add.reduceat(x, starts[:-1]) for x in ((counts > 0).astype(np.int64), np.log10(alone), np.log10(after))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), pa.array(sums[0]),
                 pa.array(np.full(batch.num_rows, model.tokens)), pa.array(sums[1]), pa.array(sums[2])],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                                    "base_score double, score double")


def held_out_scores(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Scores of all documents by a model that has not seen one fold of them; adds held_out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    model = train(docs.where(F.coalesce(fold, F.lit(1)) != 0))
    return score(docs, model).select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "n_tokens",
                                     "n_known", "train_tokens", "base_score", "score")
