"""Token ids of whole documents, packed into training sequences of a fixed length."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ledgerlight.llm.scratch import looked_up, written
from ledgerlight.llm.words import bound_batches, text_slices

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS, SETTINGS = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


class Vocabulary(NamedTuple):
    """A list of byte strings and ranks of fixed size, and the special tokens with their ids."""

    ranks: bytes
    special: tuple[tuple[str, int], ...]


def read_vocabulary(spark: SparkSession, tokenizer_dir: str) -> Vocabulary:
    """The tokenizer's files as far as they decide about ids."""
    ranks, settings = (bytes(spark.read.format("binaryFile").load(f"{tokenizer_dir.rstrip('/')}/{name}").first()["content"])
                       for name in (RANKS, SETTINGS))
    return Vocabulary(ranks, tuple((x["content"], x["id"]) for x in json.loads(settings)["added_tokens"]))


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Byte-level encoder; a worker keeps it for its next task."""
    pairs = map(bytes.split, vocabulary.ranks.splitlines())
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, special_tokens=dict(vocabulary.special),
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a whole text; the string of a special token is that token."""
    return encoding.encode_to_numpy(text or "", allowed_special="all")


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Piece lengths of a document: full pieces, with what is left over in front."""
    rest = total % capacity
    return [rest] * bool(rest) + [capacity] * (total // capacity)


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text and a closing ``end_id``; only longer ones are cut.

    Returns doc_id, piece, start (ids of the document before it), length, ids
    (unsigned little-endian 32-bit), and the task with the piece's running number
    among those of its length there.  A null text counts as empty and is one
    piece holding the closing id; repeated rows are separate documents.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, tokenizer_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = encoder(shared.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in text_slices(batches):
            owners, pieces, starts, lengths, ids, places = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = np.append(token_ids(encoding, text), end_id).astype("<u4")
                begin = 0
                for piece, length in enumerate(cut_lengths(len(tokens), capacity)):
                    owners.append(row)
                    pieces.append(piece)
                    starts.append(begin)
                    lengths.append(length)
                    ids.append(tokens[begin:begin + length].tobytes())
                    places.append(seen[length])
                    seen[length] += 1
                    begin += length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([task] * len(places), pa.int64()), pa.array(places, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "task", "place"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary, task long, place long")


def bin_patterns(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """How often to use which combination of lengths, so that every piece has a place.

    ``counts[n]`` is the number of pieces of length n.  A sequence is filled with
    the longest piece that fits, again and again.  Then its shortest piece gives
    way to two waiting ones, if together they fit the wider gap more tightly.
    Pieces of one length are alike, so a combination is repeated as long as its
    lengths last: the work depends on the capacity, not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    patterns = []
    while left.any():
        chosen, room = [], capacity
        while room and len(fitting := np.flatnonzero(left[:room + 1])):
            chosen.append(int(fitting[-1]))
            left[chosen[-1]] -= 1
            room -= chosen[-1]
        if room:
            wider = room + chosen[-1]
            waiting = np.flatnonzero(left[:wider])
            partners = np.searchsorted(waiting, wider - waiting, "right") - 1
            sums = np.where(partners >= 0, waiting + waiting[partners], 0)
            sums[(waiting[partners] == waiting) & (left[waiting] < 2)] = 0
            if len(sums) and sums.max() > chosen[-1]:
                best = int(sums.argmax())
                left[chosen.pop()] += 1
                chosen += sorted((int(waiting[best]), int(waiting[partners[best]])), reverse=True)
                left[chosen[-1]] -= 1
                left[chosen[-2]] -= 1
        lengths, uses = np.unique(chosen, return_counts=True)
        more = int((left[lengths] // uses).min())
        left[lengths] -= uses * more
        patterns.append((1 + more, chosen))
    return patterns


def _slots(patterns: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows of length, first rank among pieces of that length, first sequence and offset, in order."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def best_two_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence_id and an offset there, in place of its task and number.

    Takes all rows of ``token_pieces`` with the same ``capacity``; columns may
    be added or left out.  The driver sees the number of pieces per length only.
    Every piece then finds its place by its rank among the pieces of its length,
    which comes from counts per task.
    """
    bound_batches(pieces.sparkSession)
    pieces = written(pieces, "pieces")
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots = _slots(bin_patterns(counts, capacity))
    shift = np.int64(1) << 48
    keys = slots[:, 0] * shift + slots[:, 1]
    names = [x for x in pieces.columns if x not in ("task", "place")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("place").to_numpy() + batch.column("before").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * shift + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in names), pa.array(slots[at, 2] + rank - slots[at, 1]),
                 pa.array(slots[at, 3])], [*names, "sequence_id", "offset"])

    schema = T.StructType([*(pieces.schema[x] for x in names), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return pieces.join(looked_up(tasks, "places"), ["length", "task"]).mapInArrow(place, schema)
