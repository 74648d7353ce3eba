"""Compact memory-mapped trie of words and their followers.

Entries lie in numbered buckets.  A bucket's number is written in unary code in
a bit vector, as in an Elias-Fano list, so that the vector is also the monotone
pointer to where a bucket begins; the other 32 bits of an entry are stored as
they are, sorted inside the bucket.  Words have buckets by the leading bits of
their hash, followers have the rank of their context as bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

STEPS_PER_DECADE = 4096


def quantised(probability: np.ndarray) -> np.ndarray:
    """Negative decimal logarithm in 16 bits."""
    return np.minimum(np.rint(-np.log10(np.maximum(probability, 1e-15)) * STEPS_PER_DECADE), 65535).astype(np.uint16)


def restored(steps: np.ndarray) -> np.ndarray:
    return 10.0 ** (steps / -STEPS_PER_DECADE)


def unary_buckets(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit vector with a one for each entry and a zero after each bucket, and the zeros before each of its words."""
    ends = np.cumsum(sizes + 1) - 1
    bits = np.ones((int(ends[-1]) // 64 + 1) * 64, np.uint8)
    bits[ends] = 0
    packed = np.packbits(bits, bitorder="little").view(np.uint64)
    zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(packed).astype(np.int64))[:-1]))
    return packed, zeros


def _bucket_begins(bits: np.ndarray, zeros: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Entries before each bucket: find the zero that closes the bucket before it."""
    closing = np.maximum(bucket - 1, 0)
    word = np.searchsorted(zeros, closing, "right") - 1
    rest, window = closing - zeros[word], ~bits[word]
    at = word * 64
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(window & np.uint64((1 << width) - 1)).astype(np.int64)
        skip = rest >= below
        rest = rest - skip * below
        at = at + skip * width
        window = np.where(skip, window >> np.uint64(width), window)
    return np.where(bucket > 0, at + 1 - bucket, 0)


def find(bits: np.ndarray, zeros: np.ndarray, low: np.ndarray, bucket: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted entry in its bucket by successor search, or -1."""
    begin, end = _bucket_begins(bits, zeros, bucket), _bucket_begins(bits, zeros, bucket + 1)
    last = end
    while (open_ := begin < end).any():
        middle = np.minimum((begin + end) // 2, len(low) - 1)
        less = open_ & (low[middle] < wanted)
        begin, end = np.where(less, middle + 1, begin), np.where(open_ & ~less, middle, end)
    found = begin < last
    found[found] = low[begin[found]] == wanted[found]
    return np.where(found, begin, -1)


def build_shard(words: np.ndarray, counts: np.ndarray, contexts: np.ndarray, followers: np.ndarray,
                times: np.ndarray, shard_bits: int, discount: float) -> dict[str, np.ndarray]:
    """Levels of one shard from sorted distinct words and sorted (context, follower) pairs with their counts."""
    depth = max(1, int(len(words)).bit_length())
    bucket = ((words << np.uint64(shard_bits)) >> np.uint64(64 - depth)).astype(np.int64)
    word_bits, word_zeros = unary_buckets(np.bincount(bucket, minlength=1 << depth))
    parents = np.searchsorted(words, contexts)
    share = (times - discount) / counts[parents]
    follower_bits, follower_zeros = unary_buckets(np.bincount(parents, minlength=len(words)))
    free = 1.0 - np.bincount(parents, weights=share, minlength=len(words))
    return {"depth": np.array([depth]), "word_bits": word_bits, "word_zeros": word_zeros,
            "word_low": _low(words, shard_bits + depth), "count": counts, "free": quantised(free),
            "follower_bits": follower_bits, "follower_zeros": follower_zeros, "follower_low": followers,
            "share": quantised(share)}


def _low(words: np.ndarray, skip: int) -> np.ndarray:
    return ((words << np.uint64(skip)) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """Lookups in one memory-mapped shard file."""

    def __init__(self, path: str, shard_bits: int):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        for name in table.column_names:
            setattr(self, name, table.column(name).chunk(0).values.to_numpy())
        self.shard_bits = shard_bits

    def rank(self, words: np.ndarray) -> np.ndarray:
        depth = int(self.depth[0])
        bucket = ((words << np.uint64(self.shard_bits)) >> np.uint64(64 - depth)).astype(np.int64)
        return find(self.word_bits, self.word_zeros, self.word_low, bucket, _low(words, self.shard_bits + depth))

    def follower_share(self, ranks: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Discounted share of each follower after its context, 0 where it never followed."""
        if not len(self.follower_low):
            return np.zeros(len(ranks))
        at = find(self.follower_bits, self.follower_zeros, self.follower_low, ranks, followers)
        return np.where(at >= 0, restored(self.share[at]), 0.0)


def save_shard(levels: dict[str, np.ndarray], sink: pa.NativeFile) -> None:
    table = pa.table({name: pa.array([values], pa.list_(pa.from_numpy_dtype(values.dtype))) for name, values in levels.items()})
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
