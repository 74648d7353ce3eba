"""Counting quotient filters: exact counts of runs of 40-bit ids in sorted, compact form.

Ids are first mixed by a permutation, so that runs spread evenly and come back
unchanged.  The top 16 bits are the quotient, which only the lengths of the
slots' runs record; all other bits are kept as remainder, so no two runs of ids
are ever taken for each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlight.llm.words import MULTIPLIER, mixed

ID_BITS = 40
QUOTIENT_BITS = 16
ROUNDS = 2
ROW = "shard int, runs binary, remainders binary, counts binary, large binary"
_LOW = np.uint64(ID_BITS - QUOTIENT_BITS)


def _mask(part: np.ndarray, step: int) -> np.ndarray:
    return mixed((part + np.uint64(step + 1)) * MULTIPLIER) >> np.uint64(64 - ID_BITS)


def permuted(ids: list[np.ndarray]) -> list[np.ndarray]:
    """Mix each place's ids with the place before it, twice around; a single id stays as it is."""
    parts = list(ids)
    for step in range(ROUNDS * len(parts) if len(parts) > 1 else 0):
        place = step % len(parts)
        parts[place] = parts[place] ^ _mask(parts[place - 1], step)
    return parts


def restored(parts: list[np.ndarray]) -> list[np.ndarray]:
    """Undo ``permuted``."""
    ids = list(parts)
    for step in reversed(range(ROUNDS * len(ids) if len(ids) > 1 else 0)):
        place = step % len(ids)
        ids[place] = ids[place] ^ _mask(ids[place - 1], step)
    return ids


class Slots(NamedTuple):
    """Sorted distinct runs of ids, as quotients and remainders, and how often each occurs."""

    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray


def _added_up(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray | None) -> Slots:
    order = np.lexsort((*remainders[::-1], quotients))
    quotients, remainders = quotients[order], remainders[:, order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (quotients[1:] != quotients[:-1]) | (remainders[:, 1:] != remainders[:, :-1]).any(axis=0)
    first = np.flatnonzero(fresh)
    if counts is None:
        totals = np.diff(np.append(first, len(order)))
    else:
        totals = np.add.reduceat(counts[order], first) if len(first) else counts
    return Slots(quotients[first], remainders[:, first], totals)


def counted(ids: list[np.ndarray]) -> Slots:
    """Count runs of two or more ids, given as one array for each place."""
    first, second, *others = permuted(ids)
    low = first & np.uint64((1 << int(_LOW)) - 1)
    return _added_up((first >> _LOW).astype(np.uint16), np.array([low << np.uint64(ID_BITS) | second, *others]), None)


def shard_rows(slots: Slots, bits: int) -> Iterator[pa.RecordBatch]:
    """The filter cut into ``1 << bits`` ranges of quotients, one row for each that holds anything."""
    width = 1 << (QUOTIENT_BITS - bits)
    runs = np.bincount(slots.quotients, minlength=1 << QUOTIENT_BITS).astype(np.uint32).reshape(-1, width)
    ends = np.concatenate(([0], np.cumsum(runs.sum(axis=1, dtype=np.int64))))
    rows = []
    for shard in np.flatnonzero(np.diff(ends)):
        begin, end = ends[shard], ends[shard + 1]
        counts = slots.counts[begin:end]
        rows.append((int(shard), runs[shard].tobytes(), slots.remainders[:, begin:end].tobytes(),
                     np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype(np.int64).tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
                                         ["shard", "runs", "remainders", "counts", "large"])


def merged(table: pa.Table) -> Slots:
    """Add up all filters of one shard."""
    parts = []
    for shard, runs, remainders, counts, large in zip(*(table.column(x).to_pylist() for x in table.column_names)):
        lengths = np.frombuffer(runs, np.uint32)
        quotients = np.repeat(np.arange(len(lengths)) + shard * len(lengths), lengths).astype(np.uint16)
        totals = np.frombuffer(counts, np.uint8).astype(np.int64)
        totals[totals == 255] = np.frombuffer(large, np.int64)
        parts.append((quotients, np.frombuffer(remainders, np.uint64).reshape(-1, len(totals)), totals))
    quotients, remainders, counts = zip(*parts)
    return _added_up(np.concatenate(quotients), np.concatenate(remainders, axis=1), np.concatenate(counts))


def ids_of(slots: Slots) -> tuple[list[np.ndarray], np.ndarray]:
    """The counted runs' ids, one array for each place, and the first place's mixed value."""
    head, *others = slots.remainders
    first = slots.quotients.astype(np.uint64) << _LOW | head >> np.uint64(ID_BITS)
    return restored([first, head & np.uint64((1 << ID_BITS) - 1), *others]), first
