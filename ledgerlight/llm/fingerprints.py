"""Winnowed fingerprints of whole texts, and how alike two of them are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerlight.llm.words import MULTIPLIER, bound_batches, mixed

GRAM = 16
WINDOW = 32
BLOCK = 1 << 20
PRINT = T.StructType([T.StructField(x, T.ArrayType(T.IntegerType())) for x in ("hashes", "places")])


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Rolling hash of every run of ``gram`` codes, joined from runs of 1, 2, 4, ... codes."""
    run, size, factor = codes.astype(np.uint64), 1, int(MULTIPLIER)
    done, length = np.zeros(len(codes) + 1, np.uint64), 0
    while True:
        if gram & size:
            done = done[:len(codes) - length - size + 1] * np.uint64(factor) + run[length:length + len(codes) - length - size + 1]
            length += size
        if length == gram:
            return mixed(done)
        run = run[:-size] * np.uint64(factor) + run[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)


def winnowed(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes and places of the runs of ``gram`` characters that a text is known by.

    Of every ``window`` neighbouring runs the one with the smallest hash is taken,
    of equal ones the rightmost.  So two texts that share a passage of
    ``gram + window - 1`` characters share a hash from it.  A text shorter than
    that has one window, one shorter than ``gram`` is a single run.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    gram = min(gram, len(codes))
    window = min(window, len(codes) - gram + 1)
    chosen = []
    for begin in range(0, len(codes) - gram - window + 2, BLOCK):
        hashes = gram_hashes(codes[begin:begin + BLOCK + gram + window - 2], gram) >> np.uint64(32)
        least = hashes << np.uint64(32) | np.arange(len(hashes), 0, -1, dtype=np.uint64)
        size = 1
        while size < window:
            step = min(size, window - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        fresh = least[np.concatenate(([True], least[1:] != least[:-1]))]
        chosen.append((begin + len(hashes) - (fresh & np.uint64(0xFFFFFFFF)).astype(np.int64), (fresh >> np.uint64(32)).astype(np.uint32)))
    places, hashes = (np.concatenate(x) for x in zip(*chosen))
    first = np.concatenate(([True], places[1:] != places[:-1]))
    return hashes[first], places[first]


@F.arrow_udf(PRINT)
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each whole text; null counts as empty and has no hashes."""
    found = [winnowed(text or "") for text in texts.to_pylist()]
    ends = pa.array(np.cumsum([0, *(len(hashes) for hashes, _ in found)]), pa.int32())
    hashes, places = (np.concatenate([np.empty(0, np.int32), *(x.astype(np.uint32).view(np.int32) for x in column)])
                      for column in (zip(*found) if found else ((), ())))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(hashes, pa.int32())),
                                       pa.ListArray.from_arrays(ends, pa.array(places, pa.int32()))], ["hashes", "places"])


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two without any."""
    together = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(a["hashes"], b["hashes"])) / together)


def written_out(print_: Column) -> Column:
    """A fingerprint as text: hexadecimal hashes with their places, in order."""
    return F.array_join(F.transform(F.arrays_zip(print_["hashes"], print_["places"]), lambda x: F.concat_ws(
        "@", F.lower(F.hex(x["hashes"].cast("long").bitwiseAND(0xFFFFFFFF))), x["places"])), " ")


def compared(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike these and the next texts are.

    Takes the texts in columns text, edited and next (null counts as empty).
    Replaces them by fingerprint, edited_fingerprint, near_edited and near_next and
    leaves all other columns and rows as they are.  Equal texts have equal fingerprints.
    """
    bound_batches(versions.sparkSession)
    texts = ("text", "edited", "next")
    others = [x for x in versions.columns if x not in texts]
    prints = versions.select(*others, *(fingerprint(x).alias(x) for x in texts))
    return prints.select(
        *others, written_out(F.col("text")).alias("fingerprint"), written_out(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next")).alias("near_next"))
