"""Words of whole texts as 64-bit hashes, one Arrow batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Only the letters A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1_000_000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of about 4 MB, unless it names a size itself.

    By default ten thousand texts travel at once, and each task keeps several copies of them.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, "4m")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``SLICE_BYTES`` of text, so that memory doesn't follow the batch size.

    A longer text has a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            limit = (total[begin - 1] if begin else 0) + SLICE_BYTES
            end = max(begin + 1, int(np.searchsorted(total, limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts).

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    if not filled.all():
        starts = np.concatenate(([0], np.cumsum(filled, dtype=np.int64)))[starts]
        words = words.filter(pa.array(filled))
    encoded = words.dictionary_encode()
    values = encoded.dictionary.to_numpy(zero_copy_only=False)
    distinct = pd.util.hash_array(values, categorize=False) if len(values) else np.empty(0, np.uint64)
    return distinct[encoded.indices.to_numpy(zero_copy_only=False)], starts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their high bits depend on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    A text with fewer words counts as one shingle, a text without words as none.
    """
    words, starts = hashed_words(texts)
    rolled = words[: max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        rolled = rolled * MULTIPLIER + words[k:len(words) - size + 1 + k]
    rolled = mixed(rolled)
    sets = []
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if end - begin >= size:
            sets.append(np.unique(rolled[begin:end - size + 1]))
        else:
            short = np.full(min(1, end - begin), end - begin, np.uint64)
            for word in words[begin:end]:
                short = short * MULTIPLIER + word
            sets.append(mixed(short))
    return sets
