"""Phrases whose words stand together more often than apart, for each language."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as numbers

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlight.llm import quotient_filter
from ledgerlight.llm.scratch import written
from ledgerlight.llm.words import bound_batches, mixed, text_slices

BREAKS = r"[.,;:!?\x0A-\x0D]"
RESERVED = 1 << 24
MARK_BITS = 26
FLUSH_TOKENS = 1_500_000
FLUSH_WORDS = 1_000_000
SPREAD = 64
_PREFIX = 64 - quotient_filter.ID_BITS


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """Distinct words, each token's word, distinct languages, and each token's language.

    Pieces and texts end with a token "." or "", which no word is.
    """
    texts = pc.binary_join_element_wise(batch.column(0).fill_null(""), ".", "")
    lists = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), BREAKS, " . "))
    words = lists.flatten().dictionary_encode()
    languages = batch.column(1).fill_null("und").dictionary_encode()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return (words.dictionary, words.indices.to_numpy(zero_copy_only=False).astype(np.int64), languages.dictionary,
            np.repeat(languages.indices.to_numpy(zero_copy_only=False).astype(np.int64), lengths))


def _hashes(words: pa.Array, languages: pa.Array, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of languages; a word of a language is known by ``mixed(word ^ language)``."""
    found = [pd.util.hash_array(x.to_numpy(zero_copy_only=False).astype(object), categorize=False) for x in (words, languages)]
    return found[0], mixed(found[1] + np.uint64(2 * salt + 1))


def _is_break(words: pa.Array) -> np.ndarray:
    return pc.is_in(words, pa.array(["", "."])).to_numpy(zero_copy_only=False)


def _word_counts(docs: DataFrame, salt: int) -> DataFrame:
    """Every word of every language with its hash and its number of occurrences."""
    keys = ["hash", "lang", "word"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []

        def added_up() -> list[pa.RecordBatch]:
            return pa.concat_tables(waiting).group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns(
                [*keys, "n"]).to_batches()

        for batch in text_slices(batches):
            words, tokens, languages, spoken = _words(batch)
            pairs, times = np.unique(spoken * len(words) + tokens, return_counts=True)
            pairs, times = (x[~_is_break(words)[pairs % len(words)]] for x in (pairs, times))
            word_hashes, language_hashes = _hashes(words, languages, salt)
            of, by = pairs % len(words), pairs // len(words)
            waiting.append(pa.table({"hash": mixed(word_hashes[of] ^ language_hashes[by]).view(np.int64),
                                     "lang": languages.take(pa.array(by)), "word": words.take(pa.array(of)), "n": times}))
            if sum(x.num_rows for x in waiting) >= FLUSH_WORDS:
                yield from added_up()
                waiting.clear()
        if waiting:
            yield from added_up()

    return docs.select("text", "lang").mapInArrow(count, "hash long, lang string, word string, n long").groupBy(*keys).agg(
        F.sum("n").alias("n"))


def vocabulary(docs: DataFrame) -> tuple[DataFrame, np.ndarray, int]:
    """Give every word of every language an id of 40 bits that no other has.

    The id is the top of the word's hash.  Words that share theirs, about one in
    65,000 or fewer, take reserved small ids instead; their hashes, in the order
    of these ids, are returned with the table (id, lang, word, n) and the salt of
    the hashes, which changes until no two hashes are equal.
    """
    for salt in numbers():
        words = written(_word_counts(docs, salt).withColumn("id", F.shiftrightunsigned("hash", _PREFIX)), "word-counts")
        shared = words.groupBy("id").agg(F.collect_list("hash").alias("hashes")).where(
            (F.size("hashes") > 1) | (F.col("id") < RESERVED)).select(F.explode("hashes").alias("hash"))
        special = np.sort(shared.toArrow().column(0).to_numpy().view(np.uint64))
        if len(np.unique(special)) == len(special):
            break
    given = docs.sparkSession.createDataFrame(
        pa.table({"hash": special.view(np.int64), "given": np.arange(1, len(special) + 1)}))
    return words.join(given, "hash", "left").select(F.coalesce("given", "id").alias("id"), "lang", "word", "n"), special, salt


def _marks(buckets: DataFrame) -> np.ndarray:
    """A table of 2^26 bits with those of the given buckets set."""
    words = buckets.groupBy(F.shiftright("bucket", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bucket & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return table


def _bucket(mixed_id: np.ndarray) -> np.ndarray:
    return mixed_id & np.uint64((1 << MARK_BITS) - 1)


def _runs(ids: np.ndarray, size: int) -> list[np.ndarray]:
    return [ids[k:len(ids) - size + 1 + k] for k in range(size)]


def phrase_counts(docs: DataFrame, size: int, marks: np.ndarray, special: np.ndarray, salt: int, least: int) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times: ids, n and the bucket of their mark.

    A phrase can be as frequent as that only if its first and its last ``size - 1``
    words are.  ``marks`` has the bits of all such shorter phrases set, and perhaps
    some others; only phrases between two set bits are counted.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((marks, special))
    bits = min(quotient_filter.QUOTIENT_BITS, (4 * docs.rdd.getNumPartitions()).bit_length())

    def word_ids(batch: pa.RecordBatch) -> np.ndarray:
        words, tokens, languages, spoken = _words(batch)
        word_hashes, language_hashes = _hashes(words, languages, salt)
        hashes = mixed(word_hashes[tokens] ^ language_hashes[spoken])
        ids, special = hashes >> np.uint64(_PREFIX), shared.value[1]
        if len(special):
            places = np.minimum(np.searchsorted(special, hashes), len(special) - 1)
            ids = np.where(special[places] == hashes, (places + 1).astype(np.uint64), ids)
        ids[_is_break(words)[tokens]] = 0
        return ids

    def filters(ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(ids) < size:
            return
        shorter = _runs(ids, size - 1)
        bucket = _bucket(quotient_filter.permuted(shorter)[0])
        likely = (shared.value[0][bucket >> np.uint64(6)] >> (bucket & np.uint64(63)) & np.uint64(1)).astype(bool)
        likely &= np.logical_and.reduce([x > 0 for x in shorter])
        wanted = likely[:-1] & likely[1:]
        yield from quotient_filter.shard_rows(quotient_filter.counted([x[wanted] for x in _runs(ids, size)]), bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in text_slices(batches):
            waiting.append(word_ids(batch))
            if sum(map(len, waiting)) >= FLUSH_TOKENS:
                yield from filters(np.concatenate(waiting))
                waiting.clear()
        if waiting:
            yield from filters(np.concatenate(waiting))

    def merge(table: pa.Table) -> pa.Table:
        slots = quotient_filter.merged(table)
        kept = slots.counts >= least
        ids, first = quotient_filter.ids_of(quotient_filter.Slots(
            slots.quotients[kept], slots.remainders[:, kept], slots.counts[kept]))
        flat = pa.array(np.array(ids).T.ravel().astype(np.int64))
        return pa.table({"ids": pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * size, pa.int32()), flat),
                         "n": slots.counts[kept], "bucket": _bucket(first).astype(np.int64)})

    return docs.select("text", "lang").mapInArrow(count, quotient_filter.ROW).groupBy("shard").applyInArrow(
        merge, "ids array<long>, n long, bucket long")


def _decimal(name: str) -> Column:
    return F.col(name).cast("decimal(15,0)")


def _scored(phrases: DataFrame, every: DataFrame) -> DataFrame:
    """Score of the weakest cut of each phrase into two, with the counts of the parts, l and r."""
    cuts = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("ids", F.lit(1), F.col("k"))).withColumn(
        "right", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")))
    cuts = cuts.join(every.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left").join(
        every.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * (_decimal("a") * _decimal("a"))).withColumn(
        "under", _decimal("l") * _decimal("r")).withColumn("score", F.expr("over div under"))
    return cuts.groupBy("ids").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut")).select("ids", "cut.*")


def _longest_around(phrases: DataFrame) -> DataFrame:
    """For each phrase inside a longer one, the count of the most frequent of these."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("ids") - size + 1), lambda begin: F.slice("ids", begin, size))))
    return phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "n").groupBy("ids").agg(
        F.max("n").alias("around"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language, by how much more often their words stand together than apart.

    Takes text and lang (null: no words, and language ``und``).  Only A to Z are
    lower-cased; the characters .,;:!? and line ends part phrases, spaces and tabs
    words.  A phrase has 2 to ``longest`` words and occurs ``least`` times or more,
    overlaps included.  With a its count and l, r those of the two parts of a cut,
    its score is floor(1000000 * a * a / (l * r)) for the cut where this is least
    (the first of equal ones).  Phrases go if a longer one around them has
    ``contained`` percent of their count.  Returns lang, rank, phrase, a, l, r, n
    (words of the language) and score, by score, a (both falling) and phrase.
    """
    bound_batches(docs.sparkSession)
    words, special, salt = vocabulary(docs)
    words = written(words, "vocabulary")
    frequent = words.where(F.col("n") >= least)
    every = frequent.select(F.array("id").alias("ids"), "n")
    marks = _marks(frequent.select(F.col("id").bitwiseAND((1 << MARK_BITS) - 1).alias("bucket")))
    phrases = None
    for size in range(2, longest + 1):
        found = written(phrase_counts(docs, size, marks, special, salt, least), "phrases")
        marks = _marks(found.select("bucket"))
        phrases = found.select("ids", "n") if phrases is None else phrases.unionByName(found.select("ids", "n"))
    scored = _scored(phrases, every.unionByName(phrases)).join(_longest_around(phrases), "ids", "left").where(
        F.col("around").isNull() | (100 * F.col("around") < contained * F.col("a")))
    spelled = scored.select("ids", F.posexplode("ids").alias("place", "id")).join(
        frequent.select("id", "lang", "word"), "id").groupBy("ids").agg(
        F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    named = scored.join(spelled, "ids").withColumn("phrase", F.array_join("words.word", " "))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    first = named.withColumn("part", part).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= best)
    return ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
