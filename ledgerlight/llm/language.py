"""Language of web texts from several kinds of evidence."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlight.llm import count_vectors
from ledgerlight.llm.scratch import written
from ledgerlight.llm.words import bound_batches, text_slices

#: A language is learned if such a share of the texts declares it.
LEAST_SHARE = 0.0001
FEATURE_BITS = 16
TRUSTED_LETTERS = 60
SMOOTHING = 5.0
#: A trigram must be so much likelier (as a logarithm) in a language than among equally likely ones.
BETTER_THAN_CHANCE = 0.5
UNKNOWN = "und"

#: Bytes as they count: letters A to Z in lower case, other ASCII characters as a space.
_FOLDED = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte trigrams that hold a letter, and where each text's begin and end."""
    texts = texts.fill_null("")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    data = _FOLDED[np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)]
    ends = np.cumsum(lengths, dtype=np.int64)
    codes = ((data[:-2] * np.uint32(0x9E3779B1) + data[1:-1]) * np.uint32(0x85EBCA6B) + data[2:]) * np.uint32(0xC2B2AE35)
    useful = (data[:-2] != 32) | (data[1:-1] != 32)
    for end in (ends, ends - 1):
        crossing = end[(end >= 1) & (end <= len(useful))] - 1
        useful[crossing] = False
    before = np.concatenate(([0], np.cumsum(useful)))
    places = before[np.minimum(np.concatenate(([0], ends)), len(useful))]
    return (codes[useful] >> np.uint32(32 - FEATURE_BITS)).astype(np.int64), places[:-1], places[1:]


def _stated(declared: str) -> Column:
    """Language code at the beginning of a declaration such as en-GB."""
    return F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))


def declared_languages(texts: DataFrame, least: float = LEAST_SHARE) -> list[str]:
    """Languages that at least such a share of all texts declares, by code."""
    counts = {row["code"]: row["count"] for row in texts.groupBy(_stated("declared").alias("code")).count().collect()}
    return sorted(code for code, n in counts.items() if code and n >= least * sum(counts.values()))


def text_model(texts: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Log probability of each trigram in each language, counted over all texts that declare one of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 1 << FEATURE_BITS), np.int64)
        for batch in text_slices(batches):
            declared = np.array(batch.column(1).to_pylist(), object)
            for k, language in enumerate(languages):
                features, _, _ = _trigrams(batch.column(0).filter(pa.array(declared == language)))
                totals[k] += np.bincount(features, minlength=totals.shape[1])
        yield from count_vectors.sliced(totals.ravel())

    shape = (len(languages), 1 << FEATURE_BITS)
    counts = count_vectors.summed(texts.select("text", "declared").mapInArrow(count, count_vectors.SCHEMA),
                                  shape[0] * shape[1]).reshape(shape)
    return np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * shape[1]))


def _text_evidence(texts: DataFrame, model: np.ndarray, languages: Sequence[str]) -> DataFrame:
    """Replace text by its number of trigrams and a log likelihood for each language.

    Neighbouring trigrams repeat each other's evidence: a long text counts as
    ``TRUSTED_LETTERS`` of them at most, so the other evidence keeps a say.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features, begins, ends = _trigrams(batch.column("text"))
            sizes = ends - begins
            scale = np.minimum(sizes, TRUSTED_LETTERS) / np.maximum(sizes, 1)
            likelihoods = []
            for row in shared.value:
                sums = np.concatenate(([0.0], np.cumsum(row[features])))
                likelihoods.append(pa.array((sums[ends] - sums[begins]) * scale))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(sizes), *likelihoods],
                [*batch.schema.names[1:], "letters", *(f"text_{x}" for x in languages)])

    return texts.select("text", "row_id", "declared", "suffix", "host").mapInArrow(
        weigh, "row_id long, declared string, suffix string, host string, letters long, "
        + ", ".join(f"text_{x} double" for x in languages))


def _best(scores: dict[str, Column]) -> Column:
    return F.array_max(F.array(*(F.struct(score.alias("score"), F.lit(x).alias("language")) for x, score in scores.items())))


def _shares(rows: DataFrame, keys: list[str], languages: Sequence[str]) -> DataFrame:
    """How many texts of each key look like each language."""
    return rows.groupBy(*keys).agg(*(F.count(F.when(F.col("looks") == x, 1)).alias(f"n_{x}") for x in languages))


def identify_languages(texts: DataFrame, languages: Sequence[str] | None = None, least: float = 0.6) -> DataFrame:
    """Most probable language of every text.

    Takes row_id, text, declared (language stated in the markup), suffix (of the
    address) and host.  The text's likelihood is multiplied by how often texts of
    a language declare what this one declares and have its suffix, and by a prior
    of the host, smoothed towards its suffix's and that towards all texts'.
    These shares are counted over all rows.  The languages are those that the texts
    declare, unless ``languages`` names them.  Returns row_id, language,
    probability and text_language.  Without letters, below the probability
    ``least``, or if chance explains the letters better than any language does, the
    language is ``und``.  So it is for all texts when none declares a language; those
    with letters then have a null probability.  Nulls are evidence of their own kind.
    """
    bound_batches(texts.sparkSession)
    if languages is None:
        languages = declared_languages(texts)
    if not languages:
        letterless = F.when(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), 0.0)
        return texts.select("row_id", F.lit(UNKNOWN).alias("language"), letterless.alias("probability"),
                            F.lit(None).cast("string").alias("text_language"))
    stated = _stated("declared")
    texts = texts.select("row_id", "text", F.when(stated.isin(*languages), stated).otherwise("").alias("declared"),
                         F.coalesce("suffix", F.lit("")).alias("suffix"), F.coalesce("host", F.lit("")).alias("host"))
    rows = _text_evidence(texts, text_model(texts, languages), languages)
    looks = _best({x: F.col(f"text_{x}") for x in languages})["language"]
    rows = written(rows.withColumn("looks", F.when(F.col("letters") > 0, looks)), "language-evidence")
    hosts = written(_shares(rows, ["declared", "suffix", "host"], languages), "language-shares")
    names = [f"n_{x}" for x in languages]

    def summed(keys: list[str], prefix: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(*(F.sum(n).alias(prefix + n) for n in names))

    total = hosts.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names)).first()
    everything = sum(total) + len(languages)
    joined = rows.join(summed(["declared"], "d_"), "declared").join(summed(["suffix"], "s_"), "suffix").join(
        summed(["suffix", "host"], "h_"), ["suffix", "host"])
    scores = {}
    for x in languages:
        share = (total[f"n_{x}"] + 1) / everything
        by_suffix = (F.col(f"s_n_{x}") + SMOOTHING * share) / (sum(F.col(f"s_{n}") for n in names) + SMOOTHING)
        prior = (F.col(f"h_n_{x}") + SMOOTHING * by_suffix) / (sum(F.col(f"h_{n}") for n in names) + SMOOTHING)
        declares = (F.col(f"d_n_{x}") + 1) / (total[f"n_{x}"] + len(languages) + 1)
        scores[x] = F.col(f"text_{x}") + F.log(declares) + F.log(prior)
    chance = (BETTER_THAN_CHANCE - FEATURE_BITS * math.log(2)) * F.least("letters", F.lit(TRUSTED_LETTERS))
    fits = F.greatest(*(F.col(f"text_{x}") for x in languages), chance) > chance
    best = joined.select("row_id", (F.col("letters") * fits.cast("int")).alias("letters"), F.col("looks").alias("text_language"),
                         _best(scores).alias("best"), F.array(*scores.values()).alias("scores"))
    probability = 1 / F.aggregate("scores", F.lit(0.0), lambda n, s: n + F.exp(s - F.col("best.score")))
    return best.withColumn("probability", probability).select(
        "row_id", F.when((F.col("letters") > 0) & (F.col("probability") >= least), F.col("best.language")).otherwise(
            UNKNOWN).alias("language"), "probability", "text_language")
