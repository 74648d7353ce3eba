"""Phrases, fingerprints and whitened vectors against plain Python versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlight.llm import collocations, fingerprints, quotient_filter, whitening

# Texts made up for the test: breaks inside phrases, odd white space, repeats, and capitals beyond A to Z.
TEXTS = ["New York is big. New York, new york! Is it?\nNew York", "a b c a b c a b c", " \t", "", None, "one",
         "Ärger ärger ÄRGER x\ty x y\x0bx y", "x y z. " * 40, "the cat the cat, the dog the cat " * 9, "a\x00b a\x00b a\x00b"]


def plain_phrases(rows, longest, least, contained, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in phrases.items():
            around = (b for q, b in phrases.items() if len(q) > len(p)
                      and any(q[k:k + len(p)] == p for k in range(len(q) - len(p) + 1)))
            if not any(100 * b >= contained * a for b in around):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("longest, least, contained, best", [(3, 2, 50, 2000), (4, 3, 80, 3), (2, 1, 50, 5)])
def test_phrases_match_plain_counting(spark, odd, longest, least, contained, best):
    table = spark.createDataFrame([(t, lang, "x") for t in TEXTS for lang in ("en", None)] + [(None, "de", None)],
                                  "text string, lang string, word string").select("text", "lang").unionByName(
        spark.read.parquet(f"{odd}/documents.parquet").where("doc_id < 60").select("text", "lang"))
    found = collocations.collocations(table, longest, least, contained, best)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    rows = [(r.lang, r.text) for r in table.collect()]
    assert sorted(tuple(r) for r in found.collect()) == plain_phrases(rows, longest, least, contained, best)


def test_phrases_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_words_with_one_hash_prefix_get_ids_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RESERVED", 1 << 39)  # half of all words now count as crowded
    table = spark.createDataFrame([(t, "en") for t in TEXTS], "text string, lang string")
    found = collocations.collocations(table, 3, 2)
    assert sorted(tuple(r) for r in found.collect()) == plain_phrases([("en", t) for t in TEXTS], 3, 2, 50, 2000)


def test_filters_count_exactly_after_merging():
    rng = np.random.default_rng(5)
    for size in (2, 3, 5):
        parts = [[rng.integers(0, 6, 3000).astype(np.uint64) << np.uint64(37) for _ in range(size)] for _ in range(4)]
        assert all((a == b).all() for a, b in zip(quotient_filter.restored(quotient_filter.permuted(parts[0])), parts[0]))
        expected = Counter(run for part in parts for run in zip(*(x.tolist() for x in part)))
        shards = defaultdict(list)
        for part in parts:
            for batch in quotient_filter.shard_rows(quotient_filter.counted(part), 3):
                for row in batch.to_pylist():
                    shards[row["shard"]].append(row)
        found = Counter()
        for rows in shards.values():
            slots = quotient_filter.merged(quotient_filter.pa.Table.from_pylist(rows))
            ids, _ = quotient_filter.ids_of(slots)
            runs = list(zip(*(x.tolist() for x in ids)))
            assert len(set(runs)) == len(runs)
            found.update(dict(zip(runs, slots.counts.tolist())))
        assert found == expected


def plain_fingerprint(text, gram, window):
    codes = np.array([ord(c) for c in text], np.uint32)
    if not len(codes):
        return [], []
    gram = min(gram, len(codes))
    window = min(window, len(codes) - gram + 1)
    hashes = [int(fingerprints.gram_hashes(codes[k:k + gram], gram)[0]) >> 32 for k in range(len(codes) - gram + 1)]
    places = []
    for k in range(len(hashes) - window + 1):
        least = min(hashes[k:k + window])
        place = max(j for j in range(k, k + window) if hashes[j] == least)
        if place not in places:
            places.append(place)
    return [hashes[k] for k in places], places


@pytest.mark.parametrize("gram, window", [(16, 32), (5, 7), (1, 1), (3, 1)])
def test_fingerprints_match_plain_windows(gram, window, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 50)
    for text in ("", "x", "ab" * 60, "漢字😀" * 9, *(("The quick brown fox jumps over the lazy dog. " * 9)[:n] for n in (15, 16, 47, 333))):
        hashes, places = fingerprints.winnowed(text, gram, window)
        assert (hashes.tolist(), places.tolist()) == plain_fingerprint(text, gram, window)


def test_shared_passages_share_a_hash():
    rng = np.random.default_rng(2)
    def noise(n):
        return "".join(map(chr, rng.integers(97, 123, n)))
    for _ in range(50):
        shared = noise(fingerprints.GRAM + fingerprints.WINDOW - 1)
        a, b = (fingerprints.winnowed(noise(70) + shared + noise(90))[0] for _ in range(2))
        assert set(a.tolist()) & set(b.tolist())


def test_likeness_of_versions(spark):
    long = "word and other words " * 20_000
    rows = [(1, "same text of some length here", "same text of some length here", None, 7), (2, None, "", "x", 7), (3, long, long + "!", "", 7),
            (1, "same text of some length here", "something else that is new", "same text of some length here", 7)]
    found = fingerprints.compared(spark.createDataFrame(rows, "id int, text string, edited string, next string, fingerprint_ int")).collect()
    assert [(r.id, r.near_next) for r in found] == [(1, 0.0), (2, 0.0), (3, 0.0), (1, 1.0)]
    assert found[0].near_edited == found[1].near_edited == 1.0 and found[2].near_edited > 0.9 and found[3].near_edited == 0.0
    assert found[0].fingerprint == found[3].fingerprint == found[0].edited_fingerprint != "" == found[1].fingerprint


def test_cross_products_are_exact():
    rng = np.random.default_rng(3)
    for rows in (rng.integers(-150, 150, (777, 9)), rng.integers(-2**62, 2**62, (70, 3)), np.zeros((1, 2), np.int64),
                 np.array([[2**63 - 1, -2**63], [-2**63, 5]])):
        exact = rows.astype(object)
        assert (whitening.cross_products(rows) == exact.T @ exact).all()


def test_whitened_vectors_match_plain_statistics(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [1.0, math.nan, 1.0, 1.0, 1.0], [math.inf] * 5, [1.0] * 4]
    rows = list(enumerate(vectors + vectors[:20] + odd))
    table = whitening.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    model = whitening.fit(table)
    x = np.floor(np.array(vectors) * 256)
    assert model.rows == 60 and model.sums == x.sum(axis=0).tolist() and model.rank == 5
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(model.explained, values / values.sum()) and model.identity_error < 1e-9
    found = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    assert sorted(found) == list(range(80))
    white = np.array([found[k].coordinates for k in range(60)])
    assert np.allclose(white.mean(axis=0), 0) and np.allclose(np.cov(white.T, bias=True), np.eye(5))
    for k in range(80):
        assert found[k].deviation == sum((60 * int(v) - int(s))**2 for v, s in zip(x[k % 60], x.sum(axis=0)))


def test_whitening_without_variance_or_rows(spark):
    table = whitening.whole_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<float>"))
    model = whitening.fit(table)
    assert [tuple(r) for r in whitening.whiten(table, model, 4).collect()] == [(1, [None, None], 0), (2, [None, None], 0)]
    none = whitening.whole_vectors(table.select("vec_id", F.lit(None).cast("array<float>").alias("embedding")))
    assert whitening.whiten(none, whitening.fit(none), 4).count() == 0
