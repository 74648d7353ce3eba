"""Text operators against plain Python versions, on small rows and the odd tables."""

import math
import os
import re
import time
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlight.llm import (decontamination, exact_copies, html_content, language, ngram_model, packing, secret_scan,
                             shingle_join, token_totals, url_lists)

TEXTS = "doc_id long, text string, lang string, source string, extra string"
BASE = " ".join(f"word{k}" for k in range(60))
ROWS = [(1, BASE), (2, BASE), (3, BASE.replace("word59", "other")), (4, None), (5, ""), (6, " \t\n"), (7, "two words"),
        (8, "Two WORDS"), (9, "long " * 30_000), (10, "Ünïcode space 漢字 😀 x"), (10, "Ünïcode space 漢字 😀 x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, None, "x") for i, t in ROWS], TEXTS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], TEXTS)


def words(text):
    return (text or "").encode().lower().split()


def test_similar_documents_match_all_pairs(docs, none, spark, odd):
    assert shingle_join.similarity_components(none).count() == 0
    table = docs.select("doc_id", "text").unionByName(spark.read.parquet(f"{odd}/documents.parquet").select(
        F.col("doc_id") + 100, "text").toDF("doc_id", "text").limit(250))
    rows = table.collect()
    sets = {}
    for doc, text in rows:
        w = words(text)
        sets[doc] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    label = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    found = shingle_join.similarity_components(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert len(found) == len(rows)
    assert {(r[0], r[1], r[2]) for r in found} == {(k, len(sets[k]), label[k]) for k in sets}


def test_copies(docs, none):
    assert exact_copies.copy_groups(none).count() == 0
    found = sorted(tuple(r)[:4] for r in exact_copies.copy_groups(docs, "largest").collect())
    assert found[:6] == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)]
    assert found[-2:] == [(10, 10, 2, True)] * 2


def test_pieces_round_trip_and_fill_sequences(docs, none):
    folder = os.environ["TOKENIZER_DIR"]
    assert packing.best_two_fit(packing.token_pieces(none, folder)).count() == 0
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = packing.best_two_fit(packing.token_pieces(docs.dropDuplicates(["doc_id"]), folder, 256), 256).toPandas()
    for doc, text in dict(ROWS).items():
        own = rows[rows.doc_id == doc].sort_values("piece")
        ids = memoryview(b"".join(own.ids)).cast("I").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (own.start == own.length.cumsum() - own.length).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 256
    assert rows.sequence_id.nunique() == math.ceil(rows.length.sum() / 256)


def test_special_tokens_in_a_text_are_single_ids(spark):
    # Made-up texts that hold the tokenizer's own marker.
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x  <|endoftext|><|endoftext|>\n y <|endoftext"]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {k: tokenizer.encode(text, add_special_tokens=False).ids for k, text in enumerate(texts)}
    found = {r.doc_id: memoryview(r.ids).cast("I").tolist() for r in packing.token_pieces(rows, folder).collect()}
    assert found == {k: [*ids, 0] for k, ids in expected.items()}
    changes = rows.selectExpr("'insert' as change", "'a' as source", "'en' as lang", "text")
    assert token_totals.signed_counts(changes, folder, "v1").first()["tokens"] == sum(map(len, expected.values()))


def test_scores_count_every_token(docs, none):
    seen = docs.where("doc_id < 9")
    counts = Counter(w for _, t in ROWS[:8] for w in [*words(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for row in ngram_model.score(docs, ngram_model.train(seen)).collect():
        own = [*words(dict(ROWS)[row.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base)
        assert row.score > row.base_score or row.doc_id > 3
    assert ngram_model.score(none, ngram_model.train(seen)).count() == 0
    assert ngram_model.score(docs, ngram_model.train(none)).count() == len(ROWS)


def test_pairs_seen_once_count(spark):
    rows = spark.createDataFrame([(1, "one two three four"), (2, "four three two one")], "doc_id long, text string")
    scores = {r.doc_id: r for r in ngram_model.score(rows, ngram_model.train(rows.where("doc_id = 1"))).collect()}
    alone = 1.1 / (5 + 0.1 * 6)
    assert scores[1].score == pytest.approx(5 * math.log10(0.25 + 0.75 * alone), abs=1e-3)
    assert scores[2].score == pytest.approx(5 * math.log10(0.75 * alone), abs=1e-3)


def test_secrets_have_their_places(spark, tmp_path):
    # Made-up credentials.
    texts = ["😀 Token = 'abcdefghijkl' and AKIA" + "Z" * 14, "secret: short deadbeefdeadbeef", None, "token: password: abcdefghijkl"]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(9, texts[0])], "path long, text string")
    for _ in range(2):
        found = {r.path: [(x.kind, x.start, x.end) for x in r.spans] for r in secret_scan.scan_versions(rows, f"{tmp_path}/l").collect()}
        whole = re.search("Token = 'abcdefghijkl", texts[0])
        access = texts[0].index("AKIA")
        assert found[0] == found[9] == [("assign", *whole.span()), ("access", access, access + 18)]
        assert found[1] == [("hex", 14, 30)] and found[2] == found[3] == []
    assert spark.read.parquet(f"{tmp_path}/l").count() == 4


def test_evaluation_passages(spark, docs, none):
    item = " ".join(f"item{k}" for k in range(20))
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(50, f"before it {item.upper()} after"), (51, item), (52, " ".join(item.split()[:8]) + " " + BASE)], "doc_id long, text string"))
    found = decontamination.contaminated(rows, items).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(50, 1, 1.0), (51, 1, 1.0)]
    assert decontamination.contaminated(none, items).count() == 0
    assert decontamination.contaminated(rows, items.limit(0)).count() == 0


def plain_similarity(a, b):
    """Weighted Jaccard similarity of the five-word shingles of two word lists."""
    x, y = (Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4)) for w in (a, b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


@pytest.mark.parametrize("literal", [200_000, 0])
def test_altered_passages_are_found_down_to_the_limit(spark, monkeypatch, literal):
    monkeypatch.setattr(decontamination, "LITERAL_SHINGLES", literal)
    random = Random(4)
    items = [[f"w{random.randrange(500)}" for _ in range(n)] for n in (12, 40, 40, 90, 150) * 4]
    docs, expected = [], set()
    for k in range(240):
        place = k % len(items)
        passage = list(items[place])
        for _ in range(random.randrange(1 + len(passage) // 25)):
            passage[random.randrange(len(passage))] = "changed"
        before, after = ([f"v{random.randrange(500)}" for _ in range(30)] for _ in range(2))
        docs.append((None if k == 7 else k, " ".join(before + passage + after)))
        if plain_similarity(passage, items[place]) >= 0.8:
            expected.add((docs[-1][0], place))
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected) > 100


def test_listed_only_while_the_entry_is_active(spark):
    changes = spark.createDataFrame([("Bad.org", "spam", "add", "2024-01-02"), ("bad.org", "spam", "remove", "2024-02-01"),
                                     ("ok.org/shop", "ads", "add", "2024-01-01"), (None, None, None, None)],
                                    "entry string, category string, action string, changed_at string")
    rows = [(1, "https://www.bad.org/x", "2024-01-02"), (2, "http://bad.org", "2024-02-01"), (3, "http://notbad.org", "2024-01-05"),
            (4, "http://ok.org/shop/1?q", "2024-03-01"), (5, "http://ok.org/shopping", "2024-03-01"), (6, None, None), (6, None, None)]
    captures = spark.createDataFrame(rows, "capture_id long, url string, fetched_at string")
    found = sorted((r.capture_id, r.listed) for r in url_lists.judge_captures(captures, changes).collect())
    assert found == [(1, True), (2, False), (3, False), (4, True), (5, False), (6, False), (6, False)]


def test_totals_take_each_batch_once(spark, tmp_path):
    folder, table = os.environ["TOKENIZER_DIR"], f"{tmp_path}/totals"
    schema = "change string, source string, lang string, text string"
    first = spark.createDataFrame([("insert", "a", "en", "one two"), ("insert", "a", "en", "x"), ("insert", None, None, None)], schema)
    then = spark.createDataFrame([("delete", "a", "en", "x"), ("update_before", "a", "en", "one two"), ("update_after", "a", "en", "one")], schema)
    sent = [token_totals.commit_batch(token_totals.signed_counts(b, folder, "v1"), table, n) for n, b in
            (("1", first), ("2", then), ("1", first))]
    assert sent == [True, True, False]
    assert {tuple(r) for r in token_totals.token_totals(spark, table).collect()} == {("a", "en", "v1", 1, 1), (None, None, "v1", 1, 0)}


def test_main_text():
    page = ("<html><body><header>Top</header><nav><ul><li><a href=/>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>A &amp; B</h1><p>First <b>bold</b><br>line<p>Second.<script>var t='</p>'</script></article>"
            "<section id=comments><p>Nice!</p></section><form>Mail <input></form><footer>&copy; me</footer>")
    assert html_content.main_text(page) == "A & B\nFirst bold line\nSecond."
    assert html_content.main_text(None) == html_content.main_text("") == html_content.main_text("<<a <p") .replace("<<a <p", "") == ""


@pytest.mark.parametrize("page, text", [
    ("<form id=aspnetForm><div class=menu><a href=/>Home</a></div><div><h1>Title</h1><p>{0}</p></div></form>", "Title\n{0}"),
    ("<div class=has-sidebar><div><h1>Title</h1><p>{0}</p></div><div class=sidebar>Other</div></div>", "Title\n{0}"),
    ("<article>{0}</article><form><article><h1>Title</h1><p>{0}</p></article></form>", "{0}\nTitle\n{0}"),
    ("<article><header class=entry-header><h1>Title</h1></header><p>{0}</p></article>", "Title\n{0}"),
    ("<div><p>{0}</p><p class=notice>{0}</p><p>{0}</p></div>", "{0}\n{0}"),
    ("<html><head><title>T</title><meta charset=utf-8><body><p>{0}</p>", "{0}"),
    ("<html><head><title>T</title><p>{0}</p>", "{0}"),
    *((f"<main><p>{{0}}</p><div class={name}>Some other lines</div><p>{{0}}</p></main>", "{0}\n{0}")
      for name in "sidebar menu navbar related widget notice modal search footer".split()),
    ("<main class=has-sidebar><div class='elementor-widget'><p>{0}</p></div></main>", "{0}"),
    ("<article><p>{0}</p></article><ol class=commentlist><li>{0}</li></ol>", "{0}"),
    ("<article><p>{0} Press <button>OK</button> now.</p><div><button>Share</button> <button>Like</button></div></article>",
     "{0} Press OK now."),
    ("<div class=ad>{0} {0} {0}</div><article><h1>Short.</h1></article>", "Short."),
    ("<p>{0} So <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> holds.</p>",
     "{0} So x=2 holds."),
    ("<article><p>{0}</p><div class=ad>Buy</div><p>{0}</p><div id=comments><article class=comment>{0}</article></div></article>",
     "{0}\n{0}"),
])
def test_marked_wrappers_keep_the_article(page, text):
    line = " ".join(["A sentence of the article."] * 12)
    assert html_content.main_text(page.format(line)) == text.format(line)


def cheapest_cut(costs, edges):
    """Cost of the best split, tried in all ways."""
    def cost(content):
        return (sum(-c for c, inside in zip(costs, content) if inside and c < 0) + sum(c for c, inside in zip(costs, content) if not inside and c > 0)
                + sum(w for a, b, w in edges if content[a] != content[b]))
    return cost, min(cost([k >> i & 1 for i in range(len(costs))]) for k in range(1 << len(costs)))


def test_cut_is_the_cheapest_of_all():
    random = Random(8)
    for _ in range(200):
        n = random.randrange(1, 9)
        costs = [random.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, random.choice((0.25, 0.5, 1.5))) for a in range(n) for b in range(a) if random.random() < 0.5]
        cost, least = cheapest_cut(costs, edges)
        assert cost(html_content.minimum_cut(costs, edges)) == pytest.approx(least)


def test_long_pages_and_empty_tables(spark):
    line = "A sentence of the article. " * 12
    page = f"<article>{'<p>' + line + '</p><div class=menu><a href=/>x</a></div>' * 1 }</article>" * 10_000
    begin = time.monotonic()
    assert html_content.main_text(page) == "\n".join([line.strip()] * 10_000)
    assert time.monotonic() - begin < 20
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_content.extract_main_text(pages).count() == 0


def test_languages(spark, none, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select(
        F.monotonically_increasing_id().alias("row_id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
        F.col("source").alias("host"))
    found = language.identify_languages(rows).toPandas().merge(rows.toPandas(), on="row_id")
    assert len(found) == rows.count()
    long_ = found[found.text.fillna("").str.len().gt(200) & found.declared.isin(['en', 'de', 'fr', 'es'])]
    assert (long_.language == long_.declared).mean() > 0.95
    assert (found[found.text.fillna("") == ""].language == "und").all()
    assert language.identify_languages(rows.limit(0)).count() == 0


def test_languages_come_from_the_declarations(spark):
    # Made-up texts of six languages; nobody declares Greek.
    words = {"en": "the house and the garden are where they were when we left", "de": "das haus und der garten sind dort wo sie waren als wir gingen",
             "it": "la casa e il giardino sono dove erano quando siamo partiti", "nl": "het huis en de tuin zijn waar ze waren toen wij vertrokken",
             "el": "το σπίτι και ο κήπος είναι εκεί που ήταν όταν φύγαμε"}
    rows = [(100 * place + k, " ".join(Random(k).choices(text.split(), k=30)), None if code == "el" or k > 9 else f"{code.upper()}-XX", None, "host")
            for place, (code, text) in enumerate(words.items()) for k in range(12)]
    table = spark.createDataFrame(rows, "row_id long, text string, declared string, suffix string, host string")
    found = {r.row_id: r.language for r in language.identify_languages(table).collect()}
    assert found == {row: [*words, "und"][row // 100 if row < 400 else 5] for row, *_ in rows}
    silent = language.identify_languages(table.withColumn("declared", F.lit(None).cast("string"))).collect()
    assert len(silent) == len(rows) and {(r.language, r.probability) for r in silent} == {("und", None)}
