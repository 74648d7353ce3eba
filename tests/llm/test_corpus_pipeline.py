"""Stages of the corpus pipeline on rows whose ids are repeated or missing."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string"


def text(name, n=60):
    return " ".join(f"{name}{k}" for k in range(n))


def kept(stage, spark, rows):
    found = stage(spark, spark.createDataFrame([(*row, "en", "web") for row in rows], COLUMNS), "")
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=lambda x: (x[0] is not None, x))


def test_one_row_of_each_text_stays(spark):
    rows = [(1, text("a")), (1, text("a")), (2, text("a")), (0, text("b")), (3, text("b")), (3, text("c"))]
    assert kept(corpus_pipeline.without_copies, spark, rows) == [(0, text("b")), (1, text("a")), (3, text("c"))]


def test_near_copies_go_without_other_texts_of_their_id(spark):
    rows = [(5, text("a")), (4, text("a") + " more"), (5, text("b")), (6, text("a") + " else")]
    assert kept(corpus_pipeline.without_near_copies, spark, rows) == [(4, text("a") + " more"), (5, text("b"))]


def test_documents_without_id_are_judged_by_their_text(spark):
    clean = "The weather was fine and they walked along the river until it was dark."
    rows = [(None, clean), (None, "123 456"), (1, "123"), (2, clean + " Then it rained.")]
    assert kept(corpus_pipeline.known_language, spark, rows) == [(None, clean), (2, rows[3][1])]
    rows = [(None, text("a")), (None, text("a")), (None, text("b")), (7, text("b")), (None, text("b") + " more")]
    assert kept(corpus_pipeline.without_copies, spark, rows) == [
        (None, text("a")), (None, text("b") + " more"), (7, text("b"))]
    rows = [(None, text("a")), (7, text("b")), (None, text("b") + " more")]
    assert kept(corpus_pipeline.without_near_copies, spark, rows) == [(None, text("a")), (7, text("b"))]


def test_stages_take_empty_tables_and_clashing_columns(spark, tmp_path):
    items = [(1, text("item", 20))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = COLUMNS + ", row_key string, text_sha256 int, doc map<string,int>"
    rows = [(1, text("a"), "en", "web", "k", 7, {"x": 1}), (2, text("a"), "en", "web", "k", 7, None),
            (3, text("a") + " more", "en", "web", None, None, None), (4, f"{text('b')} {items[0][1]}", "en", "web", "k", 7, None),
            (5, text("c"), "en", "web", "k", 7, {"y": 2})]
    docs, none = spark.createDataFrame(rows, columns), spark.createDataFrame([], columns)
    for name, stage in corpus_pipeline.STAGES:
        docs, none = (stage(spark, x, str(tmp_path)) for x in (docs, none))
        assert none.count() == 0, name
        if name != "packed":
            assert [tuple(r) for r in docs.where("doc_id = 5").collect()] == [rows[4]], name
    assert sorted({r.doc_id for r in docs.collect()}) == [1, 5]


def test_only_letterless_texts_go_when_no_language_is_declared(spark):
    rows = [(1, text("a"), None, None), (2, "123", None, None)]
    assert corpus_pipeline.known_language(spark, spark.createDataFrame(rows, COLUMNS), "").count() == 1
