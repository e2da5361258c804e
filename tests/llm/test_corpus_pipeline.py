"""Each stage of the corpus pipeline keeps what it should, and passes on the columns of documents."""

import pytest

import corpus_pipeline

ENGLISH = "the quick brown fox jumps over the lazy dog while the old farmer watches from his wooden chair"
SPANISH = "el perro duerme en la casa mientras los niños juegan con una pelota roja cerca de la ventana"


@pytest.fixture(scope="module")
def rows():
    # Made-up documents: some without a language, text or letter, exact copies that differ in white space, and near copies.
    long = " ".join(f"{ENGLISH} {k}" for k in range(9))
    texts = [ENGLISH, SPANISH, f"{ENGLISH} again", f"{SPANISH} otra vez"] * 3
    docs = [(k, f"{t} {k} {k * 7}", "en" if "the" in t else "es") for k, t in enumerate(texts)]
    return docs + [(100, SPANISH + " hoy", None), (101, None, "en"), (102, "12 34 !", None), (103, long, "en"), (104, long.replace(" ", "  "), "en"), (105, long + " end", "en")]


def after(spark, rows, stages):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in stages:
        docs = stage(spark, docs, "")
    return docs


def test_documents_in_no_language_go_and_others_are_named(spark, rows):
    kept = {r.doc_id: r.lang for r in after(spark, rows, corpus_pipeline.STAGES[:1]).collect()}
    assert kept == {d: lang for d, _, lang in rows if d not in (101, 102)} | {100: "es"}


def test_each_text_is_judged_once(spark, rows):
    plan = after(spark, rows, corpus_pipeline.STAGES[:1])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_documents_stay_where_no_language_is_known(spark, rows):
    kept = after(spark, [(d, t, None) for d, t, _ in rows], corpus_pipeline.STAGES[:1]).collect()
    assert {r.doc_id for r in kept} == {d for d, _, _ in rows} - {101, 102}


def test_one_of_each_group_of_copies_stays(spark, rows):
    long = [r for r in rows if r[0] >= 103]
    exact = after(spark, long, corpus_pipeline.STAGES[1:2])
    assert exact.columns == ["doc_id", "text", "lang"] and {r.doc_id for r in exact.collect()} == {104, 105}
    assert len(after(spark, long, corpus_pipeline.STAGES[1:3]).collect()) == 1


def test_what_is_left_is_packed(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns) and packed.count() > 100
