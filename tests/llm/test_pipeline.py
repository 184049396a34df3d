"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_texts_stay(spark):
    texts = ["one two three", "été", "12 ?!", "", None]
    for label, wanted in ((None, {0: None, 1: None}), ("en", {0: "en", 1: "en", 9: "en"})):
        rows = [(i, t, None, "a", 0) for i, t in enumerate(texts)] + [(9, "four five", label, "a", 0)] * (label is not None)
        kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
        assert {r.doc_id: r.lang for r in kept} == wanted


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(5, one), (5, one), (4, one + " more"), (7, two), (7, three), (8, three), (None, two), (None, "x y z"), (None, "x y z"), (9, "alone")]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(4, one + " more"), (7, two), (7, three), (None, "x y z"), (9, "alone")}
    assert len(kept) == 5
