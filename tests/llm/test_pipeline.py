"""Stages of the corpus pipeline on rows that share an id or have none."""

import corpus_pipeline
from conftest_rows import BASE


def test_a_rejected_row_takes_no_other_with_its_id_along(spark):
    rows = [(1, BASE, "en"), (None, "one two three four", None), (None, "12 34", None), (1, "56 78", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.in_one_language(spark, docs, "")
    assert sorted(r.text for r in left.collect()) == sorted([BASE, "one two three four"])
    copies = spark.createDataFrame([(1, BASE), (2, BASE + " eighteen"), (2, "quite another text of more than five words")], "doc_id long, text string")
    left = corpus_pipeline.without_near_copies(spark, copies, "")
    assert sorted(r.text for r in left.collect()) == sorted([BASE, "quite another text of more than five words"])


def test_near_copies_without_an_id_of_their_own_leave_one(spark):
    other = "quite another text of more than five words"
    for ids in ((None, None, None), (5, 5, 5), (None, 7, 7)):
        rows = list(zip(ids, (BASE, BASE + " eighteen", other), strict=True))
        left = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
        texts = [r.text for r in left.collect()]
        assert len(texts) == 2 and other in texts


def test_texts_of_few_words_are_compared_alone(spark):
    for n in range(7):
        rows = [(1, " ".join("abcdefg"[:n]))]
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        assert corpus_pipeline.without_near_copies(spark, docs, "").count() == 1
