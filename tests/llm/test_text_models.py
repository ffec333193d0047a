"""Quality and language classifiers: held-out accuracy on small made-up corpora, and odd rows."""

import random

import numpy as np

from tractshift.llm.labelled import remainder
from tractshift.llm.language import classify_language
from tractshift.llm.quality import classify_quality

ENGLISH = "the and of water house with that which green river mother under light through".split()
GERMAN = "der und das wasser haus mit welche grün fluss mutter unter licht durch schön".split()


def _text(words, n):
    return " ".join(random.choices(words, k=n)).capitalize() + "."


def test_quality_tells_junk_from_prose_on_held_out_rows(spark):
    random.seed(1)
    # Made-up texts: prose, and junk of marks and repeated words.
    good = [(i, _text(ENGLISH, random.randint(15, 200))) for i in range(300)]
    junk = [(i, " ".join(f"{w}%%%" for w in random.choices(ENGLISH, k=60)) if i % 2 else "win " * 80) for i in range(300, 600)]
    odd = [(1000, None), (1001, ""), (1002, "word " * 50_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in good + junk + odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)] + [(2000, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in classify_quality(docs, labels).collect()}
    assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows.values())
    held = [r for i, r in rows.items() if r.held_out and i < 600]
    assert len(held) > 150
    assert np.mean([r.predicted == (r.doc_id < 300) for r in held]) > 0.95


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in classify_quality(docs, none).collect()] == [0.5]
    assert classify_quality(docs.limit(0), none).count() == 0


def test_language_of_held_out_and_odd_rows(spark):
    random.seed(2)
    made = [(i, _text(GERMAN if i % 2 else ENGLISH, random.randint(10, 80)), "de" if i % 2 else "en") for i in range(400)]
    odd = [(1000, None, "en"), (1001, "123 !", "en"), (1002, "", None), (1003, _text(GERMAN, 30_000), None)]
    docs = spark.createDataFrame(made + odd, "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in classify_language(docs).collect()}
    assert len(rows) == 404
    assert [rows[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]
    held = [rows[i].lang_pred == lang for i, _, lang in made if rows[i].held_out]
    assert len(held) > 50 and np.mean(held) > 0.95
    assert {r.lang_pred for r in classify_language(docs.where("lang is null")).collect()} == {"und"}


def test_folds_follow_the_checksum_of_the_id(spark):
    import zlib
    rows = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", remainder(3).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 3 for r in rows)
