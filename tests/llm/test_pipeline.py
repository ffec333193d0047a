"""The stages from raw documents to packed sequences, on small made-up corpora."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.test_text_models import ENGLISH, GERMAN
from tractshift.llm.packing import pack_documents
from tractshift.session import materialize


def test_sequences_follow_the_training_order(spark):
    # Made-up texts: source a is small and wanted three times, c is wanted more and more.
    docs = [(i, f"{'river ' * 40}{i}", "a" if i < 30 else "bc"[i % 2]) for i in range(1200)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string")
    assert pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0
    mixed = pipeline.mix_sources(spark, docs, "")
    wanted = [r.doc_id for r in mixed.collect()]
    for given in (materialize(mixed, "mixed"), mixed):
        rows = pipeline.pack_sequences(spark, given, "").where("start = 0").orderBy("sequence_id", "offset").collect()
        packed = [r.doc_id for r in rows]
        assert sorted(packed) == sorted(wanted)
        places = {}
        for i, doc in enumerate(wanted):
            places.setdefault(doc, []).append(i)
        moved = [abs(i - places[doc].pop(0)) for i, doc in enumerate(packed)]
        assert max(moved) < 1000 * 32 / 40  # within a stretch
    of_c = np.array([r.source == "c" for r in rows])
    assert of_c[-300:].mean() > of_c[:300].mean() + 0.1


def test_blocks_hold_ranges_of_the_order(spark):
    docs = spark.createDataFrame([(i % 100, "sun " * 50, "ab"[i % 2], i) for i in range(300)], "doc_id long, text string, source string, at long")
    rows = pack_documents(docs, window=64, block_tokens=1500, order="at").where("start = 0").orderBy("sequence_id", "offset").collect()
    turns = [[i for i, r in enumerate(rows) if r.doc_id == doc] for doc in range(100)]
    assert all(len(t) == 3 and min(np.diff(t)) > 30 for t in turns)


def test_language_stage_drops_what_the_network_contradicts(spark):
    random.seed(5)

    def text(words, n=60):
        return " ".join(random.choices(words, k=n))

    # Made-up texts; those from 1000 on are wrongly labelled, in two languages, too short to tell, and without a letter.
    clean = [(i, text(GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(400)] + [(400, text(GERMAN), None), (401, text(ENGLISH), "nl")]
    odd = [(1000, text(GERMAN, 300), "en"), (1001, text(GERMAN, 300) + text(ENGLISH, 300), None), (1002, "wasser", "en"), (1003, "12 + 3", "en"), (1004, None, "de")]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string")
    kept = pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(402), 1002}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in pipeline.keep_identified(spark, unlabelled, "").collect()} == {*range(402), 1000, 1001, 1002}


def test_repeated_rows_and_null_ids(spark):
    random.seed(6)
    # Made-up texts: 3 comes three times, once cut short; two without an id are alike, one is a copy of 4.
    texts = [" ".join(random.choices(ENGLISH, k=50)) for _ in range(12)]
    rows = [(i, texts[i], "a") for i in range(10)] + [(3, texts[3], "a"), (3, texts[3][:40], "a")]
    rows += [(None, texts[10], "a"), (None, texts[10], "a"), (None, texts[11], "a"), (None, texts[4], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = pipeline.keep_one_of_alike(spark, docs, "")
    assert kept.columns == docs.columns
    once = [(i, texts[i], "a") for i in range(10)] + [(None, texts[10], "a"), (None, texts[11], "a")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, once))
    # One source alone is used once, whole.
    mixed = pipeline.mix_sources(spark, docs, "")
    assert sorted(map(str, map(tuple, mixed.collect()))) == sorted(map(str, rows))


def test_stages_keep_columns_of_any_name(spark):
    random.seed(7)
    names = ["position", "of", "row", "file_name", "before", "given", "given_id", "named", "count", "size", "text_key", "score", "a b"]
    rows = [(i % 60, " ".join(random.choices(ENGLISH, k=60)), "en", "ab"[i % 2], *range(len(names))) for i in range(66)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for stage in (pipeline.keep_identified, pipeline.keep_one_of_alike, pipeline.mix_sources):
        docs = materialize(stage(spark, docs, ""), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", *names]
        assert {tuple(r)[4:] for r in docs.collect()} == {tuple(range(len(names)))}
    assert pipeline.pack_sequences(spark, docs, "").where("start = 0").select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
