"""The stages of the corpus pipeline on rows with repeated and missing ids.  All texts are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, size=60):
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefghij") + str(pick.randint(0, 99)) for _ in range(size))


@pytest.fixture()
def documents(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], SCHEMA).repartition(3)
    return make


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(i, 0, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose("item", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


ODD = [(None, None, "a"), (None, "", None), (3, None, "a"), (3, "", "a")]


def test_only_copies_go(spark, documents, folder):
    copy = prose(1)
    rows = [(None, copy, "a"), (None, prose(2), "a"), (1, copy + " end", "b"), (1, prose(3), "b"), (5, copy, "a"), *ODD]
    kept = texts(pipeline.keep_one_of_similar(spark, documents(rows), folder))
    assert kept == Counter([(1, copy + " end"), (None, prose(2)), (1, prose(3)), *[r[:2] for r in ODD]])


def test_only_leaks_go(spark, documents, folder):
    leak = prose(4) + " " + prose("item", 20)
    rows = [(None, leak, "a"), (None, prose(5), "a"), (2, leak, "a"), (2, prose(6), "a"), *ODD]
    assert texts(pipeline.drop_leaks(spark, documents(rows), folder)) == Counter(
        [(None, prose(5)), (2, prose(6)), *[r[:2] for r in ODD]])


def test_only_toxic_rows_go(spark, documents, folder):
    rows = [(i, prose(i) + (" gronkhead" * 3 if i % 5 == 0 else ""), "a") for i in range(400)]
    more = [(5, prose(500), "a"), (None, prose(501) + " gronkhead" * 3, "a"), (None, prose(502), "a"), *ODD]
    kept = texts(pipeline.drop_toxic(spark, documents(rows + more), folder))
    assert kept == Counter([r[:2] for r in rows if r[0] % 5] + [(5, prose(500)), (None, prose(502)), *[r[:2] for r in ODD]])


def test_copies_do_not_multiply(spark, documents, folder):
    rows = [(7, prose(i), "ab"[i % 2]) for i in range(40)] + ODD
    mixed = texts(pipeline.mix(spark, documents(rows), folder))
    assert max(mixed.values()) <= 2 and 40 <= sum(mixed.values()) <= 80


def test_whole_pipeline_and_empty_table(spark, documents, folder):
    stages = pipeline.STAGES[:-1]
    for docs in (documents([(i, prose(i), "a") for i in range(40)] + ODD), documents([(1, "x", "a")]).where("doc_id > 1")):
        for _, stage in stages:
            docs = stage(spark, docs, folder)
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert pipeline.write_tokens(spark, docs, folder).count() == docs.count()
