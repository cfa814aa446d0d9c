"""Stages of the corpus pipeline on documents with missing and repeated ids, made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.test_text_operators import prose


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def texts(result):
    return Counter(r["text"] for r in result.collect())


def test_mix_repeats_each_row_by_its_own_count(spark):
    rows = [(None if i % 3 == 0 else 7, prose(i, 20), "x", "ab"[i % 2]) for i in range(120)]
    result = corpus_pipeline.mix(spark, documents(spark, rows), "")
    assert result.columns == ["doc_id", "text", "lang", "source"]
    got = result.collect()
    words = Counter(r["source"] for r in got)
    assert abs(words["a"] - 40) <= 2 and abs(words["b"] - 80) <= 2
    assert max(texts(result).values()) <= 3 and {r["doc_id"] for r in got} == {None, 7}


def test_rejected_texts_go_whatever_their_id(spark):
    good = [(i if i % 2 else 1, prose(i, 60), "x", "a") for i in range(40)]
    bad = [(None, None, "x", "a"), (None, "12 + 3", "x", "a"), (1, None, "x", "a"), (3, "", "x", "a")]
    got = texts(corpus_pipeline.keep_known_languages(spark, documents(spark, good + bad), ""))
    assert got == Counter(r[1] for r in good)


def test_one_of_each_group_of_copies_stays(spark):
    rows = [(5, prose(1, 60))] * 3 + [(None, prose(2, 60))] * 3 + [(5, prose(3, 60)), (None, prose(4, 60))]
    got = texts(corpus_pipeline.drop_near_duplicates(spark, documents(spark, [(*r, "x", "a") for r in rows]), ""))
    assert got == Counter(prose(i, 60) for i in (1, 2, 3, 4))


def test_contaminated_texts_go_whatever_their_id(spark, tmp_path):
    ask = prose(50, 20)
    spark.createDataFrame([(1, ask)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{prose(1, 30)} {ask}"), (5, f"{prose(2, 30)} {ask}"), (5, prose(3, 60)), (None, prose(4, 60))]
    got = texts(corpus_pipeline.drop_contaminated(spark, documents(spark, [(*r, "x", "a") for r in rows]), str(tmp_path)))
    assert got == Counter([prose(3, 60), prose(4, 60)])


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    spark.createDataFrame([(1, prose(50, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, prose(i, 60), "x", "a", 7, 8, 9, 10) for i in range(20)],
                                 "doc_id long, text string, lang string, source string, row_key int, copies int, "
                                 "copy int, _row_key int")
    for alone in (True, False):
        rows = docs
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs if alone else rows, str(tmp_path))
            result.write.parquet(f"{tmp_path}/{name}-{alone}")
            rows = spark.read.parquet(f"{tmp_path}/{name}-{alone}")
            assert set(docs.columns) <= set(rows.columns) and rows.count() == 20
            assert {tuple(r) for r in rows.select("row_key", "copies", "copy", "_row_key").collect()} == {(7, 8, 9, 10)}
        assert rows.columns == docs.columns
