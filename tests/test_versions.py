"""Versioned tables: a stop at any point leaves the old or the new version."""

from __future__ import annotations

import pytest

from vistagrid.plans import vectors
from vistagrid.sources import vector_store, versions
from vistagrid.sources.tables import read_table
from vistagrid.sources.versions import Change, commit, read_version, unused_folders

DDL = "id int, part string"


def rows(spark, *values):
    return spark.createDataFrame(list(values), DDL)


def stored(spark, root, name="a"):
    return sorted((r["id"], r["part"]) for r in read_version(spark, root, name, DDL).collect())


def test_partitions_are_replaced_added_and_emptied(spark, tmp_path):
    root = str(tmp_path)
    assert stored(spark, root) == []
    commit(spark, root, Change("a", rows(spark, (1, "00"), (2, "01")), "part"))
    before = read_version(spark, root, "a", DDL)
    commit(spark, root, Change("a", rows(spark, (3, "01")), "part", ["01"]))
    assert stored(spark, root) == [(1, "00"), (3, "01")]
    commit(spark, root, Change("a", rows(spark, (4, "01")), "part", add=True), Change("b", rows(spark, (9, "x"))))
    assert stored(spark, root) == [(1, "00"), (3, "01"), (4, "01")] and stored(spark, root, "b") == [(9, "x")]
    commit(spark, root, Change("a", rows(spark), "part", ["01"]))
    assert stored(spark, root) == [(1, "00")]
    assert len(unused_folders(spark, root, "a")) == 3 and unused_folders(spark, root, "b") == []
    # A reader goes on with the version that it started with.
    assert sorted(r["id"] for r in before.collect()) == [1, 2]
    commit(spark, root, Change("a", rows(spark), "part"))
    assert stored(spark, root) == []


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_a_stopped_merge_changes_nothing(spark, small_dir, tmp_path, monkeypatch, step):
    root, table = str(tmp_path), read_table(spark, small_dir, "frame_vectors")
    vector_store.merge_into_store(spark, table.filter("extracted_at < '2026-04-01'"), root)
    before = vector_store.read_store(spark, root).collect()

    def stop(*args):
        if step == "_write":
            original(*args)  # the files are there, nothing refers to them
        raise KeyboardInterrupt
    original = getattr(versions, step)
    with monkeypatch.context() as patch:
        patch.setattr(versions, step, stop)
        with pytest.raises(KeyboardInterrupt):
            vector_store.merge_into_store(spark, table, root)
    assert sorted(vector_store.read_store(spark, root).collect()) == sorted(before)
    vector_store.merge_into_store(spark, table, root)
    whole = vectors.upsert_frame_vectors(spark, small_dir, str(tmp_path / "whole"))
    assert vector_store.read_store(spark, root).exceptAll(whole).count() == 0
    assert vector_store.read_store(spark, root).count() == whole.count() > len(before)


def test_vectors_without_a_shard_are_merged_like_others(spark, tmp_path):
    def merge(*values):
        vector_store.merge_into_store(spark, spark.sql("select * from values " + ", ".join(
            f"('{i}', {shard}, array(cast({v} as float)), 'e', timestamp'2026-01-0{v}')" for i, shard, v in values)
            + " as t(id, shard, embedding, encoder, extracted_at)"), str(tmp_path))
        return sorted((r["id"], r["shard"], r["embedding"][0]) for r in vector_store.read_store(spark, str(tmp_path)).collect())
    assert merge(("a", "null", 1), ("b", "null", 1), ("c", "'x y/z'", 1)) == [("a", None, 1), ("b", None, 1), ("c", "x y/z", 1)]
    assert merge(("a", "null", 2), ("c", "'x y/z'", 2)) == [("a", None, 2), ("b", None, 1), ("c", "x y/z", 2)]
    assert merge(("b", "'x y/z'", 3)) == [("a", None, 2), ("b", "x y/z", 3), ("c", "x y/z", 2)]
