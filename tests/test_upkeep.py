"""Upkeep jobs on a stored collection: all stores change together and nothing else does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vistagrid.operators.files import FILE_FRAME_COLUMNS_DDL
from vistagrid.plans import upkeep
from vistagrid.plans.index import read_index
from vistagrid.sources import frames_store, vector_store, versions


def state(spark, store):
    frames = frames_store.read_frames(spark, store, FILE_FRAME_COLUMNS_DDL)
    return {"frames": frames.select(F.lower("id"), F.hash(*frames.columns)).collect(),
            "vectors": [(r[0].lower(), *r[1:]) for r in vector_store.read_store(spark, store).collect()],
            "index": [(r["id"].lower(), r["shard"]) for r in read_index(spark, store)[1].collect()]}


@pytest.fixture(scope="module")
def collection(spark, medium_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("collection"))
    upkeep.store_collection(spark, medium_dir, path)
    return path


def test_purge_removes_an_area_from_all_stores(spark, collection, monkeypatch):
    before = state(spark, collection)
    with monkeypatch.context() as patch:
        patch.setattr(versions, "_publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.purge_frames(spark, collection)
    assert {k: sorted(map(repr, v)) for k, v in state(spark, collection).items()} == {
        k: sorted(map(repr, v)) for k, v in before.items()}
    removed = {r["id"]: r for r in upkeep.purge_frames(spark, collection).collect()}
    assert removed
    after = state(spark, collection)
    for name, rows in before.items():
        assert sorted(map(repr, after[name])) == sorted(repr(r) for r in rows if r[0] not in removed)
        assert len(after[name]) < len(rows)
    assert sum(r["frames"] for r in removed.values()) == len(before["frames"]) - len(after["frames"])
    assert sum(r["vectors"] for r in removed.values()) == len(before["vectors"]) - len(after["vectors"])
    assert upkeep.purge_frames(spark, collection).count() == 0
