"""Matrix files of all shards read back to the stored vectors, also after a second run."""

from __future__ import annotations

from vistagrid.plans import vectors
from vistagrid.sources import embedding_files


def test_exported_matrices_hold_every_usable_vector_once(spark, small_dir, tmp_path):
    want = {(r["shard"], r["id"], tuple(r["embedding"])) for r in vectors.usable_vectors(spark, small_dir).collect()}
    for _ in range(2):
        rows = vectors.export_embedding_matrices(spark, small_dir, str(tmp_path)).collect()
        assert len(rows) == len(want)
        assert {(r["shard"], r["id"], tuple(r["embedding"])) for r in rows} == want
    places = {}
    for r in rows:
        places.setdefault(r["shard"], []).append(r["row_no"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert not list(tmp_path.rglob(".*.npy-*"))


def test_files_of_many_shards_are_listed_by_few_tasks(spark, tmp_path):
    # Empty files made up for the test.
    for path in ("a/embeddings.npy", "b/deeper/embeddings.npy", "embedding_ids.txt", "_old/embeddings.npy",
                 "a/.embeddings.npy-attempt", *(f"shard{i}/embedding_ids.txt" for i in range(100))):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    files = embedding_files.list_files(spark, str(tmp_path))
    assert files.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    found = sorted(r["path"].removeprefix(f"file:{tmp_path}/") for r in files.collect())
    assert found == sorted(["a/embeddings.npy", "b/deeper/embeddings.npy", "embedding_ids.txt",
                            *(f"shard{i}/embedding_ids.txt" for i in range(100))])
