"""Sidecar bodies of wrong types, reruns with fewer partitions, and vectors that change shard."""

from __future__ import annotations

from vistagrid.operators import files
from vistagrid.sources import frames_store, vector_store

IDENTITY = "[[1,0,0,0],[0,1,0,0],[0,0,1,0],[0,0,0,1]]"


def test_wrongly_typed_fields_get_their_own_status(spark):
    # Sidecar bodies made up for the test, most of them damaged on purpose.
    head = '{"id":"a","lat":1.0,"lon":2.0,"geohash":"x","pose":'
    bodies = {
        "text-pose": (head + '"none"}', "bad_pose", "shape"),
        "mixed-pose": (head + '[[1,"x"],[2]]}', "bad_pose", "shape"),
        "null-pose": (head + "null}", "missing_field", "missing"),
        "nan": (head + IDENTITY.replace("[[1,0,0,0]", "[[1,0,0,NaN]") + "}", "id_mismatch", None),
        "text-intrinsics": (head + IDENTITY + ',"intrinsics":"none"}', "id_mismatch", None),
        "trailing": (head + IDENTITY + "} more", "bad_json", "-"),
        "two": (head + IDENTITY + "},{}", "bad_json", "-"),
        "list": ("[1]", "bad_json", "-"),
        "cut": (head, "bad_json", "-"),
    }
    rows = spark.createDataFrame([(f"/data/frames/s/{k}.json", v[0]) for k, v in bodies.items()],
                                 "path string, body string")
    name = lambda row: row["path"].split("/")[-1][:-5]
    assert {name(r): r["status"] for r in files.sidecar_validation(rows).collect()} == {
        k: v[1] for k, v in bodies.items()}
    assert {name(r): r["reason"] for r in files.validate_poses(rows).collect()} == {
        k: v[2] for k, v in bodies.items() if v[2] != "-"}


def test_rerun_with_fewer_partitions_leaves_no_old_frames(spark, tmp_path):
    def run(shards):
        rows = spark.createDataFrame([(s, s, "accepted", None) for s in shards],
                                     "id string, shard string, outcome string, pose_reason string")
        frames_store.write_classified(rows, str(tmp_path), ["id"])
        return {r["id"] for r in frames_store.read_frames(spark, str(tmp_path), "id string, shard string").collect()}
    assert run(["9q8yy", "u33db"]) == {"9q8yy", "u33db"}
    assert run(["u33db"]) == {"u33db"}


def test_vector_that_changes_shard_is_stored_once(spark, tmp_path):
    path = f"{tmp_path}/vectors"

    def merge(*rows):
        vector_store.merge_into_store(spark, spark.sql("select * from values " + ", ".join(
            f"('{i}', '{shard}', array(cast({v} as float)), 'e', timestamp'2026-01-0{v}')" for i, shard, v in rows)
            + " as t(id, shard, embedding, encoder, extracted_at)"), path)
        return {(r["id"], r["shard"]) for r in vector_store.read_store(spark, path).collect()}
    assert merge(("a", "9q8yy", 1), ("b", "u33db", 1)) == {("a", "9q8yy"), ("b", "u33db")}
    assert merge(("a", "u33db", 2)) == {("a", "u33db"), ("b", "u33db")}
    assert merge(("a", "9q8yy", 1)) == {("a", "u33db"), ("b", "u33db")}
