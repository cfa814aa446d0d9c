"""Hard negatives, whitening and web archives against plain versions, on rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vistagrid.llm import hard_negatives
from vistagrid.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, subset_sums
from vistagrid.llm.warc import mark_revisits, read_warc, write_warc
from vistagrid.llm.whitening import fit_whitening, leading_eigenvectors, whiten

VECTORS = "vec_id long, embedding array<double>, label int, id int, row string, pack int"
NAN = float("nan")
#: Null, incomplete, non-finite and huge vectors, and rows without an id or a label.
ODD = [(900, None, 1), (901, [1.0, None, 0.5], 1), (902, [1.0, NAN, 0.5], 1), (903, [1.0, 1e9, 0.0], 1),
       (None, [1.0, 0.0, 0.0], 1), (904, [1.0, 0.0, 0.0], None)]


def vectors(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], VECTORS)


def test_table_lookups_give_inner_products():
    draw = np.random.default_rng(3)
    anchors, rows = draw.integers(-300, 300, (7, 24)), draw.integers(-5000, 5000, (50, 24))
    assert (scores(subset_sums(anchors), bit_planes(rows)) == rows @ anchors.T).all()


@pytest.mark.parametrize("block", [4096, 20])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", block // 4)
    draw = random.Random(5)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(3)], draw.choice([1, 1, 1, 2, 3]))
            for i in range(150)]
    found = mine_hard_negatives(vectors(spark, rows + rows[:20] + ODD), F.col("vec_id") % 5 == 0)
    scaled = {i: ([int(256 * x) for x in v], label) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(scaled[a][0], scaled[b][0]))
    expected = []
    for anchor in range(0, 150, 5):
        best = sorted(scaled, key=lambda i: (-score(anchor, i), i))
        same = [i for i in best if scaled[i][1] == scaled[anchor][1] and i != anchor][:5]
        for positive in same:
            most = score(anchor, positive)
            hard = [i for i in best if scaled[i][1] != scaled[anchor][1]
                    and 80 * most <= 100 * score(anchor, i) <= 100 * most][:5]
            expected += [(anchor, positive, rank, i, most, score(anchor, i)) for rank, i in enumerate(hard, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_hard_negatives_of_nothing(spark):
    assert mine_hard_negatives(vectors(spark, []), F.col("vec_id") % 5 == 0).count() == 0
    assert mine_hard_negatives(vectors(spark, ODD), F.lit(None).cast("boolean")).count() == 0


def test_whitening_equals_eigenvectors(spark):
    draw = np.random.default_rng(1)
    data = draw.standard_normal((400, 12)) * np.linspace(1, 3, 12) + 1000
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(data)]
    table = vectors(spark, rows + [(5, [1.0, 2.0], 1)] + ODD)
    model = fit_whitening(table, components=5)
    values, axes = np.linalg.eigh(np.cov(data.T, bias=True))
    assert model.n == 400 and np.allclose(model.variances, values[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs((model.components * axes[:, ::-1][:, :5]).sum(axis=0)), 1, atol=1e-12)
    assert model.identity_error < 1e-12
    places = {r["vec_id"]: r["whitened"] for r in whiten(table, model).collect()}
    assert len(places) == 400
    assert np.allclose([places[i] for i in range(400)], (data - data.mean(axis=0)) @ model.components
                       / np.sqrt(model.variances), atol=1e-9)


@pytest.mark.parametrize("width, gap", [(3, 1.0), (120, 0.01)])
def test_eigenvectors_settle_when_values_are_close(width, gap):
    draw = np.random.default_rng(2)
    axes = np.linalg.qr(draw.standard_normal((width, width)))[0]
    values = 1 + gap * np.arange(width, 0, -1) / width
    matrix = axes * values @ axes.T
    found, guess = leading_eigenvectors(lambda x: matrix @ x, width, 3, 1e-13)
    assert np.allclose(found, values[:3], rtol=1e-13)
    assert np.abs(matrix @ guess - guess * found).max() < 1e-12


def test_whitening_without_variance(spark):
    for rows in ([], ODD[:3], [(i, [1e5, 3.3, 0.1], 1) for i in range(5)]):
        model = fit_whitening(vectors(spark, rows))
        assert not len(model.variances)
        assert all(r["whitened"] == [] for r in whiten(vectors(spark, rows), model).collect())


@pytest.fixture
def pages(spark):
    long, other = b"<p>many pages have this text</p>" * 9, random.Random(4).randbytes(400_000)
    rows = [(7, long), (3, long), (5, long), (1, b"short"), (2, b"short"), (4, None), (6, b""), (8, other)]
    return spark.createDataFrame([(i, f"urn:page:{i}", f"http://host/{i}\r\nX: y", p, "x") for i, p in rows],
                                 "page_id long, record_id string, target_uri string, payload binary, refers_to string")


def test_archives_round_trip(spark, pages, tmp_path):
    write_warc(mark_revisits(pages, "page_id"), str(tmp_path / "a"))
    back = {r["record_id"].split(":")[-1]: r for r in read_warc(spark, str(tmp_path / "a")).collect()}
    assert len(back) == 8
    for row in pages.collect():
        got, payload = back[str(row["page_id"])], bytes(row["payload"] or b"")
        first = "urn:page:3" if row["page_id"] in (5, 7) else None
        assert (got["record_type"], got["refers_to"]) == ("revisit" if first else "response", first)
        assert got["payload_bytes"] == len(payload)
        assert got["payload_digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert got["payload"] is None if first else bytes(got["payload"]) == payload
        assert got["target_uri"] == f"http://host/{row['page_id']} X: y"


def test_unwanted_payloads_are_not_read(spark, pages, tmp_path):
    write_warc(mark_revisits(pages.filter("page_id in (3, 8)"), "page_id").coalesce(1), str(tmp_path / "a"))
    (file,) = (tmp_path / "a").glob("*.warc.gz")
    data = bytearray(file.read_bytes())
    large = max(range(len(data)), key=lambda i: int.from_bytes(data[i + 16:i + 20], "little")
                if data[i:i + 4] == b"\x1f\x8b\x08\x04" else 0)
    # Damage made up for the test: the end of the large payload no longer decompresses.
    end = large + int.from_bytes(data[large + 16:large + 20], "little")
    data[end - 2000:end - 8] = b"\xff" * 1992
    (tmp_path / "b.warc.gz").write_bytes(data)
    path = str(tmp_path / "b.warc.gz")
    (row,) = read_warc(spark, path, where={"record_id": ["urn:page:3"]}).collect()
    assert row["payload_bytes"] == len(row["payload"])
    assert read_warc(spark, path, ["record_id", "target_uri"]).count() == 2
    with pytest.raises(Exception, match="incorrect data check"):
        read_warc(spark, path).collect()


def test_archives_of_other_tools(spark, tmp_path):
    def record(kind, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    parts = [record("warcinfo", b"software: x"),
             record("response", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n<p>" + b"z" * 200000, "Content-Type: application/http"),
             record("metadata", b"WARC/1.0\r\n\r\nnot a record", "WARC-Refers-To:\r\n <urn:response>")]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "notes.txt").write_text("no archive")
    for name in ("plain.warc", "packed.warc.gz"):
        rows = read_warc(spark, str(tmp_path / name)).collect()
        assert [r["payload_bytes"] for r in rows] == [11, 200003, 24]
        assert rows[2]["refers_to"] == "urn:response" and bytes(rows[0]["payload"]) == b"software: x"
    both = read_warc(spark, str(tmp_path))
    assert both.count() == 6
    assert both.filter("record_type = 'response'").count() == 2 and both.filter("refers_to is null").count() == 4
    wanted = {"record_type": ["warcinfo", "resp*"], "record_id": ["urn:r*"]}
    assert {r["record_type"] for r in read_warc(spark, str(tmp_path), where=wanted).collect()} == {"response"}
    (tmp_path / "none").mkdir()
    assert read_warc(spark, str(tmp_path / "none")).count() == 0
