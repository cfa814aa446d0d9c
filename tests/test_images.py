"""Image decoding, normalisation and encoding, on small images built here."""

from __future__ import annotations

import struct
import tempfile
import zlib

import numpy as np
import pytest

from vistagrid.operators import images as IM
from vistagrid.operators.vectors import with_quality
from vistagrid.plans.images import (
                                    prepare_training_samples, preprocess_image_rows, preprocess_images,
                                    )
from vistagrid.plans.vectors import current_vectors


def _png(rgb: np.ndarray) -> bytes:
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(tag, data):
        return struct.pack(">I", len(data)) + tag + data + struct.pack(
            ">I", zlib.crc32(tag + data) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_red_ends_in_channel_zero(spark):
    red = np.zeros((30, 50, 3), dtype=np.uint8)
    red[:, :, 0] = 255
    # Made up for the test: a solid red image, a gradient, and bytes that are not an image.
    gx, gy = np.meshgrid(np.arange(50) * 5, np.arange(30) * 8)
    grad = np.stack([gx, gy, np.full((30, 50), 7)], axis=2).astype(np.uint8)
    rows = [("red.png", _png(red)), ("grad.png", _png(grad)), ("junk.jpg", b"\xff\xd8junk")]
    df = spark.createDataFrame(rows, "path string, content binary")
    out = {r["path"]: r for r in preprocess_image_rows(
        spark, df, tempfile.mkdtemp(prefix="img-")).collect()}
    assert out["junk.jpg"]["status"] == "undecodable" and out["junk.jpg"]["tensor"] is None
    t = np.asarray(out["red.png"]["tensor"]).reshape(3, 224, 224)
    assert t[0] == pytest.approx(np.full((224, 224), (1 - 0.485) / 0.229), abs=1e-5)
    assert t[1] == pytest.approx(np.full((224, 224), -0.456 / 0.224), abs=1e-5)
    assert t[2] == pytest.approx(np.full((224, 224), -0.406 / 0.225), abs=1e-5)
    g = np.asarray(out["grad.png"]["tensor"]).reshape(3, 224, 224)
    assert np.all(np.diff(g[0], axis=1) >= -1e-6) and np.all(np.diff(g[1], axis=0) >= -1e-6)


def test_only_image_data_is_staged_and_no_tensor_is_shuffled(spark, tmp_path, capsys):
    deep = "/frames/" + "söme folder/" * 30 + "a+b.png"
    # Made up for the test: two images, an empty file, and a JPEG file that ends before its pixels.
    rows = [(deep, _png(np.zeros((224, 224, 3)))), ("b.png", _png(np.zeros((9, 5, 3)))), ("empty.jpg", b""),
            ("cut.jpg", b"\xff\xd8\xff\xe0\x00\x10JFIF\x00")]
    made = preprocess_image_rows(spark, spark.createDataFrame(rows, "path string, content binary"), f"{tmp_path}/staged")
    assert {r["path"]: r["status"] for r in made.collect()} == {
        deep: "ok", "b.png": "ok", "empty.jpg": "undecodable", "cut.jpg": "undecodable"}
    assert len([f for f in (tmp_path / "staged").rglob("*") if f.is_file() and f.suffix != ".crc"]) == 2
    made.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_resample_rows_sum_to_one():
    for n_in, n_out in [(30, 224), (1280, 224), (224, 224)]:
        w = IM._resample_matrix(n_in, n_out)
        assert w.shape == (n_out, n_in)
        assert w.sum(axis=1) == pytest.approx(np.ones(n_out))


def test_every_path_gets_a_row_and_photos_decode(spark, small_dir):
    rows = preprocess_images(spark, small_dir).select("path", "status", "tensor").collect()
    paths = {r["path"] for name in ("frame_images", "frame_photos")
             for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select("path").collect()}
    assert sorted(r["path"] for r in rows) == sorted(paths)
    decoded = [r["tensor"] for r in rows if r["status"] == "ok"]
    assert len(decoded) >= 30 and all(len(t) == 3 * 224 * 224 for t in decoded)
