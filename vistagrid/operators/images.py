"""Image preprocessing and embedding extraction over Spark's image source.

Spark's ``image`` source decodes files (JPEG, PNG, BMP, ...) on the JVM into
rows of height, width, channels and BGR bytes, and marks a file it cannot
decode with height -1. Images held as bytes in a table are first written to
files by the executors. Resizing, normalising and encoding run in NumPy over
small Arrow batches.

Preprocessing follows the usual recipe: RGB, antialiased bilinear resize to
224x224 (aspect ratio ignored), scale to [0, 1], subtract the per-channel
mean and divide by the standard deviation, channels first.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.sources.file_io import Replacement

SIZE = 224
# Per-channel mean and standard deviation (red, green, blue) of the normalisation.
MEAN = (0.485, 0.456, 0.406)
STD = (0.229, 0.224, 0.225)
# Squares per side whose means the image encoder takes.
SQUARES = 7
ROWS_PER_BATCH = 64
# First bytes of a JPEG file, and the marker that starts its pixels.
JPEG_START, JPEG_SCAN = b"\xff\xd8", b"\xff\xda"
# Characters of a staged file's name; file systems allow 255.
NAME_LENGTH = 200
# Staged files are decoded by at least so many tasks a core, and in larger sets by one for so many files.
TASKS_PER_CORE, FILES_PER_TASK = 3, 1024

#: The model that this Python worker has loaded, by the key of its encoder.
_loaded: dict[str, Callable[[np.ndarray], np.ndarray]] = {}


@lru_cache(maxsize=64)
def _resample_matrix(n_in: int, n_out: int) -> np.ndarray:
    """Weights of an antialiased bilinear (triangle) resampling from n_in to n_out samples."""
    scale = n_in / n_out
    support = max(scale, 1.0)
    centers = (np.arange(n_out) + 0.5) * scale
    src = np.arange(n_in) + 0.5
    w = np.maximum(0.0, 1.0 - np.abs(src[None, :] - centers[:, None]) / support)
    w /= w.sum(axis=1, keepdims=True)
    return w


def to_rgb(bgr: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Pixels (height, width, 3) from decoded BGR(A) or grey bytes; grey is repeated per channel."""
    img = np.frombuffer(bgr, dtype=np.uint8).reshape(height, width, channels)
    return np.repeat(img, 3, axis=2) if channels == 1 else img[:, :, 2::-1]


def stretched(rgb: np.ndarray, size: int) -> np.ndarray:
    """The whole image resized to (3, size, size), values from 0 to 1."""
    image = rgb.transpose(2, 0, 1) / 255.0
    # A side that has the size already stays as it is.
    if rgb.shape[0] != size:
        image = _resample_matrix(rgb.shape[0], size) @ image
    return image if rgb.shape[1] == size else image @ _resample_matrix(rgb.shape[1], size).T


def normalised(rgb: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The default transform: resized, then mean and deviation of each channel taken out."""
    mean, std = (np.asarray(v)[:, None, None] for v in (MEAN, STD))
    return ((stretched(rgb, size) - mean) / std).astype(np.float32)


def square_means(rgb: np.ndarray) -> np.ndarray:
    """What the image encoder sees: means of 7x7 squares of each normalised channel."""
    side = SIZE // SQUARES
    return normalised(rgb).reshape(3, SQUARES, side, SQUARES, side).mean(axis=(2, 4))


def holds_image_data(data: bytes | None) -> bool:
    """False for bytes that no decoder takes: none at all, or a JPEG file without a start of scan."""
    return bool(data) and (data[:2] != JPEG_START or JPEG_SCAN in data)


def _file_name(path: str) -> str:
    """A file name that ``decode_files`` turns back into ``path``; long ones lie in folders."""
    text = path.encode().hex()
    return "+/".join(text[i:i + NAME_LENGTH] for i in range(0, len(text), NAME_LENGTH))


def stage_image_bytes(images: DataFrame, folder: str, path: str = "path",
                      content: str = "content") -> DataFrame:
    """Write each row's bytes to ``folder`` so the image source can decode them.

    Returns (path, staged); bytes that hold no image data are not written. File
    names are made from the path, so a retried task rewrites the same file.
    """
    def write(batches):
        for batch in batches:
            staged = []
            for p, data in zip(batch.column(path).to_pylist(), batch.column(content).to_pylist()):
                staged.append(holds_image_data(data))
                if staged[-1]:
                    file = Replacement(f"{folder}/{_file_name(p)}")
                    file.stream.write(data)
                    file.publish()
            yield pa.RecordBatch.from_arrays(
                [batch.column(path), pa.array(staged, pa.bool_())], names=["path", "staged"])

    return images.select(path, content).mapInArrow(write, "path string, staged boolean")


def decode_files(spark: SparkSession, folder: str, files: int) -> DataFrame:
    """Decoded images of the ``files`` files staged in ``folder``: path, height, width, channels, BGR bytes.

    Spark reads about thirty small files in a task, which take less time than the
    task's start, so tasks are put together.
    """
    img = spark.read.format("image").option("dropInvalid", False).option(
        "recursiveFileLookup", True).load(folder.rstrip("/"))
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, files // FILES_PER_TASK)
    name = F.regexp_extract("image.origin", r"((?:[0-9a-f]+\+/)*[0-9a-f]+)$", 1)
    return img.coalesce(tasks).select(
        F.unhex(F.regexp_replace(name, r"\+/", "")).cast("string").alias("path"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"), F.col("image.data").alias("data"))


@dataclass(frozen=True)
class ImageEncoder:
    """An image model under a name that is stored with its vectors.

    ``load`` returns a function from a batch of images, as ``transform`` makes
    them from RGB pixels (height, width, 3), to one vector per image. It runs
    once per Python worker, so it may read a large model from a file that all
    executors reach. ``transform`` must give all images one shape.
    """
    name: str
    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    transform: Callable[[np.ndarray], np.ndarray] = normalised
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def unit_vectors(self, images: np.ndarray) -> np.ndarray:
        """The vectors of a batch, scaled to unit length."""
        if self.key not in _loaded:
            _loaded.clear()
            _loaded[self.key] = self.load()
        vectors = np.asarray(_loaded[self.key](images), dtype=np.float64)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def linear_encoder(name: str, weights: dict[str, np.ndarray]) -> ImageEncoder:
    """The trained image head: one linear layer over the square means of an image."""
    w, b = weights["image_head.weight"], weights["image_head.bias"]
    return ImageEncoder(name, lambda: lambda squares: squares.reshape(len(squares), -1).astype(np.float64) @ w.T + b,
                        square_means)


def _transformed(transform, encoder: ImageEncoder | None):
    def run(batches):
        for big in batches:
            for start in range(0, big.num_rows, ROWS_PER_BATCH):
                batch = big.slice(start, ROWS_PER_BATCH)
                made = [np.asarray(transform(to_rgb(r["data"], r["height"], r["width"], r["channels"])),
                                   dtype=np.float32)
                        if r["data"] and r["height"] > 0 else None for r in batch.to_pylist()]
                good = [i for i, image in enumerate(made) if image is not None]
                if encoder and good:
                    for i, vector in zip(good, encoder.unit_vectors(np.stack([made[i] for i in good]))):
                        made[i] = vector.astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("path"), pa.array(["undecodable" if t is None else "ok" for t in made], pa.string()),
                     pa.array([None if t is None else t.ravel() for t in made], pa.list_(pa.float32()))],
                    names=["path", "status", "tensor"])
    return run


def preprocess(decoded: DataFrame, transform=normalised, encoder: ImageEncoder | None = None) -> DataFrame:
    """(path, status, tensor): 'ok' with what ``transform`` makes of the image, or 'undecodable'.

    ``transform`` takes the RGB pixels (height, width, 3) and returns an array
    or list of numbers, which is stored flattened. With an ``encoder``, its own
    transform is used and ``tensor`` is the image's unit vector.
    """
    return decoded.select("path", "height", "width", "channels", "data").mapInArrow(
        _transformed(encoder.transform if encoder else transform, encoder),
        "path string, status string, tensor array<float>")
