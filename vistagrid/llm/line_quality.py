"""Document quality from a conditional random field over lines.

Each line is good or bad. What a line looks like, what its neighbours look like
and how often the label changes from line to line decide together (Lafferty et
al., "Conditional Random Fields", ICML 2001). Forward-backward gives each line's
probability of being good; a document's score is their mean, weighted by the
lines' lengths.

Only documents are labelled, so in training a document's label holds for each of
its lines. The bounded sample of training documents is fitted on the driver.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, StructField, StructType)

#: Expected number of training documents; all are used if fewer are labelled.
SAMPLE = 3000
#: Scores from here on predict label 1.
CUT = 0.3

_CLASSES = np.zeros((6, 256), dtype=np.int32)
_CLASSES[0, [*range(97, 123), *range(128, 256)]] = 1
_CLASSES[1, 65:91] = 1
_CLASSES[2, 48:58] = 1
_CLASSES[3, 32] = 1
_CLASSES[4, list(b"!?#$%&*|<>=~^_\\/+@{}[]")] = 1
_CLASSES[5, list(b".,;:'\"()-")] = 1
N_OWN = 12
N_FEATURES = 3 * N_OWN + 1


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, and the lines' weights."""
    raw = (text or "").encode()
    data = np.frombuffer(raw + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = ends - starts
    size = np.maximum(length, 1)
    shares = np.stack([np.add.reduceat(c[data], starts) for c in _CLASSES]).T / size[:, None]
    words = shares[:, 3] * size + 1
    seen = Counter(lines := raw.split(b"\n"))
    repeats = np.fromiter((seen[line] for line in lines), np.int64, len(lines))
    own = np.column_stack([
        shares, np.log1p(length) / 5, np.minimum(length / words, 30) / 10, length == 0,
        (repeats > 1) & (length > 0), np.isin(data[np.maximum(ends - 1, 0)], list(b".!?")) & (length > 0),
        np.full(len(length), np.log1p(len(length)) / 5)]).astype(np.float32)
    edge = np.zeros((1, N_OWN), np.float32)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]),
                      np.ones((len(own), 1), np.float32)]), (length + 1).astype(np.float64)


def marginals(scores: np.ndarray, sizes: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of ``good`` for each line, and expected label pairs, of many documents at once.

    ``scores`` holds each line's log odds, document after document; ``change``
    the 2 x 2 scores of neighbouring labels (bad, good).
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    lengths = sizes[order]
    longest = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")
    local = np.empty((len(scores), 2))
    local[:, 1] = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    local[:, 0] = 1 - local[:, 1]
    step = np.exp(change)
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t in range(longest):
        at = first[:alive[t]] + t
        f = local[at] * (forward[at - 1] @ step) if t else local[at]
        forward[at] = f / f.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = first[:alive[t + 1]] + t
        b = (local[at + 1] * backward[at + 1]) @ step.T
        backward[at] = b / b.sum(axis=1, keepdims=True)
    good = forward * backward
    good /= good.sum(axis=1, keepdims=True)
    inner = np.ones(len(scores), dtype=bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * step * (local[at] * backward[at])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return good[:, 1], pairs


@dataclass
class LineModel:
    """Weights of the line features and scores of neighbouring labels."""

    weights: np.ndarray
    change: np.ndarray


def gradient(model: LineModel, features: np.ndarray, sizes: np.ndarray,
             labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the documents' mean log likelihood per line."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    share = 1 / (sizes * len(sizes))
    good, pairs = marginals(features @ model.weights, sizes, model.change)
    by_weight = features.T @ ((labels[owner] - good) * share[owner])
    inner = np.ones(len(owner), dtype=bool)
    inner[np.cumsum(sizes) - sizes] = False
    seen = np.zeros_like(pairs)
    kind = labels[owner][inner].astype(int)
    seen[np.arange(len(kind)), kind, kind] = 1
    return by_weight, ((seen - pairs) * share[owner][inner][:, None, None]).sum(axis=0)


def fit(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rounds: int = 150,
        rate: float = 0.1, shrink: float = 1e-4) -> LineModel:
    """Maximise the penalised likelihood with Adam."""
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    mean, square = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for t in range(1, rounds + 1):
        w, c = gradient(model, features, sizes, labels)
        g = np.concatenate((w - shrink * model.weights, (c - 100 * shrink * model.change).ravel()))
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        move = rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
        model.weights = model.weights + move[:-4]
        model.change = model.change + move[-4:].reshape(2, 2)
    return model


def train_line_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "quality", sample: int = SAMPLE) -> LineModel | None:
    """Fit the model on about ``sample`` labelled documents, whole texts each.

    The sample follows a hash of the id, so it is the same in every run. Rows
    with a null label are left out. Without labelled documents there is no model.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).filter(
        "id is not null and label in (0, 1)")
    n = known.count()
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    chosen = known.filter(draw < min(1.0, sample / n)) if n else known

    def extract(batches):
        for batch in batches:
            found = [line_features(t.as_py())[0] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f.astype(np.float16).tobytes() for f in found], pa.binary())],
                names=["label", "lines"])
    # The sample's size is bounded by the parameter, so it can be broadcast.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("label", "text").mapInArrow(extract, StructType([
            StructField("label", DoubleType()), StructField("lines", BinaryType())])).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["label"], bytes(r["lines"])))
    lines = [np.frombuffer(r["lines"], np.float16).reshape(-1, N_FEATURES) for r in rows]
    return fit(np.concatenate(lines).astype(np.float32), np.array([len(x) for x in lines]),
               np.array([r["label"] for r in rows]))


def score_line_quality(docs: DataFrame, model: LineModel | None, id_col: str = "doc_id",
                       text_col: str = "text", cut: float = CUT) -> DataFrame:
    """Quality of every whole text.

    Returns one row per input row: ``id_col``, ``score`` (0 to 1, higher for
    label 1; 0.5 without a model) and ``predicted`` (1 from ``cut`` on). Null
    and empty texts are scored as one empty line. Only the text decides;
    repeated rows get the same score, other columns are ignored.
    """
    def predict(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                score = np.full(part.num_rows, 0.5)
                if model:
                    lines, weights = zip(*(line_features(t.as_py()) for t in part.column(1)))
                    sizes = np.array([len(w) for w in weights])
                    good, _ = marginals(np.concatenate([x @ model.weights for x in lines]), sizes, model.change)
                    begins, weight = np.cumsum(sizes) - sizes, np.concatenate(weights)
                    score = np.clip(np.add.reduceat(good * weight, begins) / np.add.reduceat(weight, begins), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score), pa.array((score >= cut).astype(np.int32))],
                    names=["id", "score", "predicted"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, StructType([
        StructField("id", rows.schema["id"].dataType), StructField("score", DoubleType()),
        StructField("predicted", IntegerType())])).withColumnRenamed("id", id_col)
