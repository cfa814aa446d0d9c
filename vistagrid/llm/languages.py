"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of letter trigrams, hashed into a
fixed number of buckets. Each language has several centroids, found by
clustering its training vectors, so that registers of one language need not
share one centre. A text gets the language of the centroid with the largest
cosine similarity. It is rejected if it lies much farther from that centroid
than nearly all training texts do, after allowing for its length: a short text
has few trigrams and so a small similarity even to its own language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, StringType, StructField,
                               StructType)

BUCKETS = 4096
CENTROIDS = 4
#: Expected number of training texts drawn per language; all texts of smaller languages are used.
SAMPLE_PER_LANGUAGE = 400
#: A cluster with a smaller part of a language's texts is no centroid; such texts are often labelled wrongly.
LEAST_CLUSTER = 0.02
#: A text is rejected below this share of the similarity that all but ``OUTLIERS`` percent of the
#: training texts reach. With one of four languages left out of training, 0.6 to 0.8 rejects over
#: 99 % of its texts, and under 0.5 % of unused texts in learned languages.
SLACK, OUTLIERS = 0.7, 1
#: Distinct trigrams at which the similarity expected of a text is 1 / sqrt(2) of a very long one's.
HALF_LENGTH = 100
UNDETERMINED = "und"

_LETTER = np.full(256, 32, dtype=np.uint8)
for _b in (*range(97, 123), *range(128, 256)):
    _LETTER[_b] = _b


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Occurrences of each trigram bucket; none if the text has no letter."""
    lowered = (text or "").lower()
    data = _LETTER[np.frombuffer(f" {lowered} ".encode(), np.uint8)]
    if not (data != 32).any() or not (lowered.isascii() or any(map(str.isalpha, lowered))):
        return None
    grams = data[:-2].astype(np.uint32)
    grams <<= 8
    grams |= data[1:-1]
    grams <<= 8
    grams |= data[2:]
    grams = grams[data[1:-1] != 32]
    grams *= np.uint32(0x9E3779B1)
    grams >>= np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.bincount(grams, minlength=BUCKETS)


@dataclass
class LanguageModel:
    """Inverse document frequencies and the centroids of every language."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    reach: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _expected(counts: np.ndarray) -> np.ndarray:
    """Similarity expected of texts with so many distinct trigrams, as part of a very long text's."""
    distinct = (counts > 0).sum(axis=1)
    return np.sqrt(distinct / (distinct + HALF_LENGTH))


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from starting points that are far apart."""
    centres = [vectors.mean(axis=0)]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[(vectors @ np.array(centres).T).max(axis=1).argmin()])
    table = np.array(centres)
    for _ in range(rounds):
        nearest = (vectors @ table.T).argmax(axis=1)
        table = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else table[i]
                          for i in range(len(table))])
        table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)
    return table


def _registers(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centres of clusters that are large enough; texts of smaller ones are set aside."""
    least, left = LEAST_CLUSTER * len(vectors), vectors
    while len(left) > len(vectors) / 2:
        table = _cluster(left, k)
        nearest = (left @ table.T).argmax(axis=1)
        large = np.bincount(nearest, minlength=len(table)) >= least
        if large[nearest].all():
            return table[large]
        left = left[large[nearest]]
    return _cluster(vectors, 1)


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit centroids on a sample of about ``per_language`` whole texts of each language.

    The sample follows a hash of the id, so it is the same in every run. Rows
    without a language or without letters are left out. One row per language
    and the sample reach the driver. Without any usable row there is no model.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).filter("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    sample = rows.filter(draw < F.element_at(share, F.col("lang"))).select("lang", "text")

    def count(batches):
        for batch in batches:
            counts = [trigram_counts(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([None if c is None else c.astype(np.float32).tobytes() for c in counts],
                                           pa.binary())], names=["lang", "counts"])
    found = [r for r in sample.mapInArrow(count, StructType([
        StructField("lang", StringType()), StructField("counts", BinaryType())])).collect() if r["counts"]]
    if not found:
        return None
    found.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    counts = np.array([np.frombuffer(r["counts"], np.float32) for r in found])
    languages = sorted({r["lang"] for r in found})
    labels = np.array([languages.index(r["lang"]) for r in found])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    model = LanguageModel(languages, idf.astype(np.float32), np.zeros((0, BUCKETS)), np.zeros(0, int), np.zeros(0))
    vectors = model.vectors(counts)
    tables = [_registers(vectors[labels == i], CENTROIDS) for i in range(len(languages))]
    model.centroids = np.concatenate(tables).astype(np.float32)
    model.owner = np.repeat(np.arange(len(languages)), [len(t) for t in tables])
    similar = vectors @ model.centroids.T
    similar[model.owner[None, :] != labels[:, None]] = -1
    relative = similar.max(axis=1) / _expected(counts)
    model.reach = np.array([np.percentile(relative[labels == i], OUTLIERS) for i in model.owner]) * SLACK
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Language of every whole text.

    Returns one row per input row: ``id_col``, ``lang_pred`` (``und`` if the
    text is null or has no letter, or if there is no model), ``score`` (cosine
    similarity to the nearest centroid, 0 for ``und``) and ``rejected`` (true
    for ``und`` and for texts too far from every centroid). Only the text
    decides; repeated rows get the same answer, other columns are ignored.
    """
    def predict(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                counts = [trigram_counts(t.as_py()) if model else None for t in part.column(1)]
                known = np.array([i for i, c in enumerate(counts) if c is not None], dtype=int)
                lang = np.full(len(counts), UNDETERMINED, dtype=object)
                score, rejected = np.zeros(len(counts)), np.ones(len(counts), dtype=bool)
                if len(known):
                    table = np.array([counts[i] for i in known], np.float32)
                    similar = model.vectors(table) @ model.centroids.T
                    best = similar.argmax(axis=1)
                    lang[known] = np.array(model.languages, dtype=object)[model.owner[best]]
                    score[known] = np.clip(similar.max(axis=1), 0, 1)
                    rejected[known] = score[known] < model.reach[best] * _expected(table)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)],
                    names=["id", "lang_pred", "score", "rejected"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, StructType([
        StructField("id", rows.schema["id"].dataType), StructField("lang_pred", StringType()),
        StructField("score", DoubleType()), StructField("rejected", BooleanType())])).withColumnRenamed("id", id_col)
