"""Remove text that repeats anywhere in the corpus, to the byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts at
another place, in the same document or in another one.

1. Every string of ``LENGTH`` bytes selects an anchor, the ``ANCHOR``-byte
   string inside it with the smallest hash. Equal strings select equal anchors
   at the same distance, and neighbouring strings mostly select the same one, so
   a document becomes a short list of *runs*: start positions with one anchor.
2. Runs whose anchor occurs once in the corpus are unique and end here, without
   their text ever moving. Equal runs are counted. If all runs of an anchor are
   equal, every string in them repeats.
3. Where runs with one anchor differ, around an edit or at the border of a
   copied passage, each is cut into pieces of up to ``STEP`` start positions. All
   strings of a piece contain the same core, so a piece is its core, as one
   symbol, with at most ``STEP - 1`` bytes on either side. Pieces with the same
   core meet in one task, where a suffix array over them shows exactly
   which strings start more than once.

Anchors that occur in a third of all documents stay cheap: equal runs and equal
pieces are merged before each shuffle, and cores split what remains.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType)

from vistagrid.llm.hashing import as_bytes, mix, running_hash, span_hash
from vistagrid.llm.suffix_array import repeated_starts
from vistagrid.session import work_dir

LENGTH = 200
ANCHOR = 32
STEP = 16
#: Start positions hashed at once; bounds memory for very long documents.
BLOCK = 1 << 20
#: Symbols sorted in one suffix array; a core whose pieces are more gets a larger one.
BATCH_SYMBOLS = 1 << 15

_POSITION = np.uint64((1 << 24) - 1)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of blocks."""
    n = len(values)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    table = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(table, axis=1).ravel()
    backward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - width + 1], forward[width - 1:n])


def runs_of(text: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> list[np.ndarray]:
    """Runs of a text: first start, number of starts, anchor position, anchor hash, run hash."""
    data = as_bytes(text)
    found = []
    for begin in range(0, len(data) - length + 1, BLOCK):
        part = data[begin:begin + BLOCK + length - 1]
        sums = running_hash(part)
        at = np.arange(len(part) - anchor + 1)
        grams = span_hash(sums, at, at + anchor)
        chosen = _window_minimum((grams & ~_POSITION) | at.astype(np.uint64), length - anchor + 1)
        chosen = (chosen & _POSITION).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(chosen)) + 1))
        last = np.concatenate((first[1:], [len(chosen)]))
        anchors = chosen[first]
        found.append((first + begin, last - first, anchors + begin, grams[anchors],
                      mix(span_hash(sums, first, last + length - 1) + (anchors - first).astype(np.uint64))))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5


def _list_runs(length: int, anchor: int):
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                columns = [runs_of(t.as_py() or b"", length, anchor) for t in part.column(2)]
                sizes = [len(c[0]) for c in columns]
                rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                at, starts, anchors, f, g = (np.concatenate([c[i] for c in columns]) for i in range(5))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(at, pa.int64()),
                     pa.array(starts.astype(np.int32)), pa.array((anchors - at).astype(np.int32)),
                     pa.array(f.view(np.int64), pa.int64()), pa.array(g.view(np.int64), pa.int64())],
                    names=["node", "mark", "at", "starts", "lead", "anchor", "run"])
    return run


def _cut_pieces(length: int):
    """Arrow function: pieces of the listed runs, as core hash and the bytes on both sides."""
    core = length - STEP + 1

    def run(batches):
        for batch in batches:
            out = {k: [] for k in ("anchor", "run", "copies", "offset", "core", "before", "after")}
            for text, runs in zip(_unpacked(batch), batch.column("runs").to_pylist()):
                sides = []
                for r in runs:
                    q = r["at"] + r["lead"]
                    lo, end = r["at"], r["at"] + r["starts"]
                    while lo < end:
                        band = (q - lo) // STEP
                        hi = min(end, q - band * STEP + 1)
                        begin = q - band * STEP
                        sides.append((begin, begin + core))
                        out["anchor"].append(r["anchor"])
                        out["run"].append(r["run"])
                        out["copies"].append(r["copies"])
                        out["offset"].append(lo - r["at"])
                        out["before"].append(text[lo:begin])
                        out["after"].append(text[begin + core:hi - 1 + length])
                        lo = hi
                for begin, end in sides:
                    out["core"].append(int.from_bytes(
                        hashlib.blake2b(text[begin:end], digest_size=8).digest(), "little", signed=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["anchor"], pa.int64()), pa.array(out["run"], pa.int64()),
                 pa.array(out["copies"], pa.int64()), pa.array(out["offset"], pa.int32()),
                 pa.array(out["core"], pa.int64()), pa.array(out["before"], pa.binary()),
                 pa.array(out["after"], pa.binary())], names=list(out))
    return run


def _judge_pieces():
    """Arrow function over rows sorted by core: the repeated starts of each distinct piece."""
    def judge(cores, before, after, copies):
        kinds = {c: 257 + i for i, c in enumerate(dict.fromkeys(cores))}
        # Only pieces that share their core with another one can have strings in common.
        several = [i for i, c in enumerate(cores) if c in (*cores[i - 1:i], *cores[i + 1:i + 2])]
        flags = dict(zip(several, repeated_starts(
            [np.concatenate((as_bytes(before[i]).astype(np.int64) + 1, [kinds[cores[i]]],
                             as_bytes(after[i]).astype(np.int64) + 1)) for i in several], STEP)))
        spans = []
        for i, n in enumerate(copies):
            if n > 1:
                spans.append([0, len(before[i]) + len(after[i]) + 2 - STEP])
            elif i in flags:
                edges = np.diff(np.concatenate(([0], flags[i].view(np.int8), [0])))
                spans.append(np.flatnonzero(edges).tolist())
            else:
                spans.append([])
        return pa.RecordBatch.from_arrays(
            [pa.array(cores, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary()),
             pa.array(spans, pa.list_(pa.int32()))], names=["core", "before", "after", "spans"])

    def run(batches):
        held = ([], [], [], [])
        symbols = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("core", "before", "after", "copies"))):
                if symbols > BATCH_SYMBOLS and row[0] != held[0][-1]:
                    yield judge(*held)
                    held, symbols = ([], [], [], []), 0
                for column, value in zip(held, row):
                    column.append(value)
                symbols += len(row[1]) + len(row[2]) + 2
        if held[0]:
            yield judge(*held)
    return run


def _remove(length: int):
    """Arrow function: what is left of each text after removing its repeated spans."""
    def run(batches):
        for batch in batches:
            n_removed, n_spans, digests, rest = [], [], [], []
            for text, spans in zip(_unpacked(batch), batch.column("spans")):
                spans = spans.as_py() or []
                kept, end, removed, count = [], 0, 0, 0
                spans.sort(key=lambda s: s["start"])
                i = 0
                while i < len(spans):
                    start, stop = spans[i]["start"], spans[i]["stop"]
                    while i + 1 < len(spans) and spans[i + 1]["start"] <= stop:
                        i += 1
                        stop = max(stop, spans[i]["stop"])
                    i += 1
                    kept.append(text[end:start])
                    end, removed, count = stop, removed + stop - start, count + 1
                kept.append(text[end:])
                left = b"".join(kept)
                n_removed.append(removed)
                n_spans.append(count)
                digests.append(hashlib.sha256(left).hexdigest())
                rest.append(left.decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("size"),
                 pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(rest, pa.string())],
                names=["node", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
    return run


def _pack(batches):
    """Arrow function compressing the texts, which halves what their shuffles write."""
    codec = pa.Codec("zstd", compression_level=1)
    for batch in batches:
        packed = [codec.compress(t.as_py() or b"", asbytes=True) for t in batch.column("text")]
        yield batch.set_column(2, "text", pa.array(packed, pa.binary())).append_column(
            "size", pa.array([len(t.as_py() or b"") for t in batch.column("text")], pa.int64()))


def _unpacked(batch: pa.RecordBatch):
    codec = pa.Codec("zstd")
    for text, size in zip(batch.column("text"), batch.column("size")):
        yield codec.decompress(text.as_py(), size.as_py(), asbytes=True)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back."""
    path = f"{work_dir(df.sparkSession, name)}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         length: int = LENGTH) -> DataFrame:
    """Cut from every text the bytes covered by a ``length``-byte string found elsewhere too.

    Returns one row per input row: ``id_col``, ``n_bytes`` of the UTF-8 text,
    ``n_removed`` bytes, ``n_spans`` (maximal removed runs), ``kept_sha256``
    of the remaining bytes and ``kept_text``, where characters that a cut
    splits become U+FFFD. All strings are judged on the input, so every copy of
    a passage goes. A null text counts as empty. Repeated rows are separate
    documents with the same text and lose whatever is long enough. Other
    columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("node"), F.xxhash64(text_col).alias("mark"),
                        F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["node"].dataType
    key = [StructField("node", kind), StructField("mark", LongType())]
    runs = _stored(texts.filter(F.octet_length("text") >= length).mapInArrow(
        _list_runs(length, ANCHOR), StructType(key + [
            StructField("at", LongType()), StructField("starts", IntegerType()),
            StructField("lead", IntegerType()), StructField("anchor", LongType()),
            StructField("run", LongType())])), "runs")

    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("run") == F.max("run")).alias("equal")).filter("n > 1")
    shared = _stored(runs.join(anchors.select("anchor", "equal"), "anchor"), "shared-runs")
    certain = shared.filter("equal").select(
        "node", "mark", F.col("at").alias("start"), (F.col("at") + F.col("starts") + length - 1).alias("stop"))

    mixed = shared.filter("not equal")
    samples = mixed.groupBy("anchor", "run").agg(
        F.count("*").alias("copies"), F.min(F.struct("node", "mark", "at", "starts", "lead")).alias("one"))
    wanted = samples.select("one.node", "one.mark", F.struct(
        "anchor", "run", "copies", "one.at", "one.starts", "one.lead").alias("r")).groupBy("node", "mark").agg(
        F.collect_list("r").alias("runs"))
    same_text = lambda a, b: a["node"].eqNullSafe(b["node"]) & (a["mark"] == b["mark"])
    packed = texts.mapInArrow(_pack, StructType(key + [
        StructField("text", BinaryType()), StructField("size", LongType())]))
    pieces = _stored(packed.join(wanted, same_text(packed, wanted)).select("text", "size", "runs").mapInArrow(
        _cut_pieces(length), StructType([
            StructField("anchor", LongType()), StructField("run", LongType()), StructField("copies", LongType()),
            StructField("offset", IntegerType()), StructField("core", LongType()),
            StructField("before", BinaryType()), StructField("after", BinaryType())])), "pieces")
    distinct = pieces.groupBy("core", "before", "after").agg(F.sum("copies").alias("copies"))
    judged = distinct.repartition("core").sortWithinPartitions("core").mapInArrow(
        _judge_pieces(), StructType([
            StructField("core", LongType()), StructField("before", BinaryType()),
            StructField("after", BinaryType()), StructField("spans", ArrayType(IntegerType()))])).filter(
        F.size("spans") > 0)
    # ``spans`` alternates starts and ends of repeated start positions.
    # Repeated rows gave the same pieces, which must not meet each other's runs again.
    found = pieces.join(judged, ["core", "before", "after"]).select(
        "anchor", "run", F.explode(F.transform(
            F.sequence(F.lit(0), F.size("spans") - 2, F.lit(2)),
            lambda i: F.struct((F.get("spans", i) + F.col("offset")).alias("lo"),
                               (F.get("spans", i + 1) + F.col("offset")).alias("hi")))).alias("span")).distinct()
    edges = mixed.join(found, ["anchor", "run"]).select(
        "node", "mark", (F.col("at") + F.col("span.lo")).alias("start"),
        (F.col("at") + F.col("span.hi") + length - 1).alias("stop"))

    spans = certain.unionByName(edges).groupBy("node", "mark").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    return packed.join(spans, same_text(packed, spans), "left").select(
        packed["node"], "text", "size", "spans").mapInArrow(_remove(length), StructType([
            StructField("node", kind), StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
            StructField("n_spans", LongType()), StructField("kept_sha256", StringType()),
            StructField("kept_text", StringType())])).withColumnRenamed("node", id_col)
