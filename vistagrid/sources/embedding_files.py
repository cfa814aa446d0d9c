"""Per-shard embedding files: ``{root}/{shard}/embeddings.npy`` with ``embedding_ids.txt``.

The matrix file is a NumPy ``.npy`` array of shape (n, d) and the id file
holds one id per line, in the matrix's row order. Reading is split by rows:
a first pass reads only each matrix header, then every chunk of at most
``rows_per_chunk`` rows is read by byte range in its own task, so a shard
with a very large matrix is spread over many tasks. Shards that have an id
file but no matrix are skipped. Writing streams each shard's rows into its two
files, so memory stays bounded whatever the size of the shard.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vistagrid.sources.file_io import Replacement, filesystem, list_files

MATRIX_FILE = "embeddings.npy"
IDS_FILE = "embedding_ids.txt"
ROWS_PER_CHUNK = 65_536
HEADER_BYTES = 4096

HEADER_DDL = "path string, descr string, rows bigint, dim int, data_offset bigint"
ROWS_DDL = "path string, row bigint, embedding array<float>"


def _open(path: str):
    fs, inner = filesystem(path)
    return fs.open_input_file(inner)


def parse_header(head: bytes) -> tuple[str, int, int, int]:
    """(dtype descr, rows, dim, data offset) of a 2-D ``.npy`` file from its first bytes."""
    buf = io.BytesIO(head)
    major, _ = np.lib.format.read_magic(buf)
    if major == 1:
        shape, fortran, dtype = np.lib.format.read_array_header_1_0(buf)
    else:
        shape, fortran, dtype = np.lib.format.read_array_header_2_0(buf)
    if fortran or len(shape) != 2:
        raise ValueError("expected a C-ordered 2-D matrix")
    return dtype.str, int(shape[0]), int(shape[1]), buf.tell()


def _headers(batches):
    for batch in batches:
        out = {"path": [], "descr": [], "rows": [], "dim": [], "data_offset": []}
        for path in batch.column("path").to_pylist():
            with _open(path) as fh:
                descr, rows, dim, offset = parse_header(fh.read(HEADER_BYTES))
            for k, v in zip(out, (path, descr, rows, dim, offset)):
                out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("path", pa.string()), ("descr", pa.string()), ("rows", pa.int64()),
            ("dim", pa.int32()), ("data_offset", pa.int64())]))


def _chunk_rows(batches):
    for batch in batches:
        for r in batch.to_pylist():
            dtype = np.dtype(r["descr"])
            width = r["dim"] * dtype.itemsize
            start, stop = r["start"], r["stop"]
            with _open(r["path"]) as fh:
                data = fh.read_at((stop - start) * width, r["data_offset"] + start * width)
            m = np.frombuffer(data, dtype=dtype).reshape(stop - start, r["dim"]).astype(np.float32)
            emb = pa.FixedSizeListArray.from_arrays(pa.array(m.ravel()), r["dim"]).cast(
                pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["path"]] * len(m), pa.string()),
                 pa.array(np.arange(start, stop, dtype=np.int64)), emb],
                names=["path", "row", "embedding"])


def _id_lines(batches):
    for batch in batches:
        paths, rows, ids = [], [], []
        for path in batch.column("path").to_pylist():
            with _open(path) as fh:
                lines = fh.read().decode("utf-8").split("\n")[:-1]
            paths += [path] * len(lines)
            rows += list(range(len(lines)))
            ids += lines
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(rows, pa.int64()), pa.array(ids, pa.string())],
            names=["path", "row", "id"])


def _folder(path_col: str) -> F.Column:
    return F.regexp_extract(F.col(path_col), r"^(.*)/[^/]*$", 1)


def read_embedding_matrices(spark: SparkSession, root: str,
                            rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Rows (shard, row_no, id, embedding) of every shard folder under ``root`` that has a matrix.

    The shard is the matrix's folder name. A matrix row without an id, because
    the id file is missing or too short, fails the read.
    """
    def files(name: str) -> DataFrame:
        return list_files(spark, root).filter(F.col("path").endswith(f"/{name}"))

    matrices = files(MATRIX_FILE)
    headers = matrices.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInArrow(
        _headers, HEADER_DDL)
    chunks = headers.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"),
                                  F.greatest(F.ceil(F.col("rows") / rows_per_chunk) - 1,
                                             F.lit(0).cast("long")))).alias("_c")).select(
        "path", "descr", "dim", "data_offset",
        (F.col("_c") * rows_per_chunk).alias("start"),
        F.least((F.col("_c") + 1) * rows_per_chunk, F.col("rows")).alias("stop")).filter(
        F.col("stop") > F.col("start"))
    rows = chunks.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInArrow(
        _chunk_rows, ROWS_DDL).select(_folder("path").alias("folder"), "row", "embedding")
    ids = files(IDS_FILE).mapInArrow(
        _id_lines, "path string, row bigint, id string").select(
        _folder("path").alias("folder"), "row", "id")
    missing = F.raise_error(F.concat(F.lit("no id for matrix row "), F.col("row").cast("string"),
                                     F.lit(" of "), F.col("folder"))).cast("string")
    return rows.join(ids, ["folder", "row"], "left").select(
        F.regexp_extract("folder", r"([^/]*)$", 1).alias("shard"), F.col("row").alias("row_no"), F.coalesce("id", missing).alias("id"),
        "embedding")


def _write_shards(root: str, dim: int):
    """Arrow function over rows sorted by shard: write both files of each shard."""
    def run(batches):
        shard, files = None, ()

        def publish():
            # The id list goes first: readers look for the matrix.
            for file in files:
                file.publish()
            return pa.RecordBatch.from_pydict({"shard": [shard]})

        try:
            for batch in batches:
                names = batch.column("shard").to_pylist()
                cuts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
                for begin, end in zip(cuts, [*cuts[1:], len(names)]):
                    if names[begin] != shard:
                        if files:
                            yield publish()
                        shard = names[begin]
                        files = [Replacement(f"{root}/{shard}/{name}") for name in (IDS_FILE, MATRIX_FILE)]
                        np.lib.format.write_array_header_1_0(files[1].stream, {
                            "descr": "<f4", "fortran_order": False,
                            "shape": (batch.column("vectors")[begin].as_py(), dim)})
                    part = batch.slice(begin, end - begin)
                    files[0].stream.write("".join(f"{i}\n" for i in part.column("id").to_pylist()).encode())
                    files[1].stream.write(part.column("embedding").flatten().to_numpy().astype("<f4").tobytes())
            if files:
                yield publish()
                files = ()
        finally:
            for file in files:
                file.discard()
    return run


def write_embedding_matrices(vectors: DataFrame, root: str, dim: int = 64) -> int:
    """Write ``id, shard, embedding`` as one matrix and one id list per shard; returns the shards written.

    Every embedding has ``dim`` values. A rerun replaces the files of the
    shards it holds. A task that fails publishes no matrix without its ids.
    """
    # The window keeps a shard in one task. After a join, Spark may drop a repartition by the same column
    # and then spread a shard over several tasks, each of which would replace the others' files.
    size = F.count("*").over(Window.partitionBy("shard"))
    rows = vectors.select("shard", "id", "embedding", size.alias("vectors"))
    return rows.sortWithinPartitions("shard", "id").mapInArrow(
        _write_shards(root.rstrip("/"), dim), "shard string").count()
