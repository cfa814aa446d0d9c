"""Files written and read by executors, on local folders or any URI that Arrow's file systems open."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

# Files whose contents a task holds at once, and tasks a core that read files.
FILES_AT_ONCE = 32
TASKS_PER_CORE = 3


#: Hadoop's names of file systems that Arrow knows by another name.
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    scheme, rest = path.split("://", 1)
    return pafs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}://{rest}")


class Replacement:
    """A file written under a name of its own and moved over ``path`` when published."""

    def __init__(self, path: str):
        self.fs, self.path = filesystem(path)
        folder, name = self.path.rsplit("/", 1)
        self.fs.create_dir(folder, recursive=True)
        self.attempt = f"{folder}/.{name}-{uuid.uuid4().hex}"
        self.stream = self.fs.open_output_stream(self.attempt)
        self.published = False

    def publish(self) -> None:
        self.stream.close()
        self.fs.move(self.attempt, self.path)
        self.published = True

    def discard(self, published: bool = False) -> None:
        """Remove what this attempt wrote; what it has published stays unless ``published``."""
        self.stream.close()
        for path in (self.attempt, *([self.path] if published and self.published else [])):
            if self.fs.get_file_info(path).is_file:
                self.fs.delete_file(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file system writes it in listings (scheme included)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def _listed(folder: str, recursive: bool):
    """(path, is a folder) of what lies in ``folder``, without names that start with '_' or '.'."""
    fs, inner = filesystem(folder)
    for info in fs.get_file_info(pafs.FileSelector(inner, recursive=recursive)):
        below = info.path[len(inner):].lstrip("/")
        if not any(part[0] in "_." for part in below.split("/")):
            yield f"{folder}/{below}", info.type == pafs.FileType.Directory


def _top_level(batches):
    for batch in batches:
        for root in batch.column("path").to_pylist():
            found = list(_listed(root, False))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path for path, _ in found], pa.string()), pa.array([folder for _, folder in found], pa.bool_())],
                names=["path", "is_folder"])


def _all_files(batches):
    for batch in batches:
        for row in batch.to_pylist():
            found = ([path for path, is_folder in _listed(row["path"], True) if not is_folder]
                     if row["is_folder"] else [row["path"]])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["path"])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """The path of every file below ``root``. Tasks list many folders each, as there may be one for every shard."""
    top = spark.createDataFrame([(qualified(spark, root),)], "path string").mapInArrow(
        _top_level, "path string, is_folder boolean")
    return top.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInArrow(_all_files, "path string")


def _contents(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        for start in range(0, len(paths), FILES_AT_ONCE):
            part, times, contents = paths[start:start + FILES_AT_ONCE], [], []
            for path in part:
                fs, inner = filesystem(path)
                times.append(fs.get_file_info(inner).mtime)
                with fs.open_input_stream(inner) as stream:
                    contents.append(stream.read())
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), pa.array(times, pa.timestamp("us", "UTC")),
                 pa.array([len(c) for c in contents], pa.int64()), pa.array(contents, pa.binary())],
                names=["path", "modified_at", "length", "content"])


def read_files(files: DataFrame) -> DataFrame:
    """(path, modified_at, length, content) of the files named by ``path``, many files in a task."""
    tasks = TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    return files.select("path").repartition(tasks).mapInArrow(
        _contents, "path string, modified_at timestamp, length bigint, content binary")
