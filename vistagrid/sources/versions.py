"""Stored tables that change as a whole: readers see the old or the new version, never a mix.

A folder holds several tables. Every write puts its files into new folders
(``{root}/{table}/write={id}/``, with one folder per partition value below)
and leaves earlier files as they are. A version is a small Parquet file that
lists the folders in use; it appears in one step when all files are complete.
So a job that stops at any point leaves the earlier version, and one version
can change several tables at once.

One job at a time may write below a root. A reader keeps the version that it
started with. Folders that no version needs any more are never deleted here;
:func:`unused_folders` lists them for the owner of the storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders in use: table name and the path below it.
FOLDERS_DDL = "name string, folder string"
#: Folder value of rows whose partition column is null.
NULL_PART = "__HIVE_DEFAULT_PARTITION__"
#: Replace the partitions that the new rows fill, whichever they are.
PRESENT = "present"


@dataclass(frozen=True)
class Change:
    """New rows of a table.

    They replace the whole table, or are added to it with ``add``. With
    ``part``, rows are stored by that column; ``replaced`` then names the
    partitions to replace, or is PRESENT for those that the new rows fill.
    """
    name: str
    rows: DataFrame
    part: str | None = None
    replaced: list[str] | str | None = None
    add: bool = False

    def merged(self, earlier: list[str], new: list[str]) -> list[str]:
        """Folders in use after this change, given those before and the new ones."""
        if self.add or self.replaced is None:
            return (earlier if self.add else []) + new
        value = lambda folder: folder.rsplit("=", 1)[-1]
        gone = {value(f) for f in new} if self.replaced == PRESENT else {
            NULL_PART if part is None else part for part in self.replaced}
        return [f for f in earlier if value(f) not in gone] + new


def in_parts(part: str, values: list) -> Column:
    """Whether a row lies in one of the partitions ``values``, of which one may be null."""
    return F.col(part).isin([v for v in values if v is not None]) | (F.col(part).isNull() & F.lit(None in values))


def _files(spark: SparkSession, path: str) -> list[str]:
    """Data files below ``path``; none if it does not exist."""
    try:
        return [unquote(file) for file in spark.read.schema("none string").parquet(path).inputFiles()]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """Number and folders by table of the newest complete version; 0 if there is none."""
    numbers = [int(f.rsplit("/version=", 1)[1].split("/")[0]) for f in _files(spark, f"{root}/versions")]
    if not numbers:
        return 0, {}
    found: dict[str, list[str]] = {}
    # At most one row per partition value and write in use.
    for row in spark.read.schema(FOLDERS_DDL).parquet(f"{root}/versions/version={max(numbers):09}").collect():
        found.setdefault(row["name"], []).append(row["folder"])
    return max(numbers), found


def read_version(spark: SparkSession, root: str, name: str, ddl: str) -> DataFrame:
    """Current rows of a table with the columns of ``ddl`` and ``write``, the write they come from.

    Without a stored table there are no rows.
    """
    folders = _latest(spark, root)[1].get(name, [])
    schema = f"{ddl}, write string"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(
        *[f"{root}/{name}/{folder}" for folder in folders])


def writes_in_use(spark: SparkSession, root: str, name: str) -> int:
    """How many writes the current rows of a table come from."""
    return len({folder.split("/")[0] for folder in _latest(spark, root)[1].get(name, [])})


def _write(change: Change, root: str, write: str) -> list[str]:
    """Store a change's rows; returns the new folders below the table's own."""
    path = f"{root}/{change.name}/write={write}"
    writer = change.rows.write
    (writer.partitionBy(change.part) if change.part else writer).parquet(path)
    if not change.part:
        return [f"write={write}"]
    parts = {file.rsplit("/", 2)[1] for file in _files(change.rows.sparkSession, path)}
    return sorted(f"write={write}/{part}" for part in parts if part.startswith(f"{change.part}="))


def _publish(spark: SparkSession, root: str, version: int, folders: dict[str, list[str]]) -> None:
    rows = [(name, folder) for name, found in folders.items() for folder in found]
    spark.createDataFrame(rows, FOLDERS_DDL).coalesce(1).write.mode("error").parquet(
        f"{root}/versions/version={version:09}")


def commit(spark: SparkSession, root: str, *changes: Change, write: str | None = None) -> str:
    """Store all changes as one new version; returns the id of the write."""
    number, folders = _latest(spark, root)
    write = write or uuid.uuid4().hex[:12]
    new = {change.name: change.merged(folders.get(change.name, []), _write(change, root, write)) for change in changes}
    _publish(spark, root, number + 1, {**folders, **new})
    return write


def unused_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of a table that the current version does not need."""
    used = _latest(spark, root)[1].get(name, [])
    held = {file.rsplit("/", 1)[0] for file in _files(spark, f"{root}/{name}")}
    return sorted(folder for folder in held if not any(folder.endswith(f"/{name}/{f}") for f in used))
