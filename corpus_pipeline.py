"""Prepare a text corpus for training: five stages over the documents table.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on
to the next one. Ids may be missing or repeated, so stages decide by row: the
first one adds a key that the mix, which repeats rows, takes away again. Columns
of the input stay, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.llm.contamination import find_contamination
from vistagrid.llm.languages import identify_languages, train_languages
from vistagrid.llm.mixing import mix_sources
from vistagrid.llm.near_duplicates import near_duplicates
from vistagrid.llm.queries import held_out
from vistagrid.llm.sharding import assign_to_shards
from vistagrid.session import cut_lineage, work_dir

#: Mark, kept with the stored schema, of the column that tells rows apart.
ROW_KEY = "corpus_row_key"


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _with_key(docs: DataFrame) -> DataFrame:
    key = _free(docs, "row_key")
    return docs.select("*", F.monotonically_increasing_id().alias(key, metadata={ROW_KEY: True}))


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key for every row and its name; stored unless they have one."""
    marked = lambda rows: [field.name for field in rows.schema if field.metadata.get(ROW_KEY)]
    if not marked(docs):
        docs = _with_key(docs)
        return cut_lineage(docs), marked(docs)[0]
    return docs, marked(docs)[0]


def _without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    return docs.join(dropped.select(key).distinct(), key, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language of the corpus."""
    # Each row travels as its own id, so nothing needs to be joined back.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = identify_languages(rows, train_languages(docs.filter(~held_out())), id_col="row")
    return _with_key(found.filter("not rejected").select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    docs, key = _keyed(docs)
    return _without(docs, near_duplicates(docs, id_col=key).filter("not kept"), key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    docs, key = _keyed(docs)
    return _without(docs, find_contamination(docs, benchmark, id_col=key), key)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources get their weights."""
    docs, key = _keyed(docs)
    copies, copy = _free(docs, "copies"), _free(docs, "copy")
    taken = mix_sources(docs, id_col=key).filter("copies > 0").select(key, F.col("copies").alias(copies))
    return docs.join(taken, key).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy)).drop(copy, key)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's shard."""
    return assign_to_shards(docs)


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
