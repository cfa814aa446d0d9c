"""Jobs over training logs (``train_steps``) and launched runs (``bench_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from vistagrid.sources import frames_store
from vistagrid.sources.tables import read_table


def _steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_steps")
