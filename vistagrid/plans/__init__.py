"""Jobs: each reads the named tables from a folder and returns a DataFrame.

Every job is a function ``job(spark, tables_dir, **options)``. The
subpackages group them by the data they work on; a ``.sql`` file beside a
job states the same result in DuckDB SQL over the same tables and is used
by the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def read_sql(package: str, name: str) -> str:
    """Text of the check query ``name``.sql stored beside a job's code."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
