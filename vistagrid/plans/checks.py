"""Collects the DuckDB check queries stored beside the jobs."""

from __future__ import annotations

from importlib import resources

PACKAGES = ("vistagrid.plans.segments", "vistagrid.plans.files", "vistagrid.plans.search",
            "vistagrid.plans.vectors", "vistagrid.plans.index", "vistagrid.plans.training",
            "vistagrid.plans.runs", "vistagrid.plans.upkeep", "vistagrid.streaming")


def all_sql() -> dict[str, str]:
    """Every ``name.sql`` beside a job, keyed by the job's name."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        try:
            root = resources.files(pkg)
        except ModuleNotFoundError:
            continue
        for entry in root.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
