"""DuckDB statements of what some jobs return, kept beside the jobs as test oracles.

Each ``sql/<job>.sql`` file states one job's result over the raw tables (views
named after them) in plain SQL, independently of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    folder = resources.files("vigil.plans").joinpath("sql")
    return {p.name.removesuffix(".sql"): p.read_text() for p in folder.iterdir()
            if p.name.endswith(".sql") and p.name != "clean_samples.sql"}


def clean_samples_sql() -> str:
    return resources.files("vigil.plans").joinpath("sql", "clean_samples.sql").read_text()
