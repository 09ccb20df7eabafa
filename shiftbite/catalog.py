"""Registry of runnable jobs and the reference SQL that defines each job's output."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

from shiftbite.plans import (
    cashflow,
    cleaning,
    dashboard,
    food,
    incremental,
    kpis,
    models,
    publishing,
    refresh,
    restaurants,
    star,
    steps,
    stored,
    uploads,
    work,
)
from shiftbite.streaming import jobs as streaming

JOB_MODULES = (
    refresh,
    publishing,
    stored,
    uploads,
    cleaning,
    star,
    kpis,
    work,
    cashflow,
    food,
    restaurants,
    dashboard,
    models,
    incremental,
    streaming,
    steps,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, input_dir, ...)``, by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


@cache
def sql_definitions() -> dict[str, str]:
    """Load the DuckDB queries in the ``sql`` directories, keyed by file name.

    A query may select from other queries.
    """
    sql_dirs = (
        resources.files(f"shiftbite.{package}") / "sql"
        for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def build_sql_with_ctes(query: str) -> str:
    """Prepend the definitions ``query`` depends on as CTEs, so it runs against the raw tables."""
    definitions = sql_definitions()

    def resolve_deps(sql: str) -> list[str]:
        refs = [
            name
            for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
            if name in definitions
        ]
        return [
            dep for name in refs for dep in (*resolve_deps(definitions[name]), name)
        ]

    ctes = (
        f"{name} AS (\n{definitions[name]})"
        for name in dict.fromkeys(resolve_deps(query))
    )
    return "WITH " + ",\n".join(ctes) + "\n" + query


def build_standalone_sql(name: str) -> str:
    """Return the named definition as a self-contained statement over the raw tables."""
    return build_sql_with_ctes(f"SELECT * FROM {name}")
