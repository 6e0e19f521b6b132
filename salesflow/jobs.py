"""Job discovery. Jobs are public functions that take ``(spark, data_dir)``, excluding ``read_*`` functions."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from salesflow import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def read_reference_sql(job: Job) -> str | None:
    """Read the job's DuckDB reference query from the ``.sql`` file next to its module, if one exists."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
