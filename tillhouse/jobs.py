"""Job discovery by signature: jobs are public functions that take ``(spark, data_dir, ...)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "tillhouse.plans",
    "tillhouse.streaming",
    "tillhouse.reports",
    "tillhouse.models",
)


def get_file_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that require only a session and an input directory, keyed by name."""
    return _discover_jobs("data_dir")


def get_database_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that read from a relational database, keyed by name."""
    return _discover_jobs("database")


def _discover_jobs(source_param: str) -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_job(
                    function, source_param
                ):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable, source_param: str) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required == ["spark", source_param]
        and signature.return_annotation == "DataFrame"
    )
