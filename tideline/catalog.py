"""Registry of jobs and named queries."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

# Module names present in both ``tideline.jobs`` and ``tideline.plans``.
JOB_MODULES = (
    "ingest",
    "exports",
    "names",
    "windows",
    "lookups",
    "joins",
    "words",
    "messages",
    "lateness",
    "monitoring",
    "estimates",
    "forecasts",
)


def jobs() -> dict[str, Callable]:
    """Return all jobs, keyed by name."""
    return _public_functions("tideline.jobs")


def named_queries() -> dict[str, Callable]:
    """Return all queries that run on a directory of recorded tables, keyed by name."""
    return _public_functions("tideline.plans")


def _public_functions(package: str) -> dict[str, Callable]:
    modules = [
        importlib.import_module(f"{package}.{module_name}")
        for module_name in JOB_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
