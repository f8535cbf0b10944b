"""Registry of the jobs available to the CLI, keyed by name."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from ebbwatch import plans, streaming

Job = Callable[..., DataFrame]

_jobs: dict[str, Job] = {}


def job[J: Job](function: J) -> J:
    """Register a job under its function name. Jobs take a SparkSession, a source directory and optional settings."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_jobs.items()))
