"""Discover jobs whose only input is a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coppice import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Return the functions registered in each job module's ``JOBS``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
