"""Registry of the jobs exposed by the CLI."""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

import casemart

Job = Callable[..., DataFrame]
AnyJob = TypeVar("AnyJob", bound=Job)

_JOBS: dict[str, Job] = {}


def job(function: AnyJob) -> AnyJob:
    """Register a function as a job under its own name and return it unchanged.

    The function must take `spark` and `source_dir`, followed by any options.
    """
    if _JOBS.setdefault(function.__name__, function).__module__ != function.__module__:
        raise ValueError(f"Two jobs are named {function.__name__}")
    return function


def find_jobs() -> dict[str, Job]:
    """Discover jobs and return them by name, sorted by module. Skip packages with their own CLI."""
    for package in pkgutil.iter_modules(casemart.__path__):
        package_dir = Path(package.module_finder.path, package.name)
        modules = [module.name for module in pkgutil.iter_modules([str(package_dir)])]
        for module in () if "__main__" in modules else modules:
            importlib.import_module(f"casemart.{package.name}.{module}")
    return dict(sorted(_JOBS.items(), key=lambda item: item[1].__module__))
