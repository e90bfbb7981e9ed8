"""Discover the jobs that run on a directory of source tables.

A job is a public function with signature ``(spark, data_dir, ...)`` in a package's ``queries`` module.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "quality",
    "maintenance",
    "analytics",
    "estimates",
    "models",
    "streaming",
)


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in one of ``PACKAGES``, keyed by name and in definition order."""
    module = import_module(f"{__package__}.{package}.queries")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in all packages, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
