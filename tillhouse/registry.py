"""Registry of all jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "reports", "streaming", "quality", "analytics", "models")


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions of a package's ``queries`` module."""
    module = import_module(f"tillhouse.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
