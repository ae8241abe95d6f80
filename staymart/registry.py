"""Job registry. A job takes a session and a market's data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "history",
    "analytics",
    "sketches",
    "models",
    "streaming",
    "basics",
)


def discover_jobs(package: str) -> dict[str, Job]:
    """Return the public functions of a package's `jobs` module, in definition order."""
    module = import_module(f"staymart.{package}.jobs")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in PACKAGES
        for name, job in discover_jobs(package).items()
    }
