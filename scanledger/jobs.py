"""Job discovery.

A job is a public function in one of `JOB_PACKAGES` that takes `(spark, data_dir)` and returns a
DataFrame. Any additional parameters are keyword-only and have defaults.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "marts",
    "reports",
    "registers",
    "monitoring",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    return {
        job.__name__: job
        for package in JOB_PACKAGES
        for job in _iter_package_jobs(package)
    }


def _iter_package_jobs(package_name: str) -> Iterator[Job]:
    package = importlib.import_module(f"scanledger.{package_name}")
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for function in vars(importlib.import_module(module_info.name)).values():
            if (
                inspect.isfunction(function)
                and function.__module__ == module_info.name
                and not function.__name__.startswith("_")
                and inspect.getfullargspec(function).args == ["spark", "data_dir"]
            ):
                yield function
