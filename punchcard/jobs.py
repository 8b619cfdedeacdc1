"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "chat measures mirror models plans quality questions reports rules streaming views"
).split()


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``job(spark, source, ...) -> DataFrame`` functions, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"punchcard.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
