"""Catalog of named queries: all public library functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "streaming", "audits", "reports", "mining", "models", "steps")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions keyed by name, in ``PACKAGES`` order."""
    queries = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"caseledger.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for function in vars(importlib.import_module(module_info.name)).values():
                if _is_query(function) and function.__module__ == module_info.name:
                    queries[function.__name__] = function
    return queries


def _is_query(candidate: object) -> bool:
    return (
        inspect.isfunction(candidate)
        and not candidate.__name__.startswith("_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "data_dir"]
    )
