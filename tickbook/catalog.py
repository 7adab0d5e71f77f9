"""Catalog of built-in queries, keyed by name.

A query is a function ``<name>_query(spark, data_dir)`` defined alongside the code it runs.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ("sources", "analytics", "plans", "streaming", "models")
_QUERY_SUFFIX = "_query"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Import each module in ``_PACKAGES`` and return all query functions, sorted by name."""
    queries = {}
    for package in (importlib.import_module(f"tickbook.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            queries |= {
                name.removesuffix(_QUERY_SUFFIX): members[name]
                for name in members
                if name.endswith(_QUERY_SUFFIX)
            }
    return dict(sorted(queries.items()))
