"""Discovery of built-in queries: public functions whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages to scan for retail warehouse queries.
_PACKAGES = "customers forecasting governance ingest jobs marketing marts quality reports reviews streaming web"


def discover_queries() -> dict[str, Query]:
    """Return all built-in query functions, keyed by name."""
    packages = (
        importlib.import_module(f"tillmart.{name}") for name in _PACKAGES.split()
    )
    module_names = (
        f"{pkg.__name__}.{info.name}"
        for pkg in packages
        for info in pkgutil.iter_modules(pkg.__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
