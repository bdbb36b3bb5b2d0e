"""Discover the built-in queries and look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tuneloom.plans import (
    analytics,
    evaluation,
    events,
    features,
    ingestion,
    preparation,
    recommendations,
    sampling,
    serving,
    training,
)

_MODULES = (
    ingestion,
    preparation,
    sampling,
    training,
    evaluation,
    recommendations,
    serving,
    features,
    events,
    analytics,
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by name."""
    return get_public_functions(*_MODULES)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
