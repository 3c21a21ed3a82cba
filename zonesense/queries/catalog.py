"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from zonesense.queries import audits, maps, models, stages, subscribers, updates, zones


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in the query modules whose first parameters are ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in (stages, subscribers, zones, maps, models, audits, updates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
        and function.__module__ == module.__name__
    }
