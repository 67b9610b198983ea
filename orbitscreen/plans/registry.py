"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.plans import (
    advice,
    catalog,
    dashboard,
    feeds,
    gold,
    history,
    metrics,
    models,
    screening,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            feeds,
            screening,
            gold,
            dashboard,
            advice,
            history,
            models,
            metrics,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
