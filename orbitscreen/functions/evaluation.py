"""Helpers that prevent Spark from re-evaluating expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters don't recompute it. The value is unchanged.

    When Spark pushes a filter below a projection, it inlines the projected expression once per reference.
    Generator output is never inlined.
    """
    return explode(array(expr))
