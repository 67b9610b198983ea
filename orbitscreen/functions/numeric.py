"""Numeric validation, parsing and rounding.

Spark sorts NaN above infinity, so a plain ``x >= limit`` is true for NaN. Validate measurements with
``is_finite`` or ``finite_or_null`` before comparing them to a threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expr,
    floor,
    greatest,
    least,
    lit,
    try_multiply,
    when,
)

_DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def is_finite(*col_names: str) -> Column:
    """Return true if all the given columns are finite. Never null, and supports Parquet predicate pushdown."""
    predicates = (
        f"{name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf')"
        for name in col_names
    )
    return expr(" AND ".join(predicates))


def is_positive(*col_names: str) -> Column:
    """Return true if all the given columns are finite and greater than zero. Never null."""
    predicates = (
        f"{name} IS NOT NULL AND {name} > 0 AND {name} < double('inf')"
        for name in col_names
    )
    return expr(" AND ".join(predicates))


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal string as a double. Return null for anything else, such as ``1f``."""
    return when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def bounded_mean(col_name: str) -> Column:
    """Return the mean clamped to [min, max], so identical values average to exactly that value."""
    return least(greatest(avg(col_name), F.min(col_name)), F.max(col_name))


def floor_to(value: Column, width: int) -> Column:
    """Round a value down to a multiple of ``width``."""
    return try_multiply(floor(value / width), lit(width))
