"""Filter out pairs docked in the same complex, which are always close but pose no collision risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orbitscreen.operators.proximity import symmetrize_pairs
from orbitscreen.operators.screening import PAIR_KEYS
from orbitscreen.runtime import materialize_lookup

# A complex is identified by launch year and number, the prefix of a designator such as 2019-412C.
COMPLEX_NAME_LENGTH = 8


def exclude_docked_pairs(conjunctions: DataFrame, registry: DataFrame) -> DataFrame:
    """Drop conjunctions between objects in the same complex on the run date. Reads ``conjunctions`` twice."""
    docked_pairs = symmetrize_pairs(
        _find_docked_pairs(conjunctions, registry), "target_number", "threat_number"
    )
    return conjunctions.join(
        materialize_lookup(docked_pairs), PAIR_KEYS, "left_anti"
    ).select(conjunctions.columns)


def _find_docked_pairs(conjunctions: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the conjunction pairs that are docked in the same complex.

    Starting from the conjunctions avoids a self-join over all members of a large complex. To limit fan-out,
    the object with fewer docking periods is joined first and the other is only checked with a semi join.
    """
    complex_expr = f"left(trim(designator), {COMPLEX_NAME_LENGTH}) AS complex"
    periods = registry.selectExpr(
        "satellite_number", complex_expr, "docked_from", "docked_until"
    )
    periods = periods.filter("complex != ''").distinct()
    period_counts = materialize_lookup(periods.groupBy("satellite_number").count())

    registered_pairs = (
        conjunctions.filter("target_number < threat_number")
        .join(period_counts.toDF("target_number", "target_periods"), "target_number")
        .join(period_counts.toDF("threat_number", "threat_periods"), "threat_number")
        .selectExpr(
            *PAIR_KEYS,
            "if(target_periods <= threat_periods, target_number, threat_number) AS lighter",
            "if(target_periods <= threat_periods, threat_number, target_number) AS heavier",
        )
        .distinct()
    )
    in_period = (
        "run_date >= docked_from AND (run_date < docked_until OR docked_until IS NULL)"
    )
    candidates = registered_pairs.join(
        periods, expr(f"satellite_number = lighter AND {in_period}")
    )
    candidates = candidates.selectExpr(*PAIR_KEYS, "heavier", "complex AS shared")
    in_same_complex = expr(
        f"satellite_number = heavier AND complex = shared AND {in_period}"
    )
    return candidates.join(periods, in_same_complex, "left_semi").select(PAIR_KEYS)
