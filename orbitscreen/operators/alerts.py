"""Build nightly risk records and the alerts sent when any pair is critical."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, format_string, transform, when

from orbitscreen.operators.gold import LEVEL_COUNT_COLUMNS, count_by_risk_level
from orbitscreen.operators.ordering import copies, top_k_per_group
from orbitscreen.operators.screening import IS_CRITICAL, NEAREST_FIRST, critical

# Sentinel distance for nights with no critical pair.
NO_DISTANCE_KM = 999.0
ALERT_PAIRS = 5

# Alert message templates.
SUBJECT_TEMPLATE = "Alert: %d Critical Conjunctions on %s"
PAIR_LINE_TEMPLATE = "%s ↔ %s: %.4f km"
MESSAGE_TEMPLATE = "The screening of %s found %d CRITICAL, %d CAUTION and %d SAFE conjunctions.\n\nNearest pairs:\n%s\n"


def risk_records(
    facts: DataFrame, run_dates: DataFrame, max_pairs: int = ALERT_PAIRS
) -> DataFrame:
    """Return risk level counts, the nearest critical pairs and an alert flag per night. Scans ``facts`` twice."""
    nearest = top_k_per_group(
        critical(facts), ["run_date"], NEAREST_FIRST, max_pairs
    ).groupBy("run_date")
    nearest = nearest.agg(
        expr(
            "sort_array(collect_list(struct(rank, target_sat, threat_sat, distance_km))) AS top"
        )
    )
    pair_sql = "struct(pair.target_sat AS target, pair.threat_sat AS threat, pair.distance_km AS distance_km)"
    return (
        count_by_risk_level(facts, run_dates)
        .join(nearest, "run_date", "left")
        .selectExpr(
            "run_date",
            f"if(critical_count > 0, round(least_km, 4), {NO_DISTANCE_KM}D) AS distance_km",
            *LEVEL_COUNT_COLUMNS,
            f"coalesce(transform(top, pair -> {pair_sql}), array()) AS top_pairs",
            "critical_count > 0 AS alert_fired",
        )
    )


def preaggregate_facts(facts: DataFrame) -> DataFrame:
    """Pre-aggregate for ``risk_records``: keep critical pairs and reduce each other level to one row per night."""
    detail_cols = (
        when(expr(IS_CRITICAL), col(name)).alias(name) for name in NEAREST_FIRST
    )
    return facts.groupBy("run_date", "risk_level", *detail_cols).agg(
        F.sum(copies(facts)).alias("copies")
    )


def build_alert_messages(records: DataFrame) -> DataFrame:
    """Format the subject, pair lines and message for each risk record that fires an alert."""
    run_date = col("run_date").cast("string")
    lines = transform(
        "top_pairs",
        lambda pair: format_string(
            PAIR_LINE_TEMPLATE, pair.target, pair.threat, pair.distance_km
        ),
    )
    return records.filter("alert_fired").select(
        "run_date",
        format_string(SUBJECT_TEMPLATE, "critical_count", run_date).alias("subject"),
        lines.alias("pair_lines"),
        format_string(
            MESSAGE_TEMPLATE, run_date, *LEVEL_COUNT_COLUMNS, array_join(lines, "\n")
        ).alias("message"),
    )
