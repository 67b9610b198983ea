"""Jobs that write risk records, alerts and manoeuvre recommendations for satellite operators."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, to_json

from orbitscreen.jobs.scope import Dates
from orbitscreen.operators import alerts, avoidance, scoring
from orbitscreen.operators.collision_model import with_pair_pc
from orbitscreen.operators.nights import create_nights_df
from orbitscreen.operators.proximity import symmetrize_pairs
from orbitscreen.runtime import materialize, run_concurrently
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse

_TOP_PAIRS_SCHEMA = "ARRAY<STRUCT<target: STRING, threat: STRING, distance_km: DOUBLE>>"


def record_risks(warehouse: Warehouse, facts: DataFrame, dates: Dates) -> None:
    """Write a risk record per date, and insert one alert into the outbox for each date with a critical pair.

    A rerun overwrites the risk record but preserves an existing alert, which may already have been sent.
    """
    records = materialize(
        alerts.risk_records(facts, create_nights_df(warehouse.spark, dates))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            tables.RISK_RECORDS, records.withColumn("top_pairs", to_json("top_pairs"))
        ),
        lambda: warehouse.insert_new(
            tables.NIGHT_ALERTS, alerts.build_alert_messages(records), dates
        ),
    )


def read_risk_records(warehouse: Warehouse, dates: Dates | None = None) -> DataFrame:
    """Read the risk records, parsing ``top_pairs`` from JSON."""
    return warehouse.read(tables.RISK_RECORDS, dates).withColumn(
        "top_pairs", from_json("top_pairs", _TOP_PAIRS_SCHEMA)
    )


def generate_advice(
    warehouse: Warehouse,
    positions: DataFrame,
    dates: Dates,
    limit: int | None = None,
    model: GBTClassificationModel | None = None,
) -> DataFrame:
    """Write a trajectory summary and a recommendation for each critical pair on ``dates``, and return the advice.

    ``limit`` restricts the advice to that many closest pairs per run date. ``model`` adds a collision probability to
    each recommendation. ``positions`` must be complete for each date, because advice from earlier runs for other
    pairs is removed. The nightly report always covers the ten closest pairs.
    """
    pairs = materialize(
        avoidance.critical_pairs(positions, scoring.ELEMENT_COLUMNS if model else ())
    )

    def write_advice() -> DataFrame:
        directed_pairs = symmetrize_pairs(pairs)
        selected_pairs = (
            avoidance.nearest_per_pair(directed_pairs)
            if limit is None
            else avoidance.nearest_per_night(pairs, limit)
        )
        advice = materialize(avoidance.compute_advice(selected_pairs))
        outputs = {
            tables.TRAJECTORY_SUMMARIES: avoidance.trajectory_summaries(advice),
            tables.RECOMMENDATIONS: with_pair_pc(
                avoidance.recommendations(advice), directed_pairs, model
            ),
        }
        warehouse.replace_all(outputs, dates)
        return advice

    def write_report() -> None:
        report_advice = avoidance.compute_advice(avoidance.nearest_per_night(pairs))
        warehouse.replace(
            tables.ADVICE_REPORT,
            avoidance.digest(report_advice, create_nights_df(warehouse.spark, dates)),
        )

    return run_concurrently(warehouse.spark, write_advice, write_report)[0]
