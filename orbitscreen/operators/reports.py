"""Dashboard panels, each built from one night of a gold table. The ``rank`` column defines the display order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from orbitscreen.functions.scales import SCREENING_RADIUS_KM
from orbitscreen.operators.alerts import NO_DISTANCE_KM
from orbitscreen.operators.nights import run_order_window
from orbitscreen.operators.ordering import top_k_per_group
from orbitscreen.operators.screening import NEAREST_FIRST

TREND_LENGTH = 30


def rank_closest_pairs(
    facts: DataFrame, limit: int = 20, radius_km: float = SCREENING_RADIUS_KM
) -> DataFrame:
    """Rank the closest conjunctions and add ``proximity``, the distance as a fraction of the radius, for the radar plot."""
    return _rank_top_n(facts, list(NEAREST_FIRST), limit).withColumn(
        "proximity", col("distance_km") / radius_km
    )


def rank_bands_by_density(density: DataFrame) -> DataFrame:
    """Rank altitude bands by descending satellite count."""
    return _rank_top_n(density, [desc("satellite_count"), "altitude_band"])


def rank_distance_buckets(distribution: DataFrame) -> DataFrame:
    """Rank miss distance buckets by descending pair count."""
    return _rank_top_n(distribution, [desc("pair_count"), "distance_bucket"])


def rank_critical_objects(top_objects: DataFrame, limit: int = 10) -> DataFrame:
    """Re-rank the objects with the most conjunctions by critical event count and keep the top ``limit``."""
    return _rank_top_n(
        top_objects.drop("rank"), [desc("critical_events"), "satellite_number"], limit
    )


def rank_urgent_recommendations(
    recommendations: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the recommendations with the smallest predicted miss distance."""
    predicted_miss = coalesce("closest_km", lit(NO_DISTANCE_KM))
    return _rank_top_n(
        recommendations, [predicted_miss, "target_number", "threat_number"], limit
    )


def get_latest_trends(trends: DataFrame, num_runs: int = TREND_LENGTH) -> DataFrame:
    """Return the trend rows for the latest ``num_runs`` runs (not calendar days)."""
    latest = trends.orderBy(desc("run_date")).limit(num_runs)
    return latest.select(
        row_number().over(Window.orderBy(desc("run_date"))).alias("rank"), "*"
    )


def build_trailing_trends(trends: DataFrame, num_runs: int = TREND_LENGTH) -> DataFrame:
    """Return the last ``num_runs`` trend rows up to and including each night, with their original dates in ``day``."""
    trailing_window = run_order_window().rowsBetween(1 - num_runs, Window.currentRow)
    trailing_rows = expr(
        "collect_list(struct(run_date AS day, conjunction_count, critical_count))"
    ).over(trailing_window)
    return trends.select("run_date", trailing_rows.alias("rows")).selectExpr(
        "run_date", "inline(rows)"
    )


def panel_items(
    *,
    summary: DataFrame,
    facts: DataFrame,
    heatmap: DataFrame,
    distribution: DataFrame,
    trends: DataFrame,
    monitor: DataFrame,
) -> DataFrame:
    """Union all panels into one schema that a front end can render directly: ``label``, ``value`` and a nullable ``badge``."""

    def to_items(
        df: DataFrame, *panel_specs: tuple[str, str, str], badge: str = "NULL"
    ) -> DataFrame:
        structs = (
            f"struct('{panel}' AS panel, string({label}) AS label, double({value}) AS value)"
            for panel, label, value in panel_specs
        )
        return df.selectExpr(
            "run_date",
            f"inline(array({', '.join(structs)}))",
            f"string({badge}) AS badge",
        )

    status_metrics = (
        "total_conjunctions",
        "critical_count",
        "closest_km",
        "avg_distance_km",
    )
    pair_label = "concat(target_sat, ' || ', threat_sat)"
    hazard_badge = "if(is_potentially_hazardous, 'HAZARDOUS', NULL)"
    panels = [
        to_items(
            summary, *(("status", f"'{metric}'", metric) for metric in status_metrics)
        ),
        to_items(
            rank_closest_pairs(facts),
            ("pairs", pair_label, "distance_km"),
            ("radar", pair_label, "proximity"),
            badge="risk_level",
        ),
        to_items(heatmap, ("heatmap", "shell_km", "object_count")),
        to_items(
            distribution,
            ("distribution", "distance_bucket", "pair_count"),
            badge="risk_level",
        ),
        to_items(
            trends,
            ("trend", "day", "conjunction_count"),
            ("critical_trend", "day", "critical_count"),
        ),
        to_items(
            monitor.withColumnRenamed("fetched_date", "run_date"),
            ("asteroids", "name", "miss_ld"),
            badge=hazard_badge,
        ),
    ]
    return reduce(DataFrame.union, panels)


def _rank_top_n(
    df: DataFrame, order: list[Column | str], limit: int | None = None
) -> DataFrame:
    if limit is None:
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy("run_date").orderBy(*order))
        )
    else:
        ranked = top_k_per_group(df, ["run_date"], order, limit)
    return ranked.selectExpr("rank", "* EXCEPT (rank)")
