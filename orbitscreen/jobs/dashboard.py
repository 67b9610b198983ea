"""Dashboard queries that read only warehouse tables, and jobs that publish precomputed panels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from orbitscreen.jobs.gold import build_gold
from orbitscreen.jobs.scope import Dates, select_nights
from orbitscreen.operators import asteroids, gold, reports
from orbitscreen.operators.nights import filter_by_nights
from orbitscreen.runtime import run_concurrently, repartition_small_scan
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Table, Warehouse, partition_values


class NightPanels:
    """Panels for a single ``run_date``, which defaults to the latest date with a conjunction.

    Each panel reads that date's partition of one table. If there is no such date, the panels are empty.
    """

    def __init__(self, warehouse: Warehouse, run_date: date | None = None):
        self.warehouse = warehouse
        if run_date is None:
            runs_with_conjunctions = warehouse.read(tables.RISK_SUMMARY).filter(
                "total_conjunctions > 0"
            )
            run_date = runs_with_conjunctions.selectExpr("max(run_date)").first()[0]
        self.dates = [run_date] if run_date else []

    def summary(self) -> DataFrame:
        return self._night_of(tables.RISK_SUMMARY)

    def conjunctions(self) -> DataFrame:
        return reports.rank_closest_pairs(self._night_of(tables.CONJUNCTIONS))

    def density(self) -> DataFrame:
        return reports.rank_bands_by_density(self._night_of(tables.ORBITAL_DENSITY))

    def distribution(self) -> DataFrame:
        return reports.rank_distance_buckets(
            self._night_of(tables.DISTANCE_DISTRIBUTION)
        )

    def dangerous(self) -> DataFrame:
        return reports.rank_critical_objects(self._night_of(tables.MOST_DANGEROUS))

    def recommendations(self) -> DataFrame:
        return reports.rank_urgent_recommendations(
            self._night_of(tables.RECOMMENDATIONS)
        )

    def _night_of(self, table: Table) -> DataFrame:
        return self.warehouse.read(table, self.dates)


class Dashboard(NightPanels):
    """All dashboard panels. Requires a warehouse with the full history."""

    def trends(self) -> DataFrame:
        """Return the latest trend rows across the full history, regardless of the selected run date."""
        return reports.get_latest_trends(self.warehouse.read(tables.TRENDS))

    def heatmap(self) -> DataFrame:
        return _read_heatmap(self.warehouse, self.dates).select(
            "shell_km", "run_date", "object_count", "share"
        )

    def asteroids(self) -> DataFrame:
        return self._night_of(tables.ASTEROID_MONITOR).selectExpr(
            "rank", "* EXCEPT (rank)"
        )

    def published(self) -> DataFrame:
        """Return all panel items that ``publish_panels`` wrote for the selected run date."""
        return self._night_of(tables.PANEL_ITEMS).selectExpr(
            "panel", "* EXCEPT (panel)"
        )


# Panels that need only screening output, followed by the full list.
PANELS = (
    "summary",
    "conjunctions",
    "density",
    "distribution",
    "dangerous",
    "recommendations",
    "trends",
    "heatmap",
)
ALL_PANELS = (*PANELS, "asteroids", "published")

_SINGLE_NIGHT_TABLES = tuple(
    table for table in tables.GOLD_TABLES if table != tables.TRENDS
)


def bootstrap_dashboard(
    warehouse: Warehouse,
    positions: DataFrame,
    target_tables: Sequence[Table] = _SINGLE_NIGHT_TABLES,
) -> NightPanels:
    """Populate an empty gold layer from the latest run date backwards, until a date has a conjunction.

    The panels for that date match those from screening the full history. The trend and heatmap panels depend on
    earlier dates, so their tables are built for all dates if listed in ``target_tables``, and skipped otherwise.
    """
    pending_dates = partition_values(positions)
    batch_size = 2
    if history_tables := [
        table for table in target_tables if table not in _SINGLE_NIGHT_TABLES
    ]:
        build_gold(warehouse, positions, pending_dates, history_tables)
    single_night_tables = [
        table
        for table in _SINGLE_NIGHT_TABLES
        if table in (tables.RISK_SUMMARY, *target_tables)
    ]
    while True:
        pending_dates, batch_dates = (
            pending_dates[:-batch_size],
            pending_dates[-batch_size:],
        )
        build_gold(warehouse, positions, batch_dates, single_night_tables)
        panels = NightPanels(warehouse)
        if panels.dates or not pending_dates:
            return panels
        batch_size *= 4


def publish_dashboard(
    warehouse: Warehouse,
    positions: DataFrame,
    neo_files: DataFrame,
    dates: Dates | None = None,
) -> None:
    """Write the gold tables, heatmap, asteroid monitor and panels for ``dates`` (default: all in either input)."""

    def write_screening_tables() -> Dates:
        selected_positions, run_dates = select_nights(positions, dates)
        build_gold(warehouse, selected_positions, run_dates, tables.SCREENING_TABLES)
        return run_dates

    def write_asteroid_monitor() -> Dates:
        selected_files, run_dates = select_nights(neo_files, dates, "fetched_date")
        listings = asteroids.explode_listings(
            asteroids.parse_feed(repartition_small_scan(selected_files))
        )
        warehouse.replace(
            tables.ASTEROID_MONITOR, asteroids.rank_approaches(listings), run_dates
        )
        return run_dates

    screened_dates, fetched_dates = run_concurrently(
        warehouse.spark, write_screening_tables, write_asteroid_monitor
    )
    publish_panels(warehouse, sorted({*screened_dates, *fetched_dates}))


def publish_panels(warehouse: Warehouse, dates: Dates) -> None:
    """Overwrite the panel items for ``dates`` using the current warehouse tables."""
    items = reports.panel_items(
        summary=warehouse.read(tables.RISK_SUMMARY, dates),
        facts=warehouse.read(tables.CONJUNCTIONS, dates),
        heatmap=_read_heatmap(warehouse, dates),
        distribution=warehouse.read(tables.DISTANCE_DISTRIBUTION, dates),
        trends=filter_by_nights(
            reports.build_trailing_trends(warehouse.read(tables.TRENDS)), dates
        ),
        monitor=warehouse.read(tables.ASTEROID_MONITOR, dates),
    )
    warehouse.replace(tables.PANEL_ITEMS, items, dates)


def _read_heatmap(warehouse: Warehouse, dates: Dates) -> DataFrame:
    """Build the shell heatmap for ``dates``, zero-filling empty shells at read time.

    Only occupied shells are stored, so a newly occupied shell shows as zero on earlier dates without a rerun.
    """
    return gold.build_shell_heatmap(
        warehouse.read(tables.OCCUPIED_SHELLS),
        warehouse.read(tables.RISK_SUMMARY, dates),
    )
