"""Build the gold layer from positions: the conjunction fact table and its five summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from orbitscreen.jobs.scope import Dates, select_nights
from orbitscreen.operators import gold, screening
from orbitscreen.operators.nights import get_distinct_nights
from orbitscreen.runtime import materialize
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Table, Warehouse, empty_dataframe

# Per-table metrics for ``compute_reconciliation_totals``: output column -> SQL expression to sum.
_RECONCILIATION_METRICS = {
    tables.CONJUNCTIONS: {"fact_rows": "1"},
    tables.ORBITAL_DENSITY: {"density_rows": "1", "density_total": "satellite_count"},
    tables.DISTANCE_DISTRIBUTION: {
        "distribution_rows": "1",
        "distribution_total": "pair_count",
    },
    tables.MOST_DANGEROUS: {"dangerous_rows": "1"},
    tables.TRENDS: {"trend_rows": "1"},
    tables.RISK_SUMMARY: {"summary_rows": "1"},
}
# Builders for the tables that don't depend on conjunctions.
_OBJECT_COUNT_BUILDERS = {
    tables.ORBITAL_DENSITY: gold.orbital_density,
    tables.OCCUPIED_SHELLS: gold.occupied_shells,
}


def build_gold(
    warehouse: Warehouse,
    positions: DataFrame,
    dates: Dates | None = None,
    wanted: Sequence[Table] = tables.GOLD_TABLES,
    dates_df: DataFrame | None = None,
) -> None:
    """Screen ``dates`` for conjunctions once and overwrite those dates in the ``wanted`` gold tables.

    ``dates_df`` holds the run dates that get a summary row and a trend row. It defaults to those with positions.
    """
    positions, dates = select_nights(positions, dates)
    if tables.CONJUNCTIONS in wanted:
        warehouse.replace(tables.CONJUNCTIONS, screening.conjunctions(positions), dates)
    outputs = {
        table: builder(positions)
        for table, builder in _OBJECT_COUNT_BUILDERS.items()
        if table in wanted
    }

    summary_tables = [
        table
        for table in wanted
        if table not in (tables.CONJUNCTIONS, *_OBJECT_COUNT_BUILDERS)
    ]
    if summary_tables:
        if tables.CONJUNCTIONS in wanted:
            facts = warehouse.read(tables.CONJUNCTIONS, dates)
        else:
            facts = screening.find_conjunctions_with_counts(positions)
            facts = materialize(facts) if len(summary_tables) > 1 else facts
        outputs |= _build_summaries(
            facts,
            get_distinct_nights(positions) if dates_df is None else dates_df,
            summary_tables,
        )
    warehouse.replace_all(outputs, dates)


def publish_gold(
    warehouse: Warehouse,
    positions: DataFrame,
    dates: Dates | None = None,
    wanted: Sequence[Table] = tables.GOLD_TABLES,
    dates_df: DataFrame | None = None,
) -> dict[Table, DataFrame]:
    """Run ``build_gold``, register the tables so they can be queried by name, and return the stored tables."""
    build_gold(warehouse, positions, dates, wanted, dates_df)
    return warehouse.register(*wanted)


def compute_reconciliation_totals(gold_dfs: dict[Table, DataFrame]) -> DataFrame:
    """Compute row counts and totals per run date for the six stored gold tables."""
    metric_dfs = (
        gold_dfs[table].selectExpr(
            "run_date", *(f"bigint({expr}) AS {name}" for name, expr in metrics.items())
        )
        for table, metrics in _RECONCILIATION_METRICS.items()
    )
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
    return df.groupBy("run_date").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in df.columns[1:])
    )


def count_catalog_objects(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Count rows and distinct objects per run date in the given catalog tables.

    Pair tables count distinct targets. Tables that lack an object ID column or ``run_date`` are skipped.
    """
    counts = empty_dataframe(
        spark, "table_name STRING, run_date DATE, row_count BIGINT, object_count BIGINT"
    )
    for table_name in table_names:
        df = spark.table(table_name)
        id_col = next(
            (
                column
                for column in ("satellite_number", "target_number")
                if column in df.columns
            ),
            None,
        )
        if id_col and "run_date" in df.columns:
            grouped = df.groupBy(lit(table_name), "run_date")
            counts = counts.union(grouped.agg(count("*"), count_distinct(id_col)))
    return counts


def _build_summaries(
    facts: DataFrame, dates_df: DataFrame, wanted: Sequence[Table]
) -> dict[Table, DataFrame]:
    risk_summary = gold.risk_summary(facts, dates_df)
    if tables.RISK_SUMMARY in wanted and tables.TRENDS in wanted:
        risk_summary = materialize(risk_summary)
    builders = {
        tables.RISK_SUMMARY: lambda: risk_summary,
        tables.TRENDS: lambda: gold.conjunction_trends(risk_summary),
        tables.DISTANCE_DISTRIBUTION: lambda: gold.distance_distribution(facts),
        tables.MOST_DANGEROUS: lambda: gold.most_dangerous_satellites(facts),
    }
    return {table: builders[table]() for table in wanted}
