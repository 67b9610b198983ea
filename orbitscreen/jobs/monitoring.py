"""Job run metrics: invocation counts, error counts and durations."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, map_from_arrays, xxhash64

from orbitscreen.operators.metrics import aggregate_daily_stage_metrics
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@contextmanager
def monitored(warehouse: Warehouse, component: str) -> Iterator[None]:
    """Record run metrics for the wrapped block on success or failure. Recording never affects the block's outcome."""
    started_at = datetime.now(UTC)
    timer_start = time.perf_counter()
    errors = 1.0
    try:
        yield
        errors = 0.0
    finally:
        metrics = {
            "invocations": 1.0,
            "errors": errors,
            "duration_ms": 1000 * (time.perf_counter() - timer_start),
        }
        try:
            _write_run_metrics(warehouse, component, started_at, metrics)
        except Exception:
            log.exception("The monitoring points of %s could not be stored", component)


def health(warehouse: Warehouse) -> DataFrame:
    """Return the invocation count, error count and mean duration of each monitored job per UTC day."""
    return aggregate_daily_stage_metrics(warehouse.read(tables.RUN_METRICS))


def _write_run_metrics(
    warehouse: Warehouse,
    component: str,
    started_at: datetime,
    metrics: Mapping[str, float],
) -> None:
    run_id = f"{component}-{uuid.uuid4().hex}"
    metrics_map = map_from_arrays(lit(list(metrics)), lit(list(metrics.values())))
    metrics_df = warehouse.spark.range(0, 1, 1, 1).select(
        explode(metrics_map).alias("metric", "value")
    )
    metrics_df = metrics_df.withColumns(
        {
            "point_id": xxhash64(lit(run_id), "metric"),
            "ts": lit(started_at),
            "component": lit(component),
        }
    )
    # Write each run to its own directory to avoid conflicts between jobs that finish at the same time.
    metrics_df.write.parquet(
        f"{warehouse.path(tables.RUN_METRICS)}/day={started_at.date()}/run={run_id}"
    )
