"""Entry point for running a single streaming job on a landing directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.runtime import materialize
from orbitscreen.sources.files import FileSystem
from orbitscreen.sources.inputs import input_path
from orbitscreen.sources.landing import (
    FEED_LAYOUTS,
    read_empty_downloads,
    stream_landed_files,
)
from orbitscreen.sources.warehouse import Warehouse
from orbitscreen.streaming import catalog, feeds, metrics, screening
from orbitscreen.streaming.runner import Run, stream_input

# Maps each job name to its input table and job function.
JOBS = {
    "nights": ("tle_files", catalog.publish_nights_on_arrival),
    "risks": ("tle_files", catalog.run_nights_on_arrival),
    "catalog": ("tle_files", catalog.ingest_distinct_records),
    "watchlist": ("neo_files", feeds.keep_watchlist),
    "orbit-changes": ("bronze_satellites", catalog.flag_orbit_changes),
    "conjunctions": ("satellite_positions", screening.screen_on_arrival),
    "pair-alerts": ("satellite_positions", screening.alert_on_arrival),
    "flares": ("xray_readings", feeds.track_flare_class),
    "metrics": ("run_metrics", metrics.roll_up),
    "failure-bursts": ("run_metrics", metrics.track_failure_bursts),
}


@dataclass(frozen=True, kw_only=True)
class _LandingStreamRunner(Run):
    """Adds one row for each unseen zero-byte file, since such files trigger a batch but produce no rows."""

    landing: str
    feed: str

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], None]
    ) -> None:
        spark = stream.sparkSession
        seen_path = f"{self.checkpoint}/empty_files"

        def process_batch_with_empty_files(batch_df: DataFrame) -> None:
            empty_files = read_empty_downloads(spark, self.landing, self.feed)
            if FileSystem(spark, seen_path).exists(seen_path):
                empty_files = materialize(
                    empty_files.join(
                        spark.read.schema("file_id BIGINT").parquet(seen_path),
                        "file_id",
                        "anti",
                    )
                )
            handler(batch_df.unionByName(empty_files))
            if not empty_files.isEmpty():
                empty_files.select("file_id").write.mode("append").parquet(seen_path)

        super().each_batch(stream, process_batch_with_empty_files)


def watch_landing(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    every: str | None = None,
    job: str = "nights",
    files_per_batch: int | None = None,
) -> None:
    """Run one of ``JOBS`` on the files that it hasn't processed yet.

    Downloads follow the layout described in ``sources.landing``; other inputs are Parquet files under
    ``<input_name>.parquet``. ``files_per_batch`` splits up a large backlog, so a restart repeats at most one batch.
    """
    input_name, job_fn = JOBS[job]
    if input_name in FEED_LAYOUTS:
        stream = stream_landed_files(spark, landing, input_name, files_per_batch)
        runner = _LandingStreamRunner(
            checkpoint, every, landing=landing, feed=input_name
        )
    else:
        stream = stream_input(
            spark, input_path(landing, input_name), input_name, files_per_batch
        )
        runner = Run(checkpoint, every)
    job_fn(stream, Warehouse(spark, root), runner)
