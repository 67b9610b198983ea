"""Measure the Spark workload of a code block for scalability tests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    widest_stage_tasks: int = 0


@contextmanager
def workload(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Collect metrics for the Spark jobs run inside the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = WorkloadMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In long sessions Spark evicts skipped stages first. They did no work, so they are safe to ignore.
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.read_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.widest_stage_tasks = max(
            metrics.widest_stage_tasks, stage.numCompleteTasks()
        )
    assert metrics.widest_stage_tasks, "no stage was recorded"
