"""Read input tables as streams and process their micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from orbitscreen.runtime import new_scratch_path, clone_session
from orbitscreen.sources.inputs import INPUT_SCHEMAS, input_path, read_input

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Run:
    """Runs a streaming query with a given checkpoint location and trigger.

    By default it processes all available data and stops, which suits scheduled runs. With an ``every`` interval
    such as ``"5 minutes"``, it keeps polling. A checkpoint must not be shared between jobs or warehouses.
    """

    checkpoint: str
    every: str | None = None

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], None]
    ) -> None:
        """Call ``handler`` with the new rows of each micro-batch."""
        self._finish(self._start(stream, handler, "append"))

    def each_state(
        self,
        aggregation: DataFrame,
        handler: Callable[[DataFrame], None],
        state_partitions: int,
    ) -> None:
        """Call ``handler`` with the complete result of a small streaming aggregation after each micro-batch.

        A query opens one state store per shuffle partition configured when it starts. On a cluster that
        would be thousands, so the setting is lowered in the isolated session created by ``stream_input``.
        """
        aggregation.sparkSession.conf.set(
            "spark.sql.shuffle.partitions", state_partitions
        )
        self._finish(self._start(aggregation, handler, "complete"))

    def _start(
        self, stream: DataFrame, handler: Callable[[DataFrame], None], output_mode: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: handler(batch_df)
        ).trigger(**trigger)
        return writer.start(outputMode=output_mode, checkpointLocation=self.checkpoint)

    @staticmethod
    def _finish(query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        finally:
            query.stop()


def stream_input(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the schema of the input table ``table_name``.

    The stream uses an isolated session so that its settings can't affect other jobs.
    """
    reader = clone_session(spark).readStream.schema(INPUT_SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an entire input table as a stream of approximately ``num_batches`` micro-batches.

    A table with enough files is streamed in place. A file can't be split across batches, so any other
    table is first range-partitioned by arrival time and copied to the shared scratch directory.
    """
    df = read_input(spark, data_dir, table_name)
    path = input_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        arrival_column = "landed_at" if "landed_at" in df.columns else "fetched_date"
        tiebreaker = xxhash64(*(column for column in df.columns if column != "body"))
        num_files = num_batches * max(1, df.rdd.getNumPartitions())
        path = new_scratch_path(spark, "landing")
        df.repartitionByRange(num_files, arrival_column, tiebreaker).write.parquet(path)
    return stream_input(spark, path, table_name, math.ceil(num_files / num_batches))
