"""Read and write partitioned tables under a single storage root.

A table is a plain directory of Parquet or JSON files with one subdirectory per partition, so any engine
can read it. All four write strategies are idempotent, so they are safe to retry after a failure:

* ``replace`` overwrites whole partitions, for results that can be recomputed from their inputs;
* ``insert_new`` appends rows whose keys don't exist yet, for logs and outboxes;
* ``merge`` combines existing and new rows, for tables that are the only record of earlier loads;
* ``fold_in`` appends a load and relies on merge-on-read and later compaction, for tables
  whose loads touch a few keys in every partition.

Each strategy touches only the affected partitions. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, pmod
from pyspark.sql.types import StructType

from orbitscreen.runtime import materialize, run_concurrently, new_scratch_path
from orbitscreen.sources.catalog import register_table
from orbitscreen.sources.files import FileSystem

Partition = date | int

BUCKETS = 16
# Compact a partition once it contains files from more than this many loads.
MAX_LOADS = 8
_SUMMARY_WRITERS = 8


@dataclass(frozen=True)
class Table:
    """A table definition: its folder under the storage root, schema and physical layout.

    ``key`` is the primary key. ``order`` is the sort order within a partition, across its files in file name order.
    A table without a natural date is partitioned by a ``bucket`` column, which the warehouse derives from
    the hash of ``bucket_by``. ``is_summary`` marks tables whose partitions stay small regardless of data volume.
    ``fold`` reduces the stored rows to one per key, and must be insensitive to row order and duplicates.
    """

    folder: str
    schema: str
    partition: str = "run_date"
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    bucket_by: str | None = None
    format: str = "parquet"
    is_summary: bool = False
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        return self.folder.replace("/", "_")

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, deriving the bucket column if needed."""
        if self.bucket_by:
            df = df.withColumn(
                self.partition, pmod(F.hash(self.bucket_by), lit(BUCKETS))
            )
        return df.to(StructType.fromDDL(self.schema))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(from_json(lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def partition_values(df: DataFrame, column: str = "run_date") -> list[Partition]:
    """Return the sorted distinct partition values. Dates and buckets are few enough to collect to the driver."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


class Warehouse:
    """Manages the tables under one storage root, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.folder}"

    def read(
        self, table: Table, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions without listing the others. Missing data reads as empty."""
        partition_paths = self._stored_folders(table, partitions)
        if not partition_paths:
            return empty_dataframe(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema).format(table.format)
        df = reader.load(
            partition_paths, basePath=self.path(table), mode="FAILFAST"
        ).select(table.columns)
        return table.conform(table.fold(df)) if table.fold else df

    def read_in_order(
        self, table: Table, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read the table sorted by its partition and sort columns, since Spark doesn't preserve file order."""
        return self.read(table, partitions).orderBy(table.partition, *table.order)

    def register(self, *tables: Table) -> dict[Table, DataFrame]:
        """Register the tables' current state in the catalog (e.g. ``gold_risk_summary``) and return their DataFrames."""

        def register_in_catalog(table: Table) -> None:
            self._files.make_folder(self.path(table))
            register_table(
                self.spark,
                table.name,
                self.path(table),
                table.schema,
                table.partition,
                table.format,
            )

        tasks = (
            partial(operation, table)
            for operation in (self.read, register_in_catalog)
            for table in tables
        )
        return dict(zip(tables, run_concurrently(self.spark, *tasks)))

    def replace(
        self, table: Table, df: DataFrame, partitions: Sequence[Partition] = ()
    ) -> None:
        """Overwrite every partition present in ``df``, and truncate any others listed in ``partitions``.

        Spark's dynamic partition overwrite skips partitions that receive no rows. These are detected
        by their unchanged file listing and then overwritten with an empty DataFrame.
        """
        old_files = {
            folder: self._files.names(folder)
            for folder in self._stored_folders(table, partitions)
        }
        self._write(table, df, "overwrite")
        for folder, file_names in old_files.items():
            if file_names and file_names == self._files.names(folder):
                empty_dataframe(self.spark, table.schema).drop(
                    table.partition
                ).write.save(folder, table.format, "overwrite")

    def replace_all(
        self, outputs: Mapping[Table, DataFrame], partitions: Sequence[Partition]
    ) -> None:
        """Run ``replace`` concurrently on the same partitions of several tables."""
        run_concurrently(
            self.spark,
            *(
                partial(self.replace, table, df, partitions)
                for table, df in outputs.items()
            ),
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without deduplication. A retry appends them again, so readers must tolerate duplicates."""
        self._write(table, df, "append")

    def insert_new(
        self, table: Table, df: DataFrame, partitions: Sequence[Partition]
    ) -> None:
        """Append rows with new keys. Input keys must be unique and must not exist outside ``partitions``."""
        self.append(
            table, df.join(self.read(table, partitions), list(table.key), "left_anti")
        )

    def upsert(
        self, table: Table, df: DataFrame, partitions: Sequence[Partition] | None = None
    ) -> None:
        """Insert rows, replacing existing rows with the same key. Input keys must be unique."""

        def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, list(table.key), "left_anti"
            ).unionByName(updates_df)

        self.merge(table, df, merge_by_key, partitions)

    def fold_in(self, table: Table, df: DataFrame) -> None:
        """Append a load to a merge-on-read table (one with a ``fold``) without reading or rewriting existing data.

        A partition is compacted to one row per key only once it contains more than ``MAX_LOADS`` loads.
        """
        self.recover(table)
        self.append(table, table.fold(df))
        partition_paths = self._stored_folders(table, None)
        if to_compact := [
            path.rpartition("=")[2]
            for path in partition_paths
            if self._loads_in(path) > MAX_LOADS
        ]:
            self._swap_in(table, self.read(table, to_compact), to_compact)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: Sequence[Partition] | None = None,
    ) -> None:
        """Rewrite the partitions present in ``df`` as ``merge_fn(existing rows, new rows)``.

        A failure during the overwrite could lose existing rows, so the result is first staged and
        recorded in a pending-merge manifest. The next merge starts by committing any pending result.
        Passing ``partitions`` that cover ``df`` avoids an extra scan.
        """
        self.recover(table)
        df = table.conform(df)
        if not self._stored_folders(table, partitions):
            self.replace(table, merge_fn(empty_dataframe(self.spark, table.schema), df))
            return
        df = materialize(df)
        affected_partitions = (
            partition_values(df, table.partition) if partitions is None else partitions
        )
        self._swap_in(
            table,
            merge_fn(self.read(table, affected_partitions), df),
            affected_partitions,
        )

    def _loads_in(self, folder: str) -> int:
        """Count the loads in a partition, using the per-write ID that Spark embeds in each file name."""
        return len(
            {
                re.sub(r"^part-\d+-|[-.]c\d+\..*", "", name)
                for name in self._files.names(folder)
            }
        )

    def _swap_in(
        self, table: Table, df: DataFrame, partitions: Sequence[Partition]
    ) -> None:
        with self._files.staging_folder(f"{self.root}/_staging") as staging_path:
            table.conform(df).write.mode("append").parquet(staging_path)
            manifest = {
                "staging": staging_path,
                "partitions": [str(value) for value in partitions],
            }
            self._files.write_text(self._merge_note(table), json.dumps(manifest) + "\n")
            self.recover(table)

    def recover(self, table: Table) -> None:
        """Commit a pending merge or compaction, including one interrupted while overwriting partitions."""
        manifest_text = self._files.read_text(self._merge_note(table))
        # A truncated manifest can be ignored because its merge had not yet modified the table.
        if manifest_text.endswith("\n"):
            manifest = json.loads(manifest_text)
            self.replace(
                table,
                self.spark.read.schema(table.schema).parquet(manifest["staging"]),
                manifest["partitions"],
            )
            self._files.write_text(self._merge_note(table), "")

    def _merge_note(self, table: Table) -> str:
        return f"{self.path(table)}/_pending_merge"

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        def save(output_df: DataFrame) -> None:
            output_df.write.save(
                self.path(table),
                table.format,
                mode,
                table.partition,
                partitionOverwriteMode="dynamic",
            )

        df = table.conform(df)
        sort_columns = (table.partition, *table.order)
        if table.is_summary:
            # Opening files dominates the cost, so parallelize the write even though the data is small.
            save(
                df.repartition(_SUMMARY_WRITERS, table.partition).sortWithinPartitions(
                    *sort_columns
                )
            )
        elif table.order:
            # A global sort samples its input first, so materialize it to avoid computing it twice.
            save(materialize(df).orderBy(*sort_columns))
        else:
            # Rebalancing coalesces small partitions and splits skewed ones across many tasks.
            save(df.hint("rebalance", table.partition))

    def _stored_folders(
        self, table: Table, partitions: Sequence[Partition] | None
    ) -> list[str]:
        names = self._files.names(self.path(table))
        if partitions is not None:
            requested_names = {f"{table.partition}={value}" for value in partitions}
            names = [name for name in names if name in requested_names]
        return [f"{self.path(table)}/{name}" for name in names]
