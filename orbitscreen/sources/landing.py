"""Readers for downloads, one row per file.

The data directory stores each feed either archived in its input table (``tle_files``, ``neo_files`` or
``flux_files``) or as raw landing zone files, laid out as::

    catalog/run_date=2026-01-11/source=active/<file>
    asteroids/fetched_date=2026-01-11/<file>
    weather/fetched_date=2026-01-11/band=short/<file>

Files are read whole, as UTF-8, to preserve line order and JSON nesting. A file that is empty or
contains a single blank line is a failed download and produces a row with a null body.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    lower,
    posexplode,
    timestamp_millis,
    transform_keys,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from orbitscreen.sources.files import FileSystem
from orbitscreen.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from orbitscreen.sources.tables import BRONZE_SATELLITES
from orbitscreen.sources.warehouse import empty_dataframe

# Subdirectory and partition schema for each feed.
FEED_LAYOUTS = {
    "tle_files": ("catalog", "run_date DATE, source STRING"),
    "neo_files": ("asteroids", "fetched_date DATE"),
    "flux_files": ("weather", "fetched_date DATE, band STRING"),
}


def read_downloads(
    spark: SparkSession, data_dir: str, feed: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read a feed from its input table, falling back to its landed files; return no rows if neither exists.

    Pass ``dates`` to list only those partitions when searching for empty files. It does not filter other rows.
    """
    fs = FileSystem(spark, data_dir)
    if fs.exists(input_path(data_dir, feed)):
        return read_input(spark, data_dir, feed)
    subdir, partition_ddl = FEED_LAYOUTS[feed]
    feed_dir = f"{data_dir}/{subdir}"
    if fs.exists(feed_dir):
        raw_df = spark.read.schema(f"value STRING, {partition_ddl}").text(
            feed_dir, wholetext=True
        )
        return _as_downloads(raw_df, feed).union(
            read_empty_downloads(spark, data_dir, feed, dates)
        )
    if not fs.exists(data_dir):
        raise FileNotFoundError(f"There is no data folder {data_dir}")
    return empty_dataframe(spark, INPUT_SCHEMAS[feed])


def read_empty_downloads(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Build rows for a feed's zero-byte files from a directory listing, since Spark's readers skip them."""
    subdir, partition_ddl = FEED_LAYOUTS[feed]
    partition_schema = StructType.fromDDL(partition_ddl)
    feed_dir = f"{landing_dir}/{subdir}"
    search_dirs = (
        [feed_dir]
        if dates is None
        else [f"{feed_dir}/{partition_schema.names[0]}={day}" for day in set(dates)]
    )
    fs = FileSystem(spark, landing_dir)
    empty_files = [
        (
            path,
            mtime_ms,
            dict(
                unquote(part).split("=", 1)
                for part in path.split("/")[:-1]
                if "=" in part
            ),
        )
        for search_dir in search_dirs
        for path, mtime_ms in fs.empty_files(search_dir)
    ]
    if not empty_files:
        return empty_dataframe(spark, INPUT_SCHEMAS[feed])
    listing_df = spark.createDataFrame(
        empty_files, "path STRING, millis BIGINT, folders MAP<STRING, STRING>"
    )
    return listing_df.select(
        xxhash64("path").alias("file_id"),
        timestamp_millis("millis").alias("landed_at"),
        *(
            col("folders")[field.name].cast(field.dataType).alias(field.name)
            for field in partition_schema
        ),
    ).to(StructType.fromDDL(INPUT_SCHEMAS[feed]))


def stream_landed_files(
    spark: SparkSession, landing_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed's landed files as a stream, processing each file once."""
    subdir, partition_ddl = FEED_LAYOUTS[feed]
    reader = spark.readStream.schema(f"value STRING, {partition_ddl}")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _as_downloads(reader.text(f"{landing_dir}/{subdir}", wholetext=True), feed)


def _as_downloads(raw_df: DataFrame, feed: str) -> DataFrame:
    downloads_df = raw_df.withColumns(
        {
            "file_id": xxhash64("_metadata.file_path"),
            "landed_at": col("_metadata.file_modification_time"),
            "body": when(~col("value").isin("", "\n", "\r\n"), col("value")),
        }
    )
    return downloads_df.select(StructType.fromDDL(INPUT_SCHEMAS[feed]).names)


def read_satellite_arrays(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read one run date's bronze satellite records from JSON array files, matching keys case-insensitively."""
    record_array = from_json(
        "value", "ARRAY<MAP<STRING, STRING>>", {"mode": "FAILFAST"}
    )
    records_df = spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        posexplode(record_array).alias("record_no", "record"),
        lit(run_date).alias("run_date"),
    )
    records_df = records_df.withColumn(
        "record", transform_keys("record", lambda key, _: lower(key))
    )
    fields = {
        name: col("record")[name]
        for name in BRONZE_SATELLITES.columns
        if name not in records_df.columns
    }
    return records_df.withColumns(fields).drop("record")
