"""Register stored tables as external tables in the session catalog so they can be queried by name.

No data is copied. With a metastore, registrations outlive the application. With Spark's in-memory catalog,
they are visible to all sessions until the application ends.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Iterator
from functools import partial

from pyspark.sql import SparkSession

from orbitscreen.runtime import run_concurrently
from orbitscreen.sources.files import FileSystem

_FORMATS = ("parquet", "json")
# A registered table's comment is this prefix followed by a hash of its definition.
_OWNER_PREFIX = "orbitscreen "
_name_locks: dict[str, threading.Lock] = {}


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    partition_column: str,
    file_format: str,
) -> None:
    """Register a partitioned directory as an external table and sync its partition metadata."""
    # Qualify the path, or the catalog would resolve a relative one against its own directory.
    location = _quote_sql_string(FileSystem(spark, path).qualified(path))
    definition = f"({schema}) USING {file_format} PARTITIONED BY (`{partition_column}`) LOCATION {location}"
    signature = _OWNER_PREFIX + hashlib.sha256(definition.encode()).hexdigest()
    with _name_locks.setdefault(name, threading.Lock()):
        existing_table = (
            spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
        )
        if existing_table and existing_table.tableType != "EXTERNAL":
            raise ValueError(
                f"The name {name} belongs to a view, or to a table whose data the catalog manages"
            )
        if not existing_table or existing_table.description != signature:
            # Dropping an external table does not delete its files.
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
            spark.sql(f"CREATE TABLE `{name}` {definition} COMMENT '{signature}'")
        spark.sql(f"REPAIR TABLE `{name}` SYNC PARTITIONS")


def crawl(spark: SparkSession, root: str) -> list[str]:
    """Register every table under a storage root, inferring schemas and partitions, and return the table names.

    A table is a directory with ``column=value`` subdirectories containing Parquet or JSON files. Its name is derived
    from its path, e.g. ``gold_risk_summary``. Crawling again picks up new tables and columns, as well as
    added, overwritten and removed partitions.
    """
    root = root.rstrip("/")
    fs = FileSystem(spark, root)

    def register(path: str, partitions: list[str]) -> str | None:
        name = re.sub(r"\W", "_", path.removeprefix(f"{root}/"), flags=re.ASCII).lower()
        file_names = (
            file for partition in partitions for file in fs.names(f"{path}/{partition}")
        )
        file_format = next(
            (fmt for file in file_names for fmt in _FORMATS if f".{fmt}" in file), None
        )
        if file_format:
            schema = spark.read.load(path, file_format, mergeSchema=True).schema
            partition_column = partitions[0].partition("=")[0]
            if schema.names != [partition_column]:
                register_table(
                    spark, name, path, schema.toDDL(), partition_column, file_format
                )
                return name
        if spark.catalog.tableExists(name) and (
            spark.catalog.getTable(name).description or ""
        ).startswith(_OWNER_PREFIX):
            # No schema can be inferred from a table that is now empty, so keep the registered one.
            spark.sql(f"REPAIR TABLE `{name}` SYNC PARTITIONS")
        return None

    table_names = run_concurrently(
        spark,
        *(partial(register, *table_dir) for table_dir in _find_table_dirs(fs, root)),
    )
    return [name for name in table_names if name]


def _find_table_dirs(fs: FileSystem, parent: str) -> Iterator[tuple[str, list[str]]]:
    """Recursively yield ``(path, partitions)`` for each partitioned directory or leaf directory."""
    for path in (f"{parent}/{name}" for name in fs.subfolders(parent)):
        subdirs = fs.subfolders(path)
        partitions = [name for name in subdirs if "=" in name]
        yield from (
            [(path, partitions)]
            if partitions or not subdirs
            else _find_table_dirs(fs, path)
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
