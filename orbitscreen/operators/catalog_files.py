"""Parse downloaded catalogue files into records. Each object has a name line followed by two TLE lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, expr, isnull, lit, split, transform

from orbitscreen.functions.text import strip
from orbitscreen.functions.tle import cut

BRONZE_TLE_FIELDS = (
    "satellite_number",
    "classification",
    "inclination",
    "eccentricity",
    "mean_motion",
)

_REJECT_REASON = """CASE
    WHEN raw_line_2 IS NULL THEN 'incomplete'
    WHEN NOT startswith(raw_line_1, '1 ') THEN 'bad_line_1'
    WHEN NOT startswith(raw_line_2, '2 ') THEN 'bad_line_2' END"""


def line_groups(files: DataFrame) -> DataFrame:
    """Split each file's non-empty, stripped lines into groups of three, with ``record_no`` and the file metadata.

    ``reason`` is the rejection reason, or null for a valid record. A missing line misaligns all later groups
    in its file; they are rejected rather than realigned. An empty file yields one row with a null
    ``record_no``. Lines are grouped within each file's row to avoid a shuffle.
    """
    lines = array_remove(transform(split("body", "\n"), lambda line: strip(line)), "")
    group_expr = "struct(lines[n] AS satellite_name, get(lines, n + 1) AS raw_line_1, get(lines, n + 2) AS raw_line_2)"
    groups_expr = f"if(size(lines) > 0, transform(sequence(0, size(lines) - 1, 3), n -> {group_expr}), NULL)"
    metadata_cols = [name for name in files.columns if name != "body"]
    return (
        files.withColumn("lines", lines)
        .withColumn("failed", isnull("body"))
        # Don't reference body or lines after this step, or they will be copied into every exploded row.
        .selectExpr(
            *metadata_cols,
            "failed",
            f"posexplode_outer({groups_expr}) AS (record_no, three)",
        )
        .selectExpr(*metadata_cols, "failed", "record_no", "three.*")
        .withColumn("reason", expr(_REJECT_REASON))
    )


def parse_valid_records(groups: DataFrame) -> DataFrame:
    """Extract the bronze TLE fields from valid line groups. Line length and checksum are not validated."""
    valid_groups = groups.filter("reason IS NULL").drop("reason", "failed")
    return valid_groups.withColumns(
        {field: strip(cut(field)) for field in BRONZE_TLE_FIELDS}
    )


def get_rejected_records(groups: DataFrame) -> DataFrame:
    """Return the rejected groups with their raw lines, so that every line of a file is accounted for."""
    return groups.filter("reason IS NOT NULL AND record_no IS NOT NULL").selectExpr(
        "file_id",
        "record_no",
        "run_date",
        "reason",
        "satellite_name AS name_line",
        "raw_line_1 AS line_1",
        "raw_line_2 AS line_2",
    )


def downloads(groups: DataFrame) -> DataFrame:
    """Return one row per file with its ``record_count`` and whether the download itself ``failed``."""
    per_file = groups.groupBy("file_id", "run_date", "source", "landed_at", "failed")
    return per_file.agg(expr("count_if(reason IS NULL) AS record_count"))


def newest_download_only(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming records, keeping one copy of the latest file per run date and source.

    Only files with records are considered, so a failed retry never overwrites a successful download.
    """
    combined = stored.withColumn("is_loaded", lit(False)).unionByName(
        incoming.withColumn("is_loaded", lit(True))
    )
    files = combined.select(
        "run_date", "source", "landed_at", "file_id", "is_loaded"
    ).distinct()
    latest_files = files.groupBy("run_date", "source").agg(
        expr("max(struct(landed_at, file_id, is_loaded)) AS winner")
    )
    return combined.join(
        latest_files.select("winner.*"), ["file_id", "is_loaded"], "left_semi"
    ).select(stored.columns)


def summarize_downloads(download_log: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored file ID, its record count and the total download count per run date and source."""
    keys = ["run_date", "source"]
    download_counts = download_log.groupBy(keys).agg(expr("count(*) AS downloads"))
    stored_counts = stored.groupBy(keys).agg(
        expr("max(file_id) AS file_id"), expr("count(*) AS records")
    )
    summary = download_counts.join(stored_counts, keys, "left")
    return summary.selectExpr(
        *keys, "file_id", "coalesce(records, 0) AS record_count", "downloads"
    )
