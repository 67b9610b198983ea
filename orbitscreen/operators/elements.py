"""Parsing, data quality checks and history for the TLE element sets in the bronze layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, left, lit, struct, substring

from orbitscreen.functions.evaluation import evaluate_once
from orbitscreen.functions.tle import (
    ELEMENTS,
    LINE_LENGTH,
    checksum,
    cut,
    parse_element,
)
from orbitscreen.functions.utc import HOUR_SECONDS, MINUTE_SECONDS, elapsed, midnight
from orbitscreen.operators.nights import stack_with_previous_run, get_distinct_nights
from orbitscreen.operators.ordering import (
    find_skewed_keys,
    magnitude_slice,
    with_adjacent_epoch,
    with_total_before,
)
from orbitscreen.runtime import materialize

RAW_LINE_COLUMNS = ("raw_line_1", "raw_line_2")
STALE_HOURS = 168


def filter_identified_rows(bronze: DataFrame) -> DataFrame:
    """Keep rows with a non-empty satellite number."""
    return bronze.filter("satellite_number != ''")


def with_epoch(bronze: DataFrame) -> DataFrame:
    """Add the parsed ``epoch``, dropping rows with no satellite number or an unparseable epoch."""
    return (
        filter_identified_rows(bronze)
        .withColumn("epoch", evaluate_once(parse_element("epoch")))
        .filter("epoch IS NOT NULL")
    )


def with_elements(df: DataFrame) -> DataFrame:
    """Parse the raw lines into an ``elements`` struct. Unparseable fields become null without affecting the rest."""
    # Extract the substrings in a separate projection so each is evaluated once per field rather than once per use.
    raw_fields = df.withColumns({f"_{field}": cut(field) for field in ELEMENTS})
    parsed = struct(
        *(parse_element(field, f"_{field}").alias(field) for field in ELEMENTS)
    )
    return raw_fields.select(*df.columns, parsed.alias("elements"))


def parse_typed_elements(bronze: DataFrame) -> DataFrame:
    """Parse each row's elements into typed columns and add their age at midnight of the run date."""
    typed = with_elements(bronze).select("run_date", "satellite_number", "elements.*")
    return typed.withColumn(
        "minutes_since_epoch", elapsed("epoch", midnight("run_date"), MINUTE_SECONDS)
    )


def find_format_errors(bronze: DataFrame) -> DataFrame:
    """Return rows whose lines have an invalid length, an invalid checksum or mismatched catalogue numbers."""
    line_1, line_2 = RAW_LINE_COLUMNS
    bodies = bronze.withColumns(
        {f"{line}_body": left(line, lit(LINE_LENGTH - 1)) for line in RAW_LINE_COLUMNS}
    )
    bad_checksums = [
        ~substring(line, LINE_LENGTH, 1).isin(lit(""), checksum(f"{line}_body"))
        for line in RAW_LINE_COLUMNS
    ]
    flags = struct(
        expr(
            f"length({line_1}) != {LINE_LENGTH} OR length({line_2}) != {LINE_LENGTH} AS bad_length"
        ),
        (bad_checksums[0] | bad_checksums[1]).alias("bad_checksum"),
        expr(
            f"substring({line_1}, 3, 5) != substring({line_2}, 3, 5) AS number_mismatch"
        ),
    )
    flagged = bodies.select(
        "run_date",
        "satellite_number",
        *RAW_LINE_COLUMNS,
        evaluate_once(flags).alias("flags"),
    )
    return flagged.selectExpr("* EXCEPT (flags)", "flags.*").filter(
        "bad_length OR bad_checksum OR number_mismatch"
    )


def to_catalog_entries(bronze: DataFrame) -> DataFrame:
    """Convert each valid row to a catalogue entry for ``newest_entries``."""
    return with_epoch(bronze).selectExpr(
        "*", "run_date AS first_seen", "run_date AS last_seen"
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return each object's latest element set, with the first and last run dates on which the object was seen.

    The aggregation uses only min and max, so merging entries is order-independent and idempotent.
    """
    objects = entries.groupBy("satellite_number").agg(
        expr(
            "max(struct(epoch, run_date, landed_at, raw_line_1, raw_line_2, satellite_name)) AS newest"
        ),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    )
    return objects.select("satellite_number", "newest.*", "first_seen", "last_seen")


def detect_daily_changes(bronze: DataFrame) -> DataFrame:
    """Return objects that were added, removed, renamed or had their element sets updated since the previous run."""
    records = filter_identified_rows(bronze).select(
        "run_date", "satellite_number", "satellite_name", *RAW_LINE_COLUMNS
    )
    element_sets = stack_with_previous_run(
        records, get_distinct_nights(bronze)
    ).groupBy("run_date", "satellite_number", *RAW_LINE_COLUMNS)
    element_sets = element_sets.agg(
        expr("min(satellite_name) FILTER (WHERE is_previous) AS old_name"),
        expr("min(satellite_name) FILTER (WHERE NOT is_previous) AS new_name"),
    )
    objects = element_sets.groupBy("run_date", "satellite_number").agg(
        expr("min(old_name) AS previous_name"),
        expr("min(new_name) AS satellite_name"),
        expr("bool_or(old_name IS NULL OR new_name IS NULL) AS sets_differ"),
    )
    change_sql = """CASE
        WHEN previous_name IS NULL THEN 'added'
        WHEN satellite_name IS NULL THEN 'removed'
        WHEN previous_name != satellite_name THEN 'renamed'
        WHEN sets_differ THEN 'updated' END AS change"""
    changes = objects.selectExpr(
        "run_date", "satellite_number", change_sql, "previous_name", "satellite_name"
    )
    return changes.filter("change IS NOT NULL")


def build_element_set_history(bronze: DataFrame) -> DataFrame:
    """Build each object's element set history, with epoch-to-epoch validity intervals and the nights listed.

    A single shuffle and sort by satellite number both deduplicates the records and finds the next epoch. Only skewed
    keys are also partitioned by epoch. Detecting them counts the rows per key eagerly, when the query is built.
    """
    keys = ["satellite_number", "epoch"]
    is_skewed = col("satellite_number").isin(
        find_skewed_keys(filter_identified_rows(bronze), "satellite_number")
    )

    records = with_epoch(bronze.filter(~is_skewed).repartition("satellite_number"))
    epoch_window = (
        "OVER (PARTITION BY satellite_number ORDER BY epoch DESC RANGE CURRENT ROW)"
    )
    records = records.select(*keys, *_listing_aggregates(epoch_window))
    records = with_adjacent_epoch(records, ["epoch"], later=True, sliced=False)
    element_sets = records.filter("neighbour.epoch IS DISTINCT FROM epoch")

    skewed_sets = (
        with_epoch(bronze.filter(is_skewed)).groupBy(keys).agg(*_listing_aggregates())
    )
    return element_sets.union(
        with_adjacent_epoch(skewed_sets, ["epoch"], later=True)
    ).selectExpr(
        "satellite_number",
        "epoch AS valid_from",
        "neighbour.epoch AS valid_to",
        "latest.raw_line_1",
        "latest.raw_line_2",
        "first_listed",
        "nights_listed",
    )


def _listing_aggregates(over_clause: str = "") -> list[Column]:
    """Return the aggregates for one element set's records, as window functions if ``over_clause`` is given."""
    return [
        expr(f"max(struct(landed_at, raw_line_1, raw_line_2)) {over_clause} AS latest"),
        expr(f"min(run_date) {over_clause} AS first_listed"),
        # collect_set is bounded by the number of run dates and avoids the second shuffle of a distinct count.
        expr(f"bigint(size(collect_set(run_date) {over_clause})) AS nights_listed"),
    ]


def summarize_staleness(
    bronze: DataFrame, stale_hours: float = STALE_HOURS
) -> DataFrame:
    """Count unparseable, future-dated and stale element sets per run date, and compute exact age percentiles."""
    age = elapsed(parse_element("epoch"), midnight("run_date"), HOUR_SECONDS)
    age_counts = materialize(
        bronze.groupBy("run_date", age.alias("age")).agg(expr("count(*) AS n"))
    )
    totals = age_counts.groupBy("run_date").agg(
        expr("sum(n) AS total_rows"),
        expr("sum(if(age IS NULL, n, 0)) AS unreadable_rows"),
        expr("sum(if(age < 0, n, 0)) AS future_rows"),
        expr(f"sum(if(age > {stale_hours}, n, 0)) AS stale_rows"),
    )

    def percentile_sql(percent: int) -> str:
        return f"min(age) FILTER (WHERE 100 * (total_before + n) >= {percent} * (total_rows - unreadable_rows))"

    cumulative = with_total_before(
        age_counts, ["run_date"], ["age"], magnitude_slice("age"), col("n")
    )
    nightly = cumulative.join(broadcast(totals), "run_date").groupBy(totals.columns)
    return nightly.agg(
        expr(f"{percentile_sql(50)} AS median_age_hours"),
        expr(f"{percentile_sql(95)} AS p95_age_hours"),
        expr("max(age) AS max_age_hours"),
    )
