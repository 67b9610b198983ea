"""Parse and aggregate the asteroid feed, which maps feed dates to lists of near-Earth objects and their approaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    date_sub,
    expr,
    lit,
    map_filter,
    map_values,
    regexp_substr,
    trunc,
)

from orbitscreen.functions.geometry import LUNAR_DISTANCE_KM
from orbitscreen.functions.numeric import decimal_number
from orbitscreen.operators.documents import build_audit_rows, status, with_document
from orbitscreen.operators.ordering import magnitude_slice, with_total_before
from orbitscreen.runtime import materialize

WINDOW_DAYS = 7
APPROACH_KEY = ["id", "close_approach_date"]

# Speeds and distances are quoted in the feed's JSON, so they are read as strings.
FEED_SCHEMA = """STRUCT<near_earth_objects: MAP<STRING, ARRAY<STRUCT<
    id: STRING,
    name: STRING,
    is_potentially_hazardous_asteroid: BOOLEAN,
    estimated_diameter: STRUCT<meters: STRUCT<estimated_diameter_min: DOUBLE, estimated_diameter_max: DOUBLE>>,
    close_approach_data: ARRAY<STRUCT<
        close_approach_date: STRING,
        relative_velocity: STRUCT<kilometers_per_hour: STRING>,
        miss_distance: STRUCT<kilometers: STRING>,
        orbiting_body: STRING>>>>>>"""

_MEASURES = ["relative_velocity_kph", "miss_distance_km"]
_SIGHTING_AGGREGATES = (
    "min(first_flagged) AS first_flagged",
    "max(last_seen) AS last_seen",
)


def parse_feed(files: DataFrame) -> DataFrame:
    """Parse each file into one row with its ``objects`` by feed date, their count as ``entries``, and a ``status``."""
    parsed = with_document(files, FEED_SCHEMA).selectExpr(
        "*", "document.near_earth_objects AS objects"
    )
    entry_count_sql = "aggregate(map_values(objects), 0L, (n, day) -> n + coalesce(array_size(day), 0))"
    return parsed.select(
        "file_id",
        "fetched_date",
        "objects",
        status(expr("objects IS NOT NULL")).alias("status"),
        expr("if(objects IS NULL, body, NULL) AS bad_body"),
        expr(f"coalesce({entry_count_sql}, 0) AS entries"),
    )


def explode_listings(documents: DataFrame) -> DataFrame:
    """Explode to one row per listed object, keeping only its first approach. Non-numeric measures become null."""
    days = documents.selectExpr(
        "file_id", "fetched_date", "explode(objects) AS (feed_date, listed)"
    )
    objects = days.selectExpr(
        "file_id",
        "fetched_date",
        "feed_date",
        "posexplode(listed) AS (list_place, object)",
    )
    return objects.selectExpr(
        "*", "get(object.close_approach_data, 0) AS approach"
    ).select(
        "file_id",
        "fetched_date",
        "feed_date",
        "list_place",
        "object.id",
        "object.name",
        expr(
            "coalesce(object.is_potentially_hazardous_asteroid, false) AS is_potentially_hazardous"
        ),
        expr(
            "object.estimated_diameter.meters.estimated_diameter_min AS diameter_min_m"
        ),
        expr(
            "object.estimated_diameter.meters.estimated_diameter_max AS diameter_max_m"
        ),
        "approach.close_approach_date",
        decimal_number(col("approach.relative_velocity.kilometers_per_hour")).alias(
            "relative_velocity_kph"
        ),
        decimal_number(col("approach.miss_distance.kilometers")).alias(
            "miss_distance_km"
        ),
        "approach.orbiting_body",
    )


def filter_to_fetch_window(listings: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return the bronze rows: listings dated 0 to ``days`` days before their fetch. Null measures become 0."""
    return listings.filter(_is_recent(col("feed_date"), days)).fillna(0.0, _MEASURES)


def count_in_fetch_window(days: int = WINDOW_DAYS) -> Column:
    """Count the bronze rows in a parsed file without exploding it."""
    recent = map_values(
        map_filter(
            "objects",
            lambda day, listings: _is_recent(day, days) & listings.isNotNull(),
        )
    )
    return coalesce(
        aggregate(recent, lit(0), lambda acc, listings: acc + array_size(listings)),
        lit(0),
    )


def _is_recent(feed_date: Column, days: int) -> Column:
    is_date = feed_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return is_date & feed_date.try_cast("date").between(
        date_sub("fetched_date", days), col("fetched_date")
    )


def audit_feed(documents: DataFrame) -> DataFrame:
    """Report each file's status, entry count, and count of entries missing an id, diameter, date or distance."""
    required_fields = (
        "object.id",
        "object.estimated_diameter.meters.estimated_diameter_min",
        "object.estimated_diameter.meters.estimated_diameter_max",
        "get(object.close_approach_data, 0).close_approach_date",
        "get(object.close_approach_data, 0).miss_distance.kilometers",
    )
    any_null_sql = " OR ".join(f"{field} IS NULL" for field in required_fields)
    incomplete_count_sql = f"array_size(filter(flatten(array_compact(map_values(objects))), object -> {any_null_sql}))"
    return build_audit_rows(documents, "asteroids", incomplete_count_sql)


def rank_approaches(listings: DataFrame) -> DataFrame:
    """Rank each night's distinct approaches by miss distance in lunar distances, nulls last."""
    output_cols = [
        "id",
        "name",
        "close_approach_date",
        "miss_ld",
        "is_potentially_hazardous",
    ]
    approaches = listings.selectExpr(
        "*", f"miss_distance_km / {LUNAR_DISTANCE_KM} AS miss_ld"
    )
    approaches = materialize(approaches.select("fetched_date", *output_cols).distinct())
    approaches = approaches.selectExpr("*", "coalesce(miss_ld, double('inf')) AS place")

    # Rank the distinct distances so that large numbers of ties don't skew the window partitions.
    distance_counts = approaches.groupBy("fetched_date", "place").count()
    rank_offsets = with_total_before(
        distance_counts,
        ["fetched_date"],
        ["place"],
        magnitude_slice("place"),
        col("count"),
    )
    ranked = approaches.join(rank_offsets, ["fetched_date", "place"])
    return ranked.selectExpr("fetched_date", "total_before + 1 AS rank", *output_cols)


def to_approach_entries(listings: DataFrame) -> DataFrame:
    """Convert each listing with a non-null approach key to an entry for ``get_latest_approaches``."""
    entries = listings.dropna(subset=APPROACH_KEY).fillna(0.0, _MEASURES)
    return entries.selectExpr(
        "*", "fetched_date AS first_fetched", "fetched_date AS last_fetched"
    )


def get_latest_approaches(entries: DataFrame) -> DataFrame:
    """Deduplicate to one entry per approach, using the values of the first listing in its latest file.

    The merge is order-independent and idempotent.
    """
    fields_sql = ", ".join(
        ["feed_date", "list_place", "name", "is_potentially_hazardous", *_MEASURES]
    )
    first_fetched = expr("min(first_fetched) AS first_fetched")
    per_file = entries.groupBy(*APPROACH_KEY, "last_fetched", "file_id")
    per_file = per_file.agg(expr(f"min(struct({fields_sql})) AS first"), first_fetched)
    latest = per_file.groupBy(APPROACH_KEY).agg(
        expr("max(struct(last_fetched, file_id, first)) AS newest"), first_fetched
    )
    return latest.select(
        *APPROACH_KEY,
        "newest.first.*",
        "first_fetched",
        "newest.last_fetched",
        "newest.file_id",
    )


def approach_week() -> Column:
    """Return the Monday of the approach's week. Unparseable dates fall back to 1970-01-05."""
    day = regexp_substr(
        "close_approach_date", lit(r"^(19|20|21)[0-9]{2}-[0-9]{2}-[0-9]{2}")
    ).try_cast("date")
    return trunc(coalesce(day, expr("DATE '1970-01-05'")), "week")


def to_sightings(listings: DataFrame) -> DataFrame:
    """Project listings with a non-null id to the columns the watchlist needs."""
    return listings.filter("id IS NOT NULL").selectExpr(
        *APPROACH_KEY,
        "if(is_potentially_hazardous, fetched_date, NULL) AS first_flagged",
        "fetched_date AS last_seen",
        "miss_distance_km AS closest_km",
    )


def combined_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate sightings to one row per approach."""
    return sightings.groupBy(APPROACH_KEY).agg(
        *map(expr, _SIGHTING_AGGREGATES), expr("min(closest_km) AS closest_km")
    )


def fullest_entries(entries: DataFrame) -> DataFrame:
    """Merge watchlist entries to one per asteroid. Each column is monotonic, so its min or max is the latest value."""
    agg_exprs = (
        *_SIGHTING_AGGREGATES,
        "max(approaches) AS approaches",
        "min(closest_ld) AS closest_ld",
    )
    return entries.groupBy("id").agg(*map(expr, agg_exprs))


def watchlist(sightings: DataFrame) -> DataFrame:
    """Return the asteroids ever flagged as hazardous, aggregated over all their approaches, flagged or not."""
    asteroids = sightings.groupBy("id").agg(
        *map(expr, _SIGHTING_AGGREGATES),
        expr("count(DISTINCT close_approach_date) AS approaches"),
        expr(f"min(closest_km) / {LUNAR_DISTANCE_KM} AS closest_ld"),
    )
    return asteroids.filter("first_flagged IS NOT NULL")


def nightly_summary(listings: DataFrame) -> DataFrame:
    """Summarize each fetch date: distinct asteroids, those flagged in any listing, and the minimum miss distance."""
    asteroids = listings.groupBy("fetched_date", "id").agg(
        expr("bool_or(is_potentially_hazardous) AS flagged"),
        expr("min(miss_distance_km) AS km"),
    )
    return asteroids.groupBy("fetched_date").agg(
        expr("count(id) AS asteroid_count"),
        expr("count(id) FILTER (WHERE flagged) AS hazardous_count"),
        expr("min(km) AS nearest_asteroid_km"),
    )
