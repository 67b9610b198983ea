"""Strict JSON parsing and ingestion audit metrics for downloaded files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    md5,
    regexp_replace,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "fault",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_strict_json(body_col: str, value_type: str) -> Column:
    """Parse the body into a single-element array, or null unless it is exactly one JSON value of ``value_type``.

    Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are accepted as numbers; other spellings are rejected.

    By itself ``from_json`` ignores trailing text, returns partial results for corrupt input and accepts an object
    in place of an array. Wrapping the body in an envelope that must close properly makes each of these an error.
    The envelope's keys use the body's own hash, which the body can't contain, so it can't close the envelope or
    inject another.
    """
    digest = md5(body_col)
    envelope = concat(
        lit('{"sealed":{"<'),
        digest,
        lit('":'),
        body_col,
        lit(',">'),
        digest,
        lit('":null}}'),
    )
    parsed = from_json(
        envelope,
        f"sealed MAP<STRING, {value_type}>, fault STRING",
        _STRICT_JSON_OPTIONS,
    )
    expected_keys = array(concat(lit("<"), digest), concat(lit(">"), digest))
    # Bind the result to a lambda variable so the body is parsed once, however often its fields are referenced.
    valid_docs = F.filter(
        array(parsed),
        lambda doc: doc["fault"].isNull() & (map_keys(doc["sealed"]) == expected_keys),
    )
    return when(
        ~_has_invalid_infinity_literal(col(body_col)),
        F.slice(map_values(get(valid_docs, 0)["sealed"]), 1, 1),
    )


def _has_invalid_infinity_literal(body: Column) -> Column:
    """Check for ``INF`` or ``+Infinity`` outside string literals, which Spark's parser would otherwise accept."""
    contains_token = body.contains("INF") | body.contains("+Infinity")
    return contains_token & regexp_replace(body, _JSON_STRING_PATTERN, "").rlike(
        r"INF|\+Infinity"
    )


def with_document(files: DataFrame, value_type: str) -> DataFrame:
    """Add each file's parsed ``document``, null if the body is missing, malformed or of another type.

    Using a generator expression stops predicate pushdown from duplicating the parse in downstream filters.
    """
    return files.select(
        "*", explode_outer(parse_strict_json("body", value_type)).alias("document")
    )


def status(is_ok: Column) -> Column:
    """Classify a body as ``ok``, ``missing``, ``malformed`` or ``wrong_shape``. Only invalid bodies are re-parsed."""
    return (
        when(is_ok, "ok")
        .when(expr("body IS NULL OR body = ''"), "missing")
        .when(parse_strict_json("body", "STRING").isNull(), "malformed")
        .otherwise("wrong_shape")
    )


def build_audit_rows(
    documents: DataFrame, feed: str, incomplete_entries: str
) -> DataFrame:
    """Project a feed's parsed files onto the shared audit schema. ``incomplete_entries`` is an SQL expression."""
    return documents.selectExpr(
        f"'{feed}' AS feed",
        "file_id",
        "fetched_date",
        "status",
        "entries",
        f"coalesce({incomplete_entries}, 0L) AS incomplete_entries",
        "bad_body",
    )


def count_feed_ingests(files_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count files, empty files and records for every feed, on each run date when any feed delivered a file.

    Each input has one row per file, with two columns: its date and its record count.
    """
    tagged_dfs = (
        files.toDF("run_date", "n").withColumn("feed", lit(feed))
        for feed, files in files_by_feed.items()
    )
    feed_aggs = ", ".join(
        f"""struct('{feed}' AS feed, count_if(feed = '{feed}') AS files,
            count_if(feed = '{feed}' AND n = 0) AS empty_files, sum(if(feed = '{feed}', n, 0)) AS records)"""
        for feed in files_by_feed
    )
    nightly_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("run_date")
        .agg(expr(f"array({feed_aggs}) AS feeds"))
    )
    return nightly_counts.selectExpr("run_date", "inline(feeds)")
