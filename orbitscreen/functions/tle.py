"""Parsers for the fixed-width fields of a two-line element set (TLE). Malformed fields parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from orbitscreen.functions.utc import DAY_SECONDS, MICROS

LINE_LENGTH = 69

# Standard TLE layout: (line, start position, end position) for each field, 1-based and inclusive.
FIELD_LAYOUT = {
    "satellite_number": (1, 3, 7),
    "classification": (1, 8, 8),
    "epoch": (1, 19, 32),
    "bstar": (1, 54, 61),
    "inclination": (2, 9, 16),
    "ascending_node": (2, 18, 25),
    "eccentricity": (2, 27, 33),
    "perigee_argument": (2, 35, 42),
    "mean_anomaly": (2, 44, 51),
    "mean_motion": (2, 53, 63),
}

# Orbital elements required by the propagator, in argument order.
ELEMENTS = (
    "epoch",
    "bstar",
    "inclination",
    "ascending_node",
    "eccentricity",
    "perigee_argument",
    "mean_anomaly",
    "mean_motion",
)

_FIRST_YEAR = 1957
_EPOCH_DIGITS_PER_DAY = 10**8


def cut(field: str) -> Column:
    """Extract a field's substring from ``raw_line_1`` or ``raw_line_2``; empty past the end of the line."""
    return expr(_field_substring_sql(field))


def parse_element(field: str, text: str | None = None) -> Column:
    """Parse one of ``ELEMENTS`` from the raw lines, or from a column ``text`` holding the extracted substring."""
    parsers = {
        "epoch": _parse_epoch,
        "bstar": _parse_implied_exponent,
        "eccentricity": _parse_implied_decimal,
    }
    return parsers.get(field, plain_decimal)(text or _field_substring_sql(field))


def plain_decimal(text: str) -> Column:
    """Parse an unsigned ``digits.digits`` decimal, the format used for angles and mean motion."""
    return _parse_if_matches(text, r"\d+\.\d+", f"try_cast({text} AS DOUBLE)")


def checksum(text: str) -> Column:
    """Compute the check digit for a line's first 68 characters: the digit sum plus 1 per minus sign, modulo 10."""
    weights = {"-": 1} | {str(digit): digit for digit in range(1, 10)}
    total = " + ".join(
        f"{n} * (octet_length({text}) - octet_length(replace({text}, '{c}')))"
        for c, n in weights.items()
    )
    return expr(f"string(({total}) % 10)")


def _parse_implied_decimal(text: str) -> Column:
    return _parse_if_matches(text, r"\d{7}", f"try_cast({text} AS INT) / 1e7")


def _parse_implied_exponent(text: str) -> Column:
    """Parse TLE exponent notation: ``-12345-4`` means -0.12345e-4, or -12345e-9."""
    mantissa = f"left(trim({text}), length(trim({text})) - 2)"
    exponent = f"try_cast(right(trim({text}), 2) AS INT)"
    return _parse_if_matches(
        text,
        r"[+-]?\d{5}[+-]\d",
        f"try_cast(concat({mantissa}, 'e', {exponent} - 5) AS DOUBLE)",
    )


def _parse_epoch(text: str) -> Column:
    """Parse a ``YYDDD.DDDDDDDD`` epoch. Its resolution is 864 microseconds, so integer arithmetic is exact."""
    year, day, fraction = (
        f"try_cast(substring({text}, {span}) AS INT)"
        for span in ("1, 2", "3, 3", "7, 8")
    )
    year_start = (
        f"unix_date(make_date({_FIRST_YEAR} + pmod({year} - {_FIRST_YEAR}, 100), 1, 1))"
    )
    ticks = f"({year_start} + {day} - 1) * {_EPOCH_DIGITS_PER_DAY}L + {fraction}"
    timestamp = (
        f"timestamp_micros(({ticks}) * {DAY_SECONDS * MICROS // _EPOCH_DIGITS_PER_DAY})"
    )
    return _parse_if_matches(text, r"\d{5}\.\d{8}", timestamp)


def _parse_if_matches(text: str, pattern: str, value_sql: str) -> Column:
    return expr(rf"if({text} RLIKE r'^ *{pattern} *\z', {value_sql}, NULL)")


def _field_substring_sql(field: str) -> str:
    line, start, end = FIELD_LAYOUT[field]
    return f"substring(raw_line_{line}, {start}, {end - start + 1})"
