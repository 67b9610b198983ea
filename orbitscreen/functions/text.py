"""String helpers for catalogue lines and object names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, right, substring_index, translate

# The characters with the Unicode White_Space property, in code point order.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Name suffixes of debris fragments and spent rocket bodies.
DEBRIS_SUFFIXES = (" DEB", " R/B")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so the result is locale-independent."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def is_debris(name: Column | str) -> Column:
    """Return true if the name has a debris or rocket body suffix (ASCII case-insensitive)."""
    return ascii_upper(right(name, lit(4))).isin(*DEBRIS_SUFFIXES)


def family(name: Column | str) -> Column:
    """Extract the constellation or parent object: the uppercased name up to its first hyphen or space."""
    return ascii_upper(substring_index(substring_index(name, "-", 1), " ", 1))
