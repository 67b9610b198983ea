"""Bitmap pre-filter that rules out wide rows with no possible join match, without a shuffle.

Joining documents to a list of ids shuffles every text once the list is too large to broadcast. A bitmap of the ids
has a bounded size regardless of how many there are, and only rows whose bit is set need the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from orbitscreen.runtime import materialize

# The false positive rate is about 1 / BITS_PER_KEY until the bitmap reaches its maximum size of 32 MB.
BITS_PER_KEY = 64
MAX_BITS = 1 << 28


class BitmapFilter:
    """A bitmap of the hashed join keys in a materialized single-column DataFrame."""

    def __init__(self, keys: DataFrame):
        self._bits = min(BITS_PER_KEY * keys.count() + 1, MAX_BITS)
        page, position = self._place(col(keys.columns[0]))
        self._pages = materialize(
            keys.groupBy(page.alias("page")).agg(
                bitmap_construct_agg(position).alias("bits")
            )
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. ``key`` must have the filter's key type."""
        pages, (page, position) = self._pages, self._place(key)
        byte = conv(
            F.hex(substring(pages["bits"], shiftright(position, 3).cast("int") + 1, 1)),
            16,
            10,
        )
        is_set = getbit(byte.cast("int"), (position % 8).cast("int")).eqNullSafe(1)
        joined = df.join(broadcast(pages), page == pages["page"], "left")
        return joined.filter(is_set).select(df["*"]), joined.filter(~is_set).select(
            df["*"]
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        bit = pmod(xxhash64(key), lit(self._bits)) + 1
        return bitmap_bucket_number(bit), bitmap_bit_position(bit)


def bitmap_filtered_join(
    wide_df: DataFrame, narrow_df: DataFrame, key: str
) -> DataFrame:
    """Inner join the distinct rows of ``wide_df`` to ``narrow_df``, dropping most unmatched rows before the shuffle."""
    narrow_df = materialize(narrow_df)
    candidates, _ = BitmapFilter(narrow_df.select(key)).split(wide_df, wide_df[key])
    return candidates.distinct().join(narrow_df, key)
