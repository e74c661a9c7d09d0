"""A fixed-size bitmap of key hashes: a cheap "surely not in the set" test for any number of rows.

The bitmap never exceeds ``BITS`` bits however large the data, so it is safe to
broadcast.  A row it lets through may still be absent from the set (callers decide
exactly afterwards); a row it turns away is absent for certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def key_bitmap(keys: DataFrame, key: str) -> DataFrame:
    """One row per part of the bitmap in which some key falls."""
    slot = _slot(F.col(key))
    return (
        keys.groupBy(F.bitmap_bucket_number(slot).alias("_part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    )


def may_hold(rows: DataFrame, key: Column, bitmap: DataFrame, keep: bool = True) -> DataFrame:
    """The rows whose key may be in the bitmap's set, or with ``keep=False`` those surely outside it."""
    slot = _slot(key)
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bitmap["_bits"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = (bitmap["_part"] == F.bitmap_bucket_number(slot)) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bitmap), hit, "left_semi" if keep else "left_anti")
