"""Finding the few rows of a large table that have certain keys, without shuffling the others.

A bitmap of hashed keys is sent to every task and tells of most rows that their key is not
among them. Only the remaining rows, about one in sixteen of the others, are joined to the keys themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 2**15  # in each bitmap that bitmap_construct_agg makes
BITS_PER_KEY = 16
MOST_BITMAPS = 2**14  # 64 MB; with more keys, more rows are joined
# Whether bit _bit of the bitmap _bits is set.
LISTED = """coalesce(floor(CAST(conv(hex(substring(_bits, CAST(floor(_bit / 8) + 1 AS INT), 1)), 16, 10) AS INT)
  / pow(2, _bit % 8)) % 2 = 1, false)"""


def bits_for(keys: str) -> str:
    """SQL text for the bits of all bitmaps together, from that for the number of keys."""
    return f"greatest(least(ceil({keys} * {BITS_PER_KEY} / {BITMAP_BITS}), {MOST_BITMAPS}), 1) * {BITMAP_BITS}"


def likely_rows(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that can have one of ``keys``, and those that surely have none."""
    key = keys.columns[0]
    wanted = F.ceil(keys.select(F.count(F.lit(1))).scalar() * BITS_PER_KEY / BITMAP_BITS)
    bits = F.greatest(F.least(wanted, F.lit(MOST_BITMAPS)), F.lit(1)) * BITMAP_BITS

    def place() -> list[Column]:
        at = F.pmod(F.xxhash64(key), bits)
        return [F.floor(at / BITMAP_BITS).alias("_bitmap"), (at % BITMAP_BITS).alias("_bit")]

    # Dealt by bitmap first, so that each is made in one task and none is sent in parts.
    bitmaps = keys.select(*place()).repartition("_bitmap").groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    listed = F.expr(LISTED)
    placed = rows.select("*", *place()).join(F.broadcast(bitmaps), "_bitmap", "left")
    return placed.where(listed).select(*rows.columns), placed.where(~listed).select(*rows.columns)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is among ``keys``, and all others, those without a key too.

    ``keys`` has one column, named as in ``rows``, and each key once.
    """
    likely, others = likely_rows(rows, keys)
    found, mistaken = (likely.join(keys, keys.columns, how).select(*rows.columns) for how in ("left_semi", "left_anti"))
    return found, others.unionByName(mistaken)
