"""Bloom filters as small tables of bitmaps, built and tested with DataFrame functions.

A filter costs about two bytes a key up to a fixed size, so it can always be
broadcast. Beyond that size more rows pass it by chance; whatever passes is
compared in full afterwards, so results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one row of the filter table, fixed by Spark's bitmap functions.
ROW_BITS = 32768
#: Filter bits per key, and the most bits a broadcast filter may have (16 MB).
BITS_PER_KEY = 16
MOST_BITS = 2**27
#: Seeds of the filter's hash functions.
SEEDS = (11, 47)


def filter_bits(keys: int) -> int:
    """Size of a filter for a number of keys."""
    wanted = max(ROW_BITS, keys * BITS_PER_KEY)
    return min(MOST_BITS, 1 << (wanted - 1).bit_length())


def key_cells(key: Column, bits: int) -> list[Column]:
    """The filter's cells that belong to a key."""
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) for seed in SEEDS]


def cell_bitmaps(cells: DataFrame) -> DataFrame:
    """The filter with the given cells set: (``bucket``, ``bitmap``) rows."""
    return cells.groupBy(F.floor(F.col("cell") / ROW_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(F.pmod("cell", F.lit(ROW_BITS))).alias("bitmap")
    )


def maybe_in(rows: DataFrame, key: str, seen: DataFrame, bits: int, found: str) -> DataFrame:
    """``rows`` plus a boolean column ``found``: false only where the filter ``seen`` lacks the key."""
    for k, cell in enumerate(key_cells(F.col(key), bits)):
        part = F.broadcast(seen.select(F.col("bucket").alias(f"bucket_{k}"), F.col("bitmap").alias(f"bitmap_{k}")))
        rows = rows.join(part, F.floor(cell / ROW_BITS) == F.col(f"bucket_{k}"), "left")
        position = F.pmod(cell, F.lit(ROW_BITS))
        byte = F.conv(F.hex(F.substring(F.col(f"bitmap_{k}"), F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
        bit = F.getbit(byte.cast("bigint"), F.pmod(position, F.lit(8)).cast("int"))
        rows = rows.withColumn(f"hit_{k}", F.coalesce(bit == 1, F.lit(False))).drop(f"bucket_{k}", f"bitmap_{k}")
    hits = [F.col(f"hit_{k}") for k in range(len(SEEDS))]
    return rows.withColumn(found, hits[0] & hits[1]).drop("hit_0", "hit_1")
