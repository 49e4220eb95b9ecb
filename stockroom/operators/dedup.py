"""Deduplication and version resolution.

All of these are single hash- or sort-aggregations with a map-side partial
step, so a key that holds a large share of the rows is collapsed on the map
side before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULLs compare equal)."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest).

    Remaining columns break exact ties, so the choice never depends on row
    order or partitioning. It is the maximum of a struct per key, so each task
    sends at most one row per key through the shuffle, however often a key
    occurs.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = F.max(F.struct(*order, *rest)).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*[c if c in keys else F.col(f"_v.{c}").alias(c) for c in df.columns])


def first_distinct_row(df: DataFrame, key: str) -> DataFrame:
    """One reference row per key: of its distinct rows, the first when
    compared column by column in table order, NULL first.

    The minimum of the whole-row struct is exactly that row, and duplicates
    do not change a minimum, so no separate distinct step is needed.
    """
    cols = df.columns
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def smallest_values(df: DataFrame, key: str) -> DataFrame:
    """One row per key with the smallest value of every other column."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.min(c).alias(c) for c in others])
