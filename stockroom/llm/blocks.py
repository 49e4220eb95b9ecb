"""Comparing all members of a bucket with each other, in blocks of bounded size.

A bucket with many members is cut into blocks by a hash, and each pair of
blocks is compared in a task group of its own. No group holds more than about
two blocks, so one very large bucket spreads over the cluster instead of
landing in one task. Comparisons return sums and a link to one neighbour per
member, never all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, bucket: list[str], member: str, size: int) -> DataFrame:
    """Rows of ``members`` in buckets of two or more, once per pair of blocks they take part in.

    Adds ``block`` (the member's own), ``low`` and ``high`` (the pair). Group
    by ``bucket`` and the pair to compare: within a block where they are
    equal, else only across the two blocks.
    """
    counts = members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_members")).where("_members > 1")
    cut = members.join(counts, bucket).withColumn("_blocks", F.ceil(F.col("_members") / size).cast("int"))
    cut = cut.withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    paired = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (
        paired.withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_members", "_blocks", "_other")
    )


def across(linked: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Keep the links that belong to this pair of blocks, without links to oneself."""
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    return linked


def nearest_roots(linked: np.ndarray) -> np.ndarray:
    """For each member, the first member that its links reach within the group."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] >= 0:
            continue
        reached = np.zeros(len(linked), dtype=bool)
        fresh = np.zeros(len(linked), dtype=bool)
        fresh[start] = True
        while fresh.any():
            reached |= fresh
            fresh = linked[fresh].any(axis=0) & ~reached
        root[reached] = start
    return root
