"""Exact deduplication of texts with a two-pass Bloom filter.

The first pass hashes every text and counts how often each cell of a Bloom
filter is hit; only cells hit at least twice stay set. The second pass tests
every row against that filter: a row with an unset cell is certainly unique
and goes straight to the result, and only the others shuffle, grouped by
their full SHA-256. The filter costs about two bytes a row up to a fixed
bound; beyond it more unique rows are tested the long way, and the result
stays the same. Everything is a DataFrame operation.

Defined cases: a null text counts as empty, and all empty texts are equal. A
null ``doc_id`` sorts below every other. Of rows that repeat both id and text
exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.bloom import cell_bitmaps, filter_bits, key_cells, maybe_in
from stockroom.session import ensure_checkpoint_dir


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text with only the letters A-Z lower-cased."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256)


def repeat_filter(digests: DataFrame, bits: int) -> DataFrame:
    """Bloom filter of the digests seen at least twice."""
    cells = digests.select(F.explode(F.array(*key_cells(F.col("digest"), bits))).alias("cell"))
    return cell_bitmaps(cells.groupBy("cell").count().where("count > 1"))


def mark_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document, the one of its equal texts that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    the equal texts), ``group_size``, ``kept`` and ``text_sha256``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.unhex(text_digest(F.col(text))).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    bits = filter_bits(rows.count())
    tested = maybe_in(rows, "digest", repeat_filter(rows, bits), bits, "maybe_repeated")
    unique = tested.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    suspects = tested.where("maybe_repeated")
    groups = suspects.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size")
    )
    compared = suspects.join(groups, "digest").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "digest"
    )
    return unique.union(compared).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without copies, with all their columns.

    Of equal texts the row with the largest id stays. Possibly repeated rows
    are reduced to one row per text before they leave their task.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    digests = documents.select(F.unhex(text_digest(F.col(text))).alias("digest")).checkpoint()
    bits = filter_bits(digests.count())
    rows = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"),
        F.col(doc_id).alias("id"),
        F.unhex(text_digest(F.col(text))).alias("digest"),
    )
    tested = maybe_in(rows, "digest", repeat_filter(digests, bits), bits, "maybe_repeated")
    unique = tested.where(~F.col("maybe_repeated")).select("document")
    first_of_each = (
        tested.where("maybe_repeated")
        .groupBy("digest")
        .agg(F.max_by("document", F.struct(F.col("id").isNotNull(), "id")).alias("document"))
        .select("document")
    )
    return unique.union(first_of_each).select("document.*")


def exact_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents of the folder repeat another one's text, and which of them stay."""
    return mark_copies(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
