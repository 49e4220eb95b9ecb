"""Fact tables stored by month and bucketed by a key.

Such a table is an ordinary partitioned and bucketed table of the session's
catalog. A query for one month reads that month's files only, two tables with
the same buckets join on the bucket key without a shuffle, and replacing some
months leaves the files of the others alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The partition column: year and month as one number, such as 202411.
MONTH = "month"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def month_of(date_id: str) -> F.Column:
    """Month of a ``yyyymmdd`` number."""
    return F.floor(F.col(date_id) / 100).cast("int")


class MonthlyTable:
    """A catalog table with one folder per month and ``buckets`` files of each in order of ``bucket_by``."""

    def __init__(self, spark: SparkSession, name: str, bucket_by: str, buckets: int | None = None):
        self.spark, self.name, self.bucket_by = spark, name, bucket_by
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def create(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which bring their ``month`` along, as a new table; a row without a month fails the load."""
        month = F.coalesce(MONTH, F.raise_error(F.lit(f"a row of {self.name} has no month"))).cast("int")
        placed = self._arranged(rows.withColumn(MONTH, month))
        placed.write.partitionBy(MONTH).bucketBy(self.buckets, self.bucket_by).sortBy(self.bucket_by).saveAsTable(self.name)
        return self.read()

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # One task writes a bucket of all months, so a month has few files.
        return rows.repartition(self.buckets, self.bucket_by)

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of some months, which then are the only ones read."""
        rows = self.spark.table(self.name)
        return rows if months is None else rows.where(F.col(MONTH).isin(list(months)))

    def replace(self, months: Sequence[int], rows: DataFrame) -> None:
        """Make ``rows`` all that the table holds in ``months``; they bring their ``month`` along.

        ``rows`` must not read this table: pass a checkpoint or another table.
        """
        columns = self.spark.table(self.name).columns
        kept = {r[0] for r in rows.select(MONTH).distinct().collect()}
        if not kept <= set(months):
            raise ValueError(f"rows of other months: {sorted(kept - set(months))}")
        if kept:
            mode = self.spark.conf.get(OVERWRITE_MODE)
            self.spark.conf.set(OVERWRITE_MODE, "dynamic")  # only the months in ``rows``; insertInto takes no such option
            try:
                self._arranged(rows.select(*columns)).write.insertInto(self.name, overwrite=True)
            finally:
                self.spark.conf.set(OVERWRITE_MODE, mode)
        for month in set(months) - kept:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({MONTH} = {int(month)})")

    def merge(self, changed: DataFrame, key: str) -> list[int]:
        """Put each changed row in place of the stored one with its key; returns the months that were written.

        ``changed`` has the table's columns and ``old_month``, where the stored
        row lies (null if there is none); a null ``month`` removes it. Months
        without a changed row keep their files. ``changed`` must not read this
        table: pass a checkpoint.
        """
        months = changed.select(F.explode(F.array("old_month", MONTH)).alias("m")).where("m IS NOT NULL").distinct()
        written = sorted(r[0] for r in months.collect())
        if written:
            kept = self.read(written).join(changed.select(key), key, "left_anti")
            put = changed.where(F.col(MONTH).isNotNull()).select(*kept.columns)
            self.replace(written, kept.unionByName(put).checkpoint())
        return written
