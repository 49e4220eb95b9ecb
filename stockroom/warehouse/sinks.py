"""Warehouse tables stored as Parquet segments on shared storage.

A table is a folder of *segments*. Every write adds one new segment folder
and never rewrites a folder that the same plan reads. A segment counts only
once Spark's job commit has written its ``_SUCCESS`` marker, so a failed or
stopped write is never visible. A *base* segment replaces everything before
it (overwrite, merge); a *delta* segment adds rows (append). Reading a table
unions its latest base with the deltas after it.

Plain Parquet gives no multi-writer transactions: one writer per table is
assumed, and every load validates before it writes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_MODES = ("append", "overwrite", "errorifexists", "ignore")


@dataclass(frozen=True)
class Segment:
    number: int
    base: bool
    path: str
    tag: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class Warehouse:
    """Tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ layout

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def segments(self, table: str) -> list[Segment]:
        """Committed segments of a table, oldest first."""
        fs, folder = _fs(self.spark, self.path(table))
        if not fs.exists(folder):
            return []
        found = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if not status.isDirectory() or not name.startswith("seg-"):
                continue
            parts = name.split("-")
            if len(parts) < 3:
                continue
            marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not fs.exists(marker):
                continue
            found.append(Segment(int(parts[1]), parts[2] == "base", status.getPath().toString(), "-".join(parts[3:])))
        return sorted(found, key=lambda s: s.number)

    def live_segments(self, table: str) -> list[Segment]:
        segs = self.segments(table)
        bases = [i for i, s in enumerate(segs) if s.base]
        return segs[bases[-1]:] if bases else segs

    def exists(self, table: str) -> bool:
        return bool(self.segments(table))

    # ------------------------------------------------------------- reads

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Current rows of a table; an empty frame of ``schema`` if absent."""
        live = self.live_segments(table)
        if not live:
            if schema is None:
                raise FileNotFoundError(f"table {table} has no committed segment under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[s.path for s in live])

    # ------------------------------------------------------------ writes

    def write_segment(self, df: DataFrame, table: str, base: bool, number: int | None = None, tag: str = "") -> Segment:
        """Write ``df`` as one segment. Writing the same ``number`` again
        replaces that segment (used for idempotent retries)."""
        if number is None:
            existing = self.segments(table)
            number = (existing[-1].number + 1) if existing else 1
        name = f"seg-{number:012d}-{'base' if base else 'delta'}" + (f"-{tag}" if tag else "")
        path = f"{self.path(table)}/{name}"
        df.write.mode("overwrite").parquet(path)
        return Segment(number, base, path, tag)

    def remove(self, segment: Segment) -> None:
        """Delete a segment that the caller has written and no longer needs."""
        fs, path = _fs(self.spark, segment.path)
        fs.delete(path, True)

    def write(self, df: DataFrame, table: str, mode: str = "append") -> DataFrame:
        """Write with ``append``, ``overwrite``, ``errorifexists`` or ``ignore``."""
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}")
        present = self.exists(table)
        if mode == "errorifexists" and present:
            raise FileExistsError(f"table {table} already exists")
        if mode == "ignore" and present:
            return self.read(table)
        seg = self.write_segment(df, table, base=(mode == "overwrite" or not present))
        return self.spark.read.parquet(seg.path)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Append rows; returns exactly the rows written."""
        return self.write(df, table, "append")

    def overwrite(self, df: DataFrame, table: str) -> DataFrame:
        """Replace the table's rows; returns the rows written."""
        return self.write(df, table, "overwrite")

    def append_new_keys(self, df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
        """Append only rows whose key is not stored yet (a rerun adds nothing).

        The stored keys are read once and anti-joined; returns the new rows.
        """
        if self.exists(table):
            stored = self.read(table).select(*key).distinct()
            df = df.join(stored, list(key), "left_anti")
        return self.write(df, table, "append")

    def merge_latest(
        self,
        incoming: DataFrame,
        table: str,
        key: Sequence[str],
        version: str,
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert by ``key``: a row replaces the stored one when its
        ``version`` is greater. Writes a new base segment of the merged rows.

        The result does not depend on how the incoming rows are split over
        merges, or their order.
        """
        from stockroom.operators.dedup import latest_per_key

        if self.exists(table):
            combined = self.read(table).unionByName(incoming)
        else:
            combined = incoming
        merged = latest_per_key(combined, key, [version])
        seg = self.write_segment(merged, table, base=True)
        current = self.spark.read.parquet(seg.path)
        return finish(current) if finish else current

    def max_value(self, table: str, column: str, default: int = 0) -> int:
        """Largest value of a numeric column, ``default`` if none."""
        if not self.exists(table):
            return default
        value = self.read(table).agg(F.max(column)).first()[0]
        return default if value is None else int(value)
