"""Reading raw tables exported as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockroom.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema.

    The declared schema keeps the scan's ReadSchema to the columns a plan
    uses (column pruning) and lets filters reach the Parquet reader.
    """
    schema = schema or RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_stored_columns(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with its declared types but only the columns its files have.

    Checks for missing columns need this: the declared schema would supply
    such a column as NULL.
    """
    stored = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet").columns
    declared = read_table(spark, source_dir, name)
    return declared.select(*[c for c in declared.columns if c in stored])


class RawTables:
    """The raw sources of one export folder, read on demand."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
