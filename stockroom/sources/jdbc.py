"""Relational sources over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a query (or scan a table) on a relational database.

    With ``partition_column`` and bounds the table is read by parallel range
    queries, one per partition; filters and column selections applied to the
    result are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        if partition_column:
            reader = reader.option("dbtable", f"({query}) AS q")
        else:
            return reader.option("query", query).load()
    elif table is not None:
        reader = reader.option("dbtable", table)
    else:
        raise ValueError("give a query or a table")
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def write_sql(df: DataFrame, url: str, table: str, mode: str = "append", properties: Mapping[str, str] | None = None, batch_size: int = 1000) -> None:
    """Insert rows into a database table in batches (``batchsize`` rows)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
