"""Landing a stream of delivered records unchanged, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.warehouse.sinks import Warehouse


def land_records(stream: DataFrame, warehouse: Warehouse, table: str, available_now: bool = True) -> StreamingQuery:
    """Append every record of a stream to ``table``, repeats included.

    Each micro-batch is a segment with its own number, so one that is written
    again after a stop takes the place of its first attempt.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        warehouse.write_segment(batch, table, base=False, number=batch_id + 1)

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", f"{warehouse.root}/_checkpoints/{table}")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def landed_pages(warehouse: Warehouse, table: str) -> DataFrame:
    """Per delivered page its records, transactions, units and latest arrival."""
    return warehouse.read(table).groupBy("batch_id").agg(
        F.count("*").alias("records"),
        F.count_distinct("transaction_key").alias("transactions"),
        F.sum("quantity").alias("units"),
        F.max("received_at").alias("last_received_at"),
    )
