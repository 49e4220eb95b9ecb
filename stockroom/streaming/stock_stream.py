"""Running on-hand stock per store and product from the movement stream.

A streaming aggregation in update mode keeps one state row per store and
product (bounded by the catalog and the store list, not by the number of
movements). Every micro-batch's updated rows are written by
``foreachBatch`` as a segment numbered by the micro-batch id, so replays
after a restart rewrite instead of duplicating; the current-stock table is
the latest update of each key. Sums and counts are order-independent, so
the result does not depend on arrival order or micro-batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.dedup import latest_per_key
from stockroom.streaming.sales_stream import read_table_stream
from stockroom.warehouse.sinks import Warehouse

UPDATES_TABLE = "current_stock_updates"
KEY = ["store_key", "product_id"]


def signed_quantity() -> F.Column:
    """+quantity for purchases, -quantity for sales and waste, 0 otherwise."""
    t = F.col("transaction_type")
    return F.when(t == 1, F.col("quantity")).when(t.isin(2, 4), -F.col("quantity")).otherwise(F.lit(0))


def stock_balance(moves: DataFrame) -> DataFrame:
    """On-hand stock, move count and last move per store and product."""
    return moves.groupBy(*KEY).agg(
        F.sum(signed_quantity()).cast("bigint").alias("on_hand"),
        F.count("*").alias("moves"),
        F.max("created_at").alias("last_move_at"),
    )


def start_stock_balance(stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def write_updates(batch: DataFrame, batch_id: int) -> None:
        warehouse.write_segment(batch.withColumn("_epoch", F.lit(batch_id)), UPDATES_TABLE, base=False, number=batch_id + 1, tag="epoch")

    writer = (
        stock_balance(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_stock(warehouse: Warehouse) -> DataFrame:
    """Store the current-stock table, the latest update of each store and product, and return it."""
    updates = warehouse.read(UPDATES_TABLE)
    latest = latest_per_key(updates, KEY, ["_epoch"]).select(*KEY, "on_hand", "moves", "last_move_at")
    return warehouse.overwrite(latest, "current_stock")


def stock_stream_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.session import run_folder

    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    stream = read_table_stream(spark, source_dir, "stock_moves")
    start_stock_balance(stream, warehouse, f"{warehouse.root}/_checkpoints/stock_stream").awaitTermination()
    return current_stock(warehouse)
