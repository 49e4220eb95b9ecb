"""Streaming jobs: micro-batch sizes and restarts do not change results."""

import datetime as dt

from pyspark.sql import functions as F
from stockroom.schemas import SALES_FEED, STOCK_MOVES
from stockroom.sources.tables import RawTables
from stockroom.streaming import revenue_stream, stock_stream
from stockroom.warehouse.sinks import Warehouse

FIXED = ["transaction_key", "date_id", "time_id", "store_key", "store_id", "product_id", "customer_id", "promotion_id",
         "quantity", "unit_price", "discount_amount", "net_amount", "tax_amount", "total_amount", "payment_method"]


def _pages(df, folder):
    """Write one Parquet file per page (batch_id) under ``folder``."""
    for (batch,) in sorted(df.select("batch_id").distinct().collect()):
        df.where(F.col("batch_id") == batch).coalesce(1).write.parquet(f"{folder}/page={batch:09d}")


def test_stock_stream_matches_batch_aggregate(spark, tmp_path, sf0001):
    moves = RawTables(spark, sf0001).stock_moves
    folder = str(tmp_path / "moves")
    moves.repartition(5).write.parquet(folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    stream = spark.readStream.schema(STOCK_MOVES).option("maxFilesPerTrigger", 1).parquet(folder)
    stock_stream.start_stock_balance(stream, wh, str(tmp_path / "ckpt")).awaitTermination()
    got = sorted(tuple(r) for r in stock_stream.current_stock(wh).collect())
    assert got == sorted(tuple(r) for r in stock_stream.stock_balance(moves).collect())


def test_daily_revenue_counts_first_arrival_and_late_rows(spark, tmp_path):
    t = dt.datetime(2024, 3, 1, 10, 0)
    rows = [
        # A first arrives on time; a later correction is ignored.
        ("A", 1, "2024-03-01 09:00:00", "S1", 1, None, None, 2, 1.5, 0.0, 0.0, "Cash", t),
        ("A", 2, "2024-03-01 09:00:00", "S1", 1, None, None, 9, 1.5, 0.0, 0.0, "Cash", t + dt.timedelta(days=1)),
        # B first arrives more than 48 hours after its day ends: late.
        ("B", 3, "2024-03-01 11:00:00", "S1", 1, None, None, 1, 2.0, 0.0, 0.0, "Cash", t + dt.timedelta(days=4)),
        # C is unusable (no price) and never counts.
        ("C", 1, "2024-03-01 12:00:00", "S1", 1, None, None, 1, None, 0.0, 0.0, "Cash", t),
    ]
    folder = str(tmp_path / "feed")
    spark.createDataFrame(rows, SALES_FEED).repartition(2).write.parquet(folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    stream = spark.readStream.schema(SALES_FEED).option("maxFilesPerTrigger", 1).parquet(folder)
    revenue_stream.start_daily_revenue(stream, wh, str(tmp_path / "ckpt")).awaitTermination()
    out = [tuple(r) for r in revenue_stream.daily_revenue(wh).collect()]
    from decimal import Decimal

    assert out == [("S1", dt.date(2024, 3, 1), 1, Decimal("3.00"), 1)]
