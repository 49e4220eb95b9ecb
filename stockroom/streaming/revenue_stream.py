"""Streaming daily revenue per store, by sale time, with late-record handling.

Only the first arrival of each transaction counts (least received_at, then
batch_id). A counted record is *late* when it arrives more than 48 hours
after its sale day ends; late records add only to ``late_rows``.

A day closes when 48 hours have passed since its end. Open days keep their
arrivals. Of a closed day only totals stay, and a fingerprint of each counted
transaction, so that a correction is still recognised at any age and adds
nothing. A sale that first arrives after its day has closed adds to the day's
totals. Pages may overtake each other by up to ``OVERTAKING``, for which days
stay open longer.

A micro-batch writes its results under its own number, the open arrivals last;
results without them don't count. A replayed micro-batch starts from the state
before it and writes the same again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions import dates, money
from stockroom.session import ensure_checkpoint_dir
from stockroom.streaming.sales_stream import read_table_stream
from stockroom.warehouse.sinks import Segment, Warehouse

OPEN_TABLE = "store_daily_revenue_open"
CLOSED_TABLE = "store_daily_revenue_closed"
COUNTED_TABLE = "store_daily_revenue_counted"

ARRIVALS_SCHEMA = "transaction_key string, recv_us bigint, batch_id bigint, store_key string, sale_day date, late boolean, cents bigint"
CLOSED_SCHEMA = "store_key string, sale_day date, transactions bigint, cents bigint, late_rows bigint"

CLOSES_AFTER = dt.timedelta(hours=48)
OVERTAKING = dt.timedelta(days=7)


def counted_records(feed: DataFrame) -> DataFrame:
    """Feed rows that can count: a real sale time and a quantity and price,
    with their day, lateness and revenue in cents (rounded per record)."""
    sale_ts = dates.strict_timestamp("sale_date")
    valid = feed.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()).withColumn("sale_ts", sale_ts)
    valid = valid.where(F.col("sale_ts").isNotNull())
    cents = money.to_cents(
        F.col("quantity").cast(money.QUANTITY_TYPE) * money.printed_decimal("unit_price"), "decimal(20,2)"
    ) * 100
    return valid.select(
        "transaction_key",
        _microseconds("received_at").alias("recv_us"),
        "batch_id",
        "store_key",
        F.to_date("sale_ts").alias("sale_day"),
        (_microseconds("received_at") > _closing_time(F.to_date("sale_ts"))).alias("late"),
        cents.cast("bigint").alias("cents"),
    )


def _microseconds(at: str | F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), at)


def _closing_time(day: F.Column) -> F.Column:
    """When a sale day closes, in microseconds."""
    return _microseconds(F.date_add(day, 1).cast("timestamp_ntz")) + CLOSES_AFTER // dt.timedelta(microseconds=1)


def first_arrivals(records: DataFrame) -> DataFrame:
    """The earliest record of each transaction (received_at, then batch_id)."""
    record = F.struct("recv_us", "batch_id", "store_key", "sale_day", "late", "cents")
    return records.groupBy("transaction_key").agg(F.min(record).alias("first")).select("transaction_key", "first.*")


def day_totals(arrivals: DataFrame) -> DataFrame:
    """On-time transactions, their revenue in cents, and late rows per store and day."""
    on_time = ~F.col("late")
    return arrivals.groupBy("store_key", "sale_day").agg(
        F.count_if(on_time).alias("transactions"),
        F.coalesce(F.sum(F.when(on_time, F.col("cents"))), F.lit(0)).alias("cents"),
        F.count_if("late").alias("late_rows"),
    )


def fingerprint() -> list[F.Column]:
    """96 bits that stand for a transaction of a closed day."""
    return [F.xxhash64("transaction_key").alias("long_hash"), F.hash("transaction_key").alias("short_hash")]


class RevenueState:
    """What the stream has counted so far, in tables of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.superseded: list[Segment] = []

    def read(self, table: str, schema: str, before: int) -> DataFrame:
        """Rows that micro-batches numbered below ``before`` wrote."""
        paths = [s.path for s in self.warehouse.segments(table) if s.number < before]
        spark = self.warehouse.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def open_arrivals(self, before: int) -> tuple[DataFrame, int, int]:
        """Arrivals of open days, the number of the micro-batch that left them, and the latest arrival time by then."""
        found = [s for s in self.warehouse.segments(OPEN_TABLE) if s.number < before]
        if not found:
            return self.warehouse.spark.createDataFrame([], ARRIVALS_SCHEMA), 0, 0
        return self.warehouse.spark.read.schema(ARRIVALS_SCHEMA).parquet(found[-1].path), found[-1].number, int(found[-1].tag)

    def add(self, batch: DataFrame, number: int) -> None:
        """Count a micro-batch and close the days whose time has come."""
        still_open, _, latest = self.open_arrivals(number)
        arrived = batch.checkpoint()
        latest = max(latest, arrived.agg(F.max("recv_us")).first()[0] or 0)
        counted = self.read(COUNTED_TABLE, "long_hash bigint, short_hash int", number)
        fresh = arrived.select("*", *fingerprint()).join(counted, ["long_hash", "short_hash"], "left_anti").select(*arrived.columns)
        arrivals = first_arrivals(still_open.unionByName(fresh)).checkpoint()
        closed = _closing_time(F.col("sale_day")) + OVERTAKING // dt.timedelta(microseconds=1) <= latest
        done = arrivals.where(closed)
        self.warehouse.write_segment(done.select(*fingerprint()), COUNTED_TABLE, base=False, number=number)
        self.warehouse.write_segment(day_totals(done), CLOSED_TABLE, base=False, number=number)
        # Written last: it makes the micro-batch count.
        self.superseded.append(self.warehouse.write_segment(arrivals.where(~closed), OPEN_TABLE, base=True, number=number, tag=str(latest)))
        # A replay needs the state before the last micro-batch; older ones that this run wrote can go.
        while len(self.superseded) > 2:
            self.warehouse.remove(self.superseded.pop(0))

    def totals(self) -> DataFrame:
        still_open, number, _ = self.open_arrivals(before=1 << 62)
        return day_totals(still_open).unionByName(self.read(CLOSED_TABLE, CLOSED_SCHEMA, number + 1))


def start_daily_revenue(stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    state = RevenueState(warehouse)
    ensure_checkpoint_dir(warehouse.spark)
    writer = counted_records(stream).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: state.add(batch, batch_id + 1))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Per store and sale day: on-time transactions, revenue and late rows."""
    return RevenueState(warehouse).totals().groupBy("store_key", "sale_day").agg(
        F.sum("transactions").alias("transactions"),
        (F.sum("cents").cast("decimal(22,0)") / 100).cast(money.SUM_TYPE).alias("revenue"),
        F.sum("late_rows").alias("late_rows"),
    )


def store_daily_revenue_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.session import run_folder

    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    stream = read_table_stream(spark, source_dir, "sales_feed")
    start_daily_revenue(stream, warehouse, f"{warehouse.root}/_checkpoints/daily_revenue").awaitTermination()
    return daily_revenue(warehouse)
