"""Quality of the sales feed, page by page, kept up as pages arrive.

Each page is summarised once. Besides exact counts a stored row holds a sketch
of all transactions up to its page, from which the number of distinct ones is
read. A new page needs its own rows and the last stored sketch, never an
earlier page. With ``SKETCH_BITS`` the sketch is off by 1.1 % on average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.session import run_folder
from stockroom.sources.tables import RawTables
from stockroom.warehouse.sinks import Warehouse

TABLE = "delivery_quality"
REQUIRED = ["transaction_key", "store_key", "product_id", "sale_date"]
SKETCH_BITS = 13
#: Pages whose running totals are worked out together; totals of whole groups come first.
GROUP_PAGES = 256


def page_summaries(records: DataFrame) -> DataFrame:
    """Exact counts and a sketch of the transactions of each page (``batch_id``)."""
    missing = sum((F.count_if(F.col(c).isNull()) for c in REQUIRED), F.lit(0))
    return records.groupBy("batch_id").agg(
        F.count("*").alias("records"),
        missing.cast("bigint").alias("null_values"),
        F.count_if((F.col("quantity") < 1) | (F.col("quantity") > 100)).alias("outliers"),
        F.hll_sketch_agg("transaction_key", F.lit(SKETCH_BITS)).alias("sketch"),
    )


def _joined(first: str, second: str) -> F.Column:
    """Union of two sketches, either of which may be missing."""
    return F.coalesce(F.hll_union(first, second), F.col(first), F.col(second))


def add_pages(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a row for each page of ``records`` that is newer than the stored ones; returns the whole history."""
    last = None
    if warehouse.exists(TABLE):
        last = warehouse.read(TABLE).orderBy(F.desc("batch_id")).select("batch_id", "records_so_far", F.col("total").alias("stored")).first()
    if last is not None:
        records = records.where(F.col("batch_id") > last["batch_id"])
    pages = warehouse.overwrite(page_summaries(records), f"{TABLE}_pages").withColumn("group", F.floor(F.col("batch_id") / GROUP_PAGES))
    groups = pages.groupBy("group").agg(F.sum("records").alias("n"), F.hll_union_agg("sketch").alias("s"))
    earlier = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"), F.hll_union_agg("s").over(earlier).alias("s"))
    before = before.withColumn("s", F.when(F.col("n") > 0, F.col("s")))
    so_far = Window.partitionBy("group").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    running = pages.withColumns({"own_n": F.sum("records").over(so_far), "own_s": F.hll_union_agg("sketch").over(so_far)})
    running = running.join(before, "group").withColumn("stored", F.lit(last["stored"] if last else None).cast("binary"))
    total = running.withColumn("new", _joined("own_s", "s")).withColumn("total", _joined("new", "stored"))
    added = total.select(
        "batch_id", "records", "null_values", "outliers",
        (F.col("own_n") + F.col("n") + F.lit(last["records_so_far"] if last else 0)).cast("bigint").alias("records_so_far"),
        F.hll_sketch_estimate("total").alias("transactions_so_far"), "total",
    )
    if not pages.isEmpty():
        warehouse.append(added, TABLE)
    return warehouse.read(TABLE, added.schema).drop("total")


def delivery_quality_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    return add_pages(RawTables(spark, source_dir).sales_feed, warehouse)
