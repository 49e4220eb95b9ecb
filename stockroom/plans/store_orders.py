"""Jobs over the store orders document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.cleaning import clean_customer_addresses, transform_sales_orders
from stockroom.sources.tables import RawTables

TRANSFORMED_COLUMNS = [
    "doc_id", "order_ref", "line_no", "order_date", "ship_date", "ship_mode", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "category", "sub_category", "product_name",
    "sales", "quantity", "discount", "total_amount", "discount_amount", "final_amount",
    "order_year", "order_month", "order_quarter", "ship_year", "ship_month", "ship_quarter",
]


def store_orders_transform(orders: DataFrame) -> DataFrame:
    """Order lines with amounts, day-first dates and date parts; copies stay."""
    return transform_sales_orders(orders).select(*TRANSFORMED_COLUMNS)


def store_orders_transform_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_orders_transform(RawTables(spark, source_dir).store_orders)


def order_address_cleaning(orders: DataFrame) -> DataFrame:
    """Address cleaning of order documents (document id dropped first)."""
    return clean_customer_addresses(orders.drop("doc_id"))


def order_address_cleaning_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_address_cleaning(RawTables(spark, source_dir).store_orders)


def distinct_order_lines(orders: DataFrame) -> DataFrame:
    """Transformed order lines with copies under another doc_id removed."""
    return store_orders_transform(orders).drop("doc_id").dropDuplicates()


def store_orders_region_summary(orders: DataFrame) -> DataFrame:
    """Order lines, units and amounts by region, category and order year."""
    return distinct_order_lines(orders).groupBy("region", "category", "order_year").agg(
        F.count_distinct("order_ref").alias("orders"),
        F.count("*").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("final_amount").alias("final_amount"),
    )


def store_orders_region_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_orders_region_summary(RawTables(spark, source_dir).store_orders)


def shipping_delay_by_region(orders: DataFrame) -> DataFrame:
    """Days from order to shipment by region and ship mode."""
    days = F.datediff(F.to_date("ship_date"), F.to_date("order_date"))
    return distinct_order_lines(orders).groupBy("region", "ship_mode").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("ship_date").isNull()).alias("unshipped"),
        F.avg(days.cast("double")).alias("avg_days"),
        F.max(days).alias("max_days"),
    )


def shipping_delay_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_delay_by_region(RawTables(spark, source_dir).store_orders)
