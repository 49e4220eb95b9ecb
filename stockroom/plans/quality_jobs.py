"""Data-quality jobs over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import quality
from stockroom.sources.tables import RawTables, read_stored_columns
from stockroom.warehouse.contracts import constraint_violations

CUSTOMER_REQUIRED = ["customer_id", "email", "phone", "registration_date"]

SALE_RANGES = {"quantity": (1, 100), "unit_price": (0.01, 1000), "discount_rate": (0, 0.5)}

# Raw inputs and the columns their checks and loads need, in this order.
REQUIRED_INPUT_COLUMNS = {
    "product_catalog": ["product_id", "product_name", "category", "base_price"],
    "store_master": ["store_key", "store_name", "city", "state"],
    "sales_feed": ["transaction_key", "product_id", "quantity", "unit_price", "sale_date"],
}

SALES_SUITE_CONFIG = {
    "required_columns": ["transaction_key", "store_key", "product_id", "sale_date"],
    "unique_columns": ["transaction_key"],
    "range_checks": {"quantity": (1, 100)},
}


def null_value_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_null_values(RawTables(spark, source_dir).customer_docs, CUSTOMER_REQUIRED)


def duplicate_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_duplicates(RawTables(spark, source_dir).sales_feed, ["transaction_key"])


def value_range_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_value_ranges(RawTables(spark, source_dir).sales_feed, SALE_RANGES)


def orphan_key_check(pairs: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """One row per (child, parent) reference: orphaned rows of the child."""
    out = None
    for child_table, child, fk, parent_table, parent, pk in pairs:
        part = quality.check_referential_integrity(child, fk, parent, pk).select(
            F.lit(f"{child_table}.{fk}").alias("child"), F.lit(f"{parent_table}.{pk}").alias("parent"), "*"
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphan_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return orphan_key_check(
        [
            ("sales_feed", raw.sales_feed, "store_key", "store_master", raw.store_master, "store_key"),
            ("sales_feed", raw.sales_feed, "product_id", "product_catalog", raw.product_catalog, "product_id"),
            ("stock_moves", raw.stock_moves, "product_id", "product_catalog", raw.product_catalog, "product_id"),
            ("order_details", raw.order_details, "order_id", "shop_orders", raw.shop_orders, "order_id"),
        ]
    )


def required_column_check(spark: SparkSession, frames: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """One row per table: required names absent (case-sensitive), passed.

    Only schemas are read, never values.
    """
    rows = [(name, quality.missing_columns(frames[name], cols)) for name, cols in required.items()]
    return spark.createDataFrame(
        [(name, missing, not missing) for name, missing in rows], "table_name string, missing array<string>, passed boolean"
    )


def required_column_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    # Read with the files' own schemas: a declared schema would hide a missing column.
    frames = {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in REQUIRED_INPUT_COLUMNS}
    return required_column_check(spark, frames, REQUIRED_INPUT_COLUMNS)


def product_quality_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_product_data(read_stored_columns(spark, source_dir, "product_catalog"))


def transaction_quality_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_transaction_data(read_stored_columns(spark, source_dir, "sales_feed"))


def store_quality_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_store_data(read_stored_columns(spark, source_dir, "store_master"))


def quality_suite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.run_all_checks(RawTables(spark, source_dir).sales_feed, SALES_SUITE_CONFIG)


def load_constraint_violations(
    feed: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Raw sale rows checked against the sales fact's constraints."""
    return constraint_violations(
        feed,
        not_null=["transaction_key", "quantity", "unit_price"],
        unique=["transaction_key"],
        lengths={"transaction_key": 50, "payment_method": 50},
        foreign_keys={
            "store_key": (stores, "store_key"),
            "product_id": (products, "product_id"),
            "customer_id": (customers, "customer_id"),
            "promotion_key": (promotions, "promotion_key"),
        },
    )


def load_constraint_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return load_constraint_violations(
        raw.sales_feed, raw.store_master, raw.product_catalog, raw.customer_docs, raw.promotion_list
    )


# ------------------------------------------------------ DuckDB statements

DUPLICATE_KEY_CHECK_SQL = """
WITH per_key AS (SELECT transaction_key, count(*) AS n FROM sales_feed GROUP BY transaction_key)
SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_count,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) * 100.0 / sum(n) AS duplicate_percentage,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS passed
FROM per_key
"""

NULL_VALUE_CHECK_SQL = """
SELECT column_name, null_count, null_count * 100.0 / total AS null_percentage, null_count = 0 AS passed
FROM (
    SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(*) AS total FROM customer_docs
    UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL), count(*) FROM customer_docs
    UNION ALL SELECT 'phone', count(*) FILTER (WHERE phone IS NULL), count(*) FROM customer_docs
    UNION ALL SELECT 'registration_date', count(*) FILTER (WHERE registration_date IS NULL), count(*) FROM customer_docs
)
"""

ORPHAN_KEY_CHECK_SQL = """
WITH pairs AS (
    SELECT 'sales_feed.store_key' AS child, 'store_master.store_key' AS parent,
           count(*) FILTER (WHERE store_key IS NULL OR store_key NOT IN (SELECT store_key FROM store_master WHERE store_key IS NOT NULL)) AS orphaned,
           count(*) AS total FROM sales_feed
    UNION ALL
    SELECT 'sales_feed.product_id', 'product_catalog.product_id',
           count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)),
           count(*) FROM sales_feed
    UNION ALL
    SELECT 'stock_moves.product_id', 'product_catalog.product_id',
           count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)),
           count(*) FROM stock_moves
    UNION ALL
    SELECT 'order_details.order_id', 'shop_orders.order_id',
           count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
           count(*) FROM order_details
)
SELECT child, parent, orphaned AS orphaned_count,
       CASE WHEN total = 0 THEN 0.0 ELSE orphaned * 100.0 / total END AS orphaned_percentage, orphaned = 0 AS passed
FROM pairs
"""
