"""Sales with the customer details that were valid when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.asof import HOT_ROWS, join_valid_version
from stockroom.plans.customers import customer_history
from stockroom.plans.loads import LATEST_TABLE
from stockroom.plans.sales import latest_sale_rows, loaded_sales_from_latest
from stockroom.session import run_folder
from stockroom.sources.tables import RawTables
from stockroom.warehouse.sinks import Warehouse

DETAILS = [
    "version", "first_name", "last_name", "company", "email", "phone", "registration_date", "city", "state", "country", "postal_code",
]


def customer_details_at_sale(sales: DataFrame, history: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per sale with its customer's version of that time.

    ``sales`` are loaded sales, ``history`` the versions of each customer. A
    sale at the very moment of a change has the new details, and one before
    the first version has that version. Without a customer, or with one that
    has no history, the details are null.
    """
    versions = history.select(
        "customer_id", F.when(F.col("version") > 1, F.col("valid_from")).alias("valid_from"), "valid_to", F.struct(*DETAILS).alias("details")
    )
    kept = sales.select("transaction_key", F.col("sale_ts").alias("sale_time"), "store_key", "customer_id", "total_amount")
    found = join_valid_version(kept, versions, ["customer_id"], "sale_time", "details", hot_rows)
    return found.select(*kept.columns, *[f"details.{c}" for c in DETAILS])


def customer_details_at_sale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    latest = warehouse.overwrite(latest_sale_rows(raw.sales_feed), LATEST_TABLE)
    history = warehouse.overwrite(customer_history(raw.customer_docs), "dim_customer_history")
    return customer_details_at_sale(loaded_sales_from_latest(latest), history)
