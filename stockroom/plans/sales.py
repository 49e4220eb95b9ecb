"""The sales fact: version resolution, quarantine, amounts and lookups.

Every sales report starts from the *loaded sales*: the sales feed resolved to
the latest version of each transaction, minus the quarantined rows, with
exact amounts in cents. The plan is one aggregation on ``transaction_key``
(with a map-side partial step, which also absorbs retried deliveries that
arrive in the same page) followed by narrow projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import dates, money
from stockroom.operators.dedup import first_distinct_row, latest_per_key
from stockroom.operators.keys import dense_ids, unique_ids

VERSION_ORDER = ["received_at", "batch_id"]

QUARANTINE_REASONS = ["missing_quantity", "missing_unit_price", "bad_sale_date"]

FACT_SALES_COLUMNS = [
    "transaction_key",
    "sales_id",
    "date_id",
    "time_id",
    "store_key",
    "store_id",
    "product_id",
    "customer_id",
    "promotion_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "net_amount",
    "tax_amount",
    "total_amount",
    "payment_method",
    "created_timestamp",
]


def latest_sale_rows(feed: DataFrame) -> DataFrame:
    """One row per transaction_key: latest received_at, then highest batch_id."""
    return latest_per_key(feed, ["transaction_key"], VERSION_ORDER)


def with_quarantine_reasons(latest: DataFrame) -> DataFrame:
    """Add ``sale_ts`` (NULL unless valid) and the array of failed rules."""
    reasons = F.filter(
        F.array(
            F.when(F.col("quantity").isNull(), F.lit("missing_quantity")),
            F.when(F.col("unit_price").isNull(), F.lit("missing_unit_price")),
            F.when(~dates.is_strict_timestamp("sale_date"), F.lit("bad_sale_date")),
        ),
        lambda r: r.isNotNull(),
    )
    return latest.withColumn("sale_ts", dates.strict_timestamp("sale_date")).withColumn("_reasons", reasons)


def usable_sales(latest: DataFrame) -> DataFrame:
    """The versions that no quarantine rule rejects, with their ``sale_ts``."""
    dated = latest.withColumn("sale_ts", dates.strict_timestamp("sale_date"))
    return dated.where("quantity IS NOT NULL AND unit_price IS NOT NULL AND sale_ts IS NOT NULL")


def loaded_sales_from_latest(latest: DataFrame) -> DataFrame:
    """Loaded sales from already resolved versions (one row per key)."""
    checked = usable_sales(latest)
    amounts = money.sale_amounts("quantity", "unit_price", "discount_rate")
    return checked.select(
        "transaction_key",
        "batch_id",
        "received_at",
        "sale_ts",
        F.to_date("sale_ts").alias("sale_day"),
        dates.date_id("sale_ts").alias("date_id"),
        (F.hour("sale_ts") + 1).cast("bigint").alias("time_id"),
        "store_key",
        "product_id",
        "customer_id",
        "promotion_key",
        F.col("quantity").cast("int").alias("quantity"),
        money.to_cents(money.printed_decimal("unit_price")).alias("unit_price"),
        amounts["discount_amount"].alias("discount_amount"),
        amounts["net_amount"].alias("net_amount"),
        money.to_cents(money.printed_decimal("tax_amount")).alias("tax_amount"),
        amounts["total_amount"].alias("total_amount"),
        "payment_method",
    )


def loaded_sales(feed: DataFrame) -> DataFrame:
    """The sales a fact load keeps, with exact amounts in cents."""
    return loaded_sales_from_latest(latest_sale_rows(feed))


def quarantined_sales(feed: DataFrame) -> DataFrame:
    """One row per (latest version, failed rule); older versions never appear."""
    checked = with_quarantine_reasons(latest_sale_rows(feed))
    return checked.select(
        "transaction_key",
        F.explode("_reasons").alias("reason"),
        "sale_date",
        "quantity",
        "unit_price",
        "batch_id",
        "received_at",
    )


def store_ids(stores: DataFrame) -> DataFrame:
    """``store_id`` per store_key: the ids that ``stores`` brings along, else new ones."""
    if "store_id" in stores.columns:
        return stores.select("store_id", "store_key")
    keys = stores.select("store_key").where(F.col("store_key").isNotNull()).distinct()
    return dense_ids(keys, "store_id", ["store_key"])


def promotion_ids(promotions: DataFrame) -> DataFrame:
    """``promotion_id`` per promotion_key: the ids that ``promotions`` brings along, else new ones."""
    if "promotion_id" in promotions.columns:
        return promotions.select("promotion_id", "promotion_key")
    keys = promotions.select("promotion_key").where(F.col("promotion_key").isNotNull()).distinct()
    return dense_ids(keys, "promotion_id", ["promotion_key"])


def build_fact_sales(loaded: DataFrame, stores: DataFrame, promotions: DataFrame, id_above: int = 0) -> DataFrame:
    """Shape loaded sales as ``fact_sales`` rows.

    Dimension ids are looked up by business key (NULL when unmatched).
    ``sales_id`` is unique and greater than ``id_above``.
    """
    facts = (
        loaded.join(store_ids(stores), "store_key", "left")
        .join(promotion_ids(promotions), "promotion_key", "left")
        .withColumn("created_timestamp", F.localtimestamp())
    )
    with_ids = unique_ids(facts, "sales_id", above=id_above)
    return with_ids.select(*FACT_SALES_COLUMNS)


def reference_stores(stores: DataFrame) -> DataFrame:
    """One reference row per store_key (first distinct row, NULL first)."""
    return first_distinct_row(stores, "store_key")


def reference_products(products: DataFrame) -> DataFrame:
    """One reference row per product_id (first distinct row, NULL first)."""
    return first_distinct_row(products, "product_id")


# DuckDB statement of the loaded sales, used to check the Spark plan: the
# latest version per transaction (exact ties broken by the greatest remaining
# columns, NULL lowest, as the Spark plan does), minus quarantined rows, with amounts
# computed from the printed decimals and rounded to cents. Reports prepend
# it as a common table expression named ``loaded``.
LOADED_SALES_SQL = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_key ORDER BY received_at DESC, batch_id DESC,
                sale_date DESC NULLS LAST, store_key DESC NULLS LAST, product_id DESC NULLS LAST,
                customer_id DESC NULLS LAST, promotion_key DESC NULLS LAST, quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST, discount_rate DESC NULLS LAST, tax_amount DESC NULLS LAST,
                payment_method DESC NULLS LAST) AS rn
        FROM sales_feed) WHERE rn = 1
),
loaded AS (
    SELECT
        transaction_key, store_key, product_id, customer_id, promotion_key, payment_method,
        CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS sale_ts,
        CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_day,
        CAST(quantity AS INTEGER) AS quantity,
        CAST(round(CAST(quantity AS DECIMAL(10,0)) * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(16,6)), 2) AS DECIMAL(10,2)) AS total_amount,
        CAST(round(CAST(quantity AS DECIMAL(10,0)) * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(16,6))
              * CAST(CAST(discount_rate AS VARCHAR) AS DECIMAL(9,6)), 2) AS DECIMAL(10,2)) AS discount_amount,
        CAST(round(CAST(quantity AS DECIMAL(10,0)) * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(16,6))
              - CAST(quantity AS DECIMAL(10,0)) * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(16,6))
                * CAST(CAST(discount_rate AS VARCHAR) AS DECIMAL(9,6)), 2) AS DECIMAL(10,2)) AS net_amount
    FROM latest
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
      AND try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
"""
