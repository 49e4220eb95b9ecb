"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir
from stockroom.sources.tables import RawTables


def products_bought_together(details: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders contain together.

    ``lift`` says how much more often they meet than independent products
    would. A product in fewer orders than that can't be in such a pair, so it
    is set aside before products are paired.
    """
    ensure_checkpoint_dir(details.sparkSession)
    bought = details.where("quantity > 0 AND product_id IS NOT NULL").select("order_id", "product_id").distinct().checkpoint()
    orders = bought.select("order_id").distinct().count()
    counts = bought.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    repeated = bought.join(counts.select("product_id"), "product_id", "left_semi")
    left = repeated.select("order_id", F.col("product_id").alias("product_a"))
    right = repeated.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        left.join(right, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return (
        pairs.join(counts.toDF("product_a", "orders_a"), "product_a")
        .join(counts.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", (together * F.lit(orders) / (a * b)).alias("lift"))
    )


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(RawTables(spark, source_dir).order_details)


# DuckDB statement of the pairs, over every pair of every order.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE quantity > 0 AND product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT product_a, product_b, orders_together, ca.orders AS orders_a, cb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM bought) / (ca.orders * cb.orders) AS lift
FROM pairs JOIN counts ca ON ca.product_id = product_a JOIN counts cb ON cb.product_id = product_b
"""
