"""What promotions add to the daily sales of their products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.plans.sales import LOADED_SALES_SQL, loaded_sales
from stockroom.session import ensure_checkpoint_dir
from stockroom.sources.tables import RawTables


def separate_windows(windows: DataFrame) -> DataFrame:
    """Cut each product's date ranges (``first_day``, ``last_day``) so that they no longer overlap.

    Together they still cover the same days.
    """
    before = Window.partitionBy("product_id").orderBy("first_day", "last_day").rowsBetween(Window.unboundedPreceding, -1)
    covered_until = F.max("last_day").over(before)
    cut = windows.withColumn("first_day", F.greatest("first_day", F.date_add(covered_until, 1)))
    return cut.where(F.col("first_day") <= F.col("last_day"))


def promotion_uplift(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Daily units of a promotion's products inside its dates against their baseline.

    A promotion's products are those ever sold under its key. A product's
    baseline is its daily units outside the dates of all its promotions;
    products that are always on promotion have none and add nothing to it.
    Days run from the first to the last sale day.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    # Everything below needs only this aggregate, so the feed is resolved once.
    daily = sales.groupBy("product_id", "promotion_key", "sale_day").agg(F.sum("quantity").alias("units")).checkpoint()
    first, last = daily.agg(F.min("sale_day"), F.max("sale_day")).first()
    period_days = (last - first).days + 1 if first else 0
    dated = promotions.select(
        "promotion_key",
        F.when(F.col("start_date").isNotNull(), F.greatest("start_date", F.lit(first).cast("date"))).alias("first_day"),
        F.when(F.col("end_date").isNotNull(), F.least("end_date", F.lit(last).cast("date"))).alias("last_day"),
    )
    length = F.datediff("last_day", "first_day") + 1
    window_days = F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)) if first else F.lit(0)
    dated = dated.withColumn("window_days", window_days.cast("int"))

    members = daily.where("product_id IS NOT NULL AND promotion_key IS NOT NULL").select("promotion_key", "product_id").distinct()
    product_days = daily.where("product_id IS NOT NULL").groupBy("product_id", "sale_day").agg(F.sum("units").alias("units"))
    member_windows = members.join(dated.where("window_days > 0"), "promotion_key")
    inside = F.col("sale_day").between(F.col("first_day"), F.col("last_day"))

    in_window = member_windows.join(product_days, "product_id").where(inside).groupBy("promotion_key").agg(F.sum("units").alias("window_units"))

    promoted = separate_windows(member_windows.select("product_id", "first_day", "last_day"))
    promoted_days = promoted.groupBy("product_id").agg(F.sum(length).alias("promoted_days"))
    promoted_units = promoted.join(product_days, "product_id").where(inside).groupBy("product_id").agg(F.sum("units").alias("promoted_units"))
    other_days = F.lit(period_days) - F.coalesce("promoted_days", F.lit(0))
    baseline = (
        product_days.groupBy("product_id")
        .agg(F.sum("units").alias("all_units"))
        .join(promoted_days, "product_id", "left")
        .join(promoted_units, "product_id", "left")
        .where(other_days > 0)
        .select("product_id", ((F.col("all_units") - F.coalesce("promoted_units", F.lit(0))) / other_days).alias("baseline"))
    )
    per_promotion = (
        members.join(baseline, "product_id", "left")
        .groupBy("promotion_key")
        .agg(F.count("*").alias("products"), F.sum("baseline").alias("baseline"))
    )
    joined = dated.join(per_promotion, "promotion_key", "left").join(in_window, "promotion_key", "left")
    measured = (F.col("window_days") > 0) & F.col("products").isNotNull()
    rates = joined.select(
        "promotion_key",
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        "window_days",
        F.when(measured, F.coalesce("window_units", F.lit(0)) / F.col("window_days")).alias("window_daily_units"),
        F.when(measured, F.col("baseline")).alias("baseline_daily_units"),
    )
    uplift = F.when(F.col("baseline_daily_units") > 0, F.col("window_daily_units") / F.col("baseline_daily_units"))
    return rates.withColumn("uplift_ratio", uplift)


def promotion_uplift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return promotion_uplift(loaded_sales(raw.sales_feed), raw.promotion_list)


# DuckDB statement of the report, with one row per product and day.
PROMOTION_UPLIFT_SQL = (
    "WITH "
    + LOADED_SALES_SQL
    + """,
days AS (
    SELECT CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE) AS day FROM loaded
),
members AS (SELECT DISTINCT promotion_key, product_id FROM loaded WHERE promotion_key IS NOT NULL AND product_id IS NOT NULL),
promotion_days AS (SELECT promotion_key, day FROM promotion_list JOIN days ON day BETWEEN start_date AND end_date),
units AS (SELECT product_id, sale_day AS day, sum(quantity) AS units FROM loaded GROUP BY ALL),
promoted AS (SELECT DISTINCT product_id, day FROM members JOIN promotion_days USING (promotion_key)),
other_days AS (
    SELECT product_id, day FROM (SELECT DISTINCT product_id FROM members), days
    EXCEPT SELECT product_id, day FROM promoted
),
baseline AS (
    SELECT product_id, coalesce(sum(units), 0) / count(*) AS daily
    FROM other_days LEFT JOIN units USING (product_id, day) GROUP BY product_id
),
per_promotion AS (
    SELECT promotion_key, count(*) AS products, sum(daily) AS baseline
    FROM members LEFT JOIN baseline USING (product_id) GROUP BY promotion_key
),
lengths AS (SELECT promotion_key, count(*) AS window_days FROM promotion_days GROUP BY promotion_key),
inside AS (
    SELECT promotion_key, sum(units) AS units
    FROM members JOIN promotion_days USING (promotion_key) JOIN units USING (product_id, day) GROUP BY promotion_key
),
rates AS (
    SELECT promotion_key, coalesce(products, 0) AS products, CAST(coalesce(window_days, 0) AS INTEGER) AS window_days,
           CASE WHEN products > 0 AND window_days > 0 THEN CAST(coalesce(units, 0) AS DOUBLE) / window_days END AS window_daily_units,
           CASE WHEN products > 0 AND window_days > 0 THEN baseline END AS baseline_daily_units
    FROM promotion_list LEFT JOIN per_promotion USING (promotion_key) LEFT JOIN lengths USING (promotion_key)
         LEFT JOIN inside USING (promotion_key)
)
SELECT *, CASE WHEN baseline_daily_units > 0 THEN window_daily_units / baseline_daily_units END AS uplift_ratio FROM rates
"""
)
