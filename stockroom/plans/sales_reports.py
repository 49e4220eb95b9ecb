"""Reports over the loaded sales.

Each report aggregates the facts first and joins dimensions to the (much
smaller) aggregates where it can; dimension sides are broadcast only after
their size is checked. Report functions take DataFrames; the ``*_job``
functions read a folder of raw tables and run the whole plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import dates, money
from stockroom.plans.inventory import build_fact_inventory
from stockroom.plans.sales import LOADED_SALES_SQL, loaded_sales, reference_products, reference_stores
from stockroom.sources.tables import RawTables

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def mean_of(c: str) -> Column:
    """Mean of the non-NULL values as double: exact decimal sum / count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def _sum_cents(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(money.SUM_TYPE)


# ---------------------------------------------------------------- sales trend


def sales_trend(sales: DataFrame, stores: DataFrame, products: DataFrame, pad_names: bool = True) -> DataFrame:
    """Monthly sales by year, quarter, month, region, store and category.

    Sales whose store or product has no reference row drop out; inactive
    stores stay. Months sort alphabetically within a quarter.
    """
    store_ref = reference_stores(stores).select("store_key", "region", "store_name")
    product_ref = reference_products(products).select("product_id", "category")
    joined = sales.join(store_ref, "store_key").join(product_ref, "product_id")
    return (
        joined.groupBy(
            F.year("sale_day").alias("year"),
            F.quarter("sale_day").alias("quarter"),
            dates.month_name_padded("sale_day", pad_names).alias("month_name"),
            "region",
            "store_name",
            "category",
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("quantity").cast("bigint").alias("total_units_sold"),
            _sum_cents("total_amount").alias("total_revenue"),
            _sum_cents("discount_amount").alias("total_discounts"),
            _sum_cents("net_amount").alias("net_revenue"),
            mean_of("total_amount").alias("avg_transaction_value"),
        )
        .orderBy("year", "quarter", "month_name")
    )


def sales_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sales_trend(loaded_sales(raw.sales_feed), raw.store_master, raw.product_catalog)


# ---------------------------------------------------------- customer segments


def customer_segments(customers: DataFrame, sales: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Frequency, spend, recency and a segment for every customer.

    Segments, first match: VIP (>= 12 purchases and >= 1000 spent), Regular
    (>= 6 and >= 500), Active (<= 90 days since the last purchase), At Risk
    (91-180 days), otherwise Churned, which includes customers who never
    bought.
    """
    as_of = as_of or DEFAULT_AS_OF
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_count"),
            _sum_cents("total_amount").alias("total_spend"),
            mean_of("total_amount").alias("avg_transaction_value"),
            F.max("sale_day").alias("last_purchase_date"),
        )
    )
    base = customers.select("customer_id", "first_name", "last_name").join(per_customer, "customer_id", "left")
    days = F.datediff(F.lit(as_of), F.col("last_purchase_date"))
    count = F.coalesce(F.col("purchase_count"), F.lit(0)).cast("bigint")
    spend = F.col("total_spend")
    segment = (
        F.when((count >= 12) & (spend >= 1000), "VIP")
        .when((count >= 6) & (spend >= 500), "Regular")
        .when(days <= 90, "Active")
        .when((days > 90) & (days <= 180), "At Risk")
        .otherwise("Churned")
    )
    return base.select(
        "customer_id",
        "first_name",
        "last_name",
        count.alias("purchase_count"),
        "total_spend",
        "avg_transaction_value",
        "last_purchase_date",
        days.cast("int").alias("days_since_last_purchase"),
        segment.alias("customer_segment"),
    )


def customer_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockroom.plans.customers import upsert_customers

    raw = RawTables(spark, source_dir)
    return customer_segments(upsert_customers(raw.customer_docs), loaded_sales(raw.sales_feed))


# -------------------------------------------------------- product performance


def product_performance(products: DataFrame, sales: DataFrame, inventory: DataFrame, fan_out: bool = True) -> DataFrame:
    """Sales, stock and a performance tier for every catalog product.

    With ``fan_out=True`` the sums reproduce a report that joins both facts
    to the product at once, which repeats every sale once per inventory row:
    sales sums are multiplied by ``max(inventory rows, 1)``. Averages and
    distinct counts are unaffected. ``fan_out=False`` gives true totals.
    Both facts are aggregated per product before any join, so the
    multiplication is arithmetic rather than a row explosion.
    """
    ref = reference_products(products).select("product_id", "product_name", "category", "subcategory", "unit_price")
    both = F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()
    per_product = sales.groupBy("product_id").agg(
        F.count("*").alias("ns"),
        F.sum("quantity").alias("qty"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.when(both, F.col("quantity"))).alias("qty_both"),
        F.sum(F.when(both, F.col("total_amount"))).alias("total_both"),
    )
    stock = inventory.groupBy("product_id").agg(
        F.count("*").alias("ni"), F.avg(F.col("closing_stock").cast("double")).alias("avg_stock_level")
    )
    joined = ref.join(per_product, "product_id", "left").join(stock, "product_id", "left")
    factor = F.greatest(F.coalesce(F.col("ni"), F.lit(0)), F.lit(1)) if fan_out else F.lit(1)
    discount = F.col("qty_both").cast("decimal(20,0)") * F.col("unit_price") - F.col("total_both")
    quantity = (F.col("qty") * factor).cast("bigint")
    revenue = (F.col("revenue") * factor).cast(money.SUM_TYPE)
    tier = (
        F.when((quantity > 1000) & (revenue > 10000), "High Performer")
        .when((quantity > 500) & (revenue > 5000), "Good Performer")
        .when(quantity > 0, "Low Performer")
        .otherwise("No Sales")
    )
    out = joined.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        F.coalesce(F.col("ns"), F.lit(0)).cast("bigint").alias("total_sales"),
        quantity.alias("total_quantity_sold"),
        revenue.alias("total_revenue"),
        (discount * factor).cast(money.SUM_TYPE).alias("total_discount_given"),
        "avg_stock_level",
        tier.alias("product_performance_category"),
    )
    order = F.desc_nulls_first("total_revenue") if fan_out else F.desc_nulls_last("total_revenue")
    return out.orderBy(order, "product_id")


def _performance_inputs(spark: SparkSession, source_dir: str):
    raw = RawTables(spark, source_dir)
    inventory = build_fact_inventory(raw.stock_moves, raw.product_catalog)
    return raw, loaded_sales(raw.sales_feed), inventory


def product_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, sales, inventory = _performance_inputs(spark, source_dir)
    return product_performance(raw.product_catalog, sales, inventory, fan_out=True)


def product_performance_true_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, sales, inventory = _performance_inputs(spark, source_dir)
    return product_performance(raw.product_catalog, sales, inventory, fan_out=False)


# ---------------------------------------------------------- store performance


def store_performance(stores: DataFrame, sales: DataFrame, inventory: DataFrame, fan_out: bool = True) -> DataFrame:
    """Measures, ratios and regional and type ranks for active stores.

    ``fan_out=True`` reproduces the double join of both facts on the store:
    sales sums are multiplied by the store's inventory row count and the
    stock sum by its sales count (each at least 1); stores without revenue
    rank first. ``fan_out=False`` gives true totals and ranks them last.
    """
    ref = reference_stores(stores).where(F.col("is_active")).select("store_key", "store_name", "region", "store_type")
    per_store = sales.groupBy("store_key").agg(
        F.count("*").alias("ns"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.sum("discount_amount").alias("discounts"),
        mean_of("total_amount").alias("avg_transaction_value"),
    )
    stock = inventory.groupBy("store_key").agg(F.count("*").alias("ni"), F.sum("closing_stock").alias("stock"))
    joined = ref.join(per_store, "store_key", "left").join(stock, "store_key", "left")
    ns = F.coalesce(F.col("ns"), F.lit(0))
    ni = F.coalesce(F.col("ni"), F.lit(0))
    sales_factor = F.greatest(ni, F.lit(1)) if fan_out else F.lit(1)
    stock_factor = F.greatest(ns, F.lit(1)) if fan_out else F.lit(1)
    revenue = (F.col("revenue") * sales_factor).cast(money.SUM_TYPE)
    discounts = (F.col("discounts") * sales_factor).cast(money.SUM_TYPE)
    uc = F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint")
    measures = joined.select(
        "store_key",
        "store_name",
        "region",
        "store_type",
        ns.cast("bigint").alias("transaction_count"),
        uc.alias("unique_customers"),
        revenue.alias("total_revenue"),
        (F.col("units") * sales_factor).cast("bigint").alias("total_units_sold"),
        discounts.alias("total_discounts"),
        "avg_transaction_value",
        (F.col("stock") * stock_factor).cast("bigint").alias("current_inventory_value"),
    )
    return rank_stores(measures, fan_out)


def rank_stores(measures: DataFrame, fan_out: bool = True) -> DataFrame:
    """Add ratios and ranks to the measures of all active stores."""
    rank_order = F.desc_nulls_first("total_revenue") if fan_out else F.desc_nulls_last("total_revenue")
    # Windows run over one row per active store, partitioned by region / type.
    out = measures.select(
        "*",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("unique_customers")).alias("revenue_per_customer"),
        (F.try_divide(F.col("total_discounts").cast("double"), F.col("total_revenue").cast("double")) * 100).alias(
            "discount_percentage"
        ),
        F.rank().over(Window.partitionBy("region").orderBy(rank_order)).alias("region_rank"),
        F.rank().over(Window.partitionBy("store_type").orderBy(rank_order)).alias("type_rank"),
    )
    return out.orderBy(rank_order, "store_key")


def store_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, sales, inventory = _performance_inputs(spark, source_dir)
    return store_performance(raw.store_master, sales, inventory, fan_out=True)


def store_performance_true_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, sales, inventory = _performance_inputs(spark, source_dir)
    return store_performance(raw.store_master, sales, inventory, fan_out=False)


# ------------------------------------------------------------- daily and time


def daily_store_sales(sales: DataFrame) -> DataFrame:
    """Daily totals per store_key, known store or not."""
    return sales.groupBy("store_key", "sale_day").agg(
        F.count("*").alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        _sum_cents("total_amount").alias("revenue"),
        _sum_cents("discount_amount").alias("discounts"),
        _sum_cents("net_amount").alias("net_revenue"),
    )


def daily_store_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_store_sales(loaded_sales(RawTables(spark, source_dir).sales_feed))


def monthly_region_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly revenue per region with the change from the previous calendar month."""
    store_ref = reference_stores(stores).select("store_key", "region")
    monthly = (
        sales.join(store_ref, "store_key")
        .groupBy("region", F.trunc("sale_day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("transactions"),
            _sum_cents("total_amount").alias("revenue"),
            _sum_cents("net_amount").alias("net_revenue"),
        )
    )
    previous = monthly.select(
        "region",
        F.add_months("month_start", 1).alias("month_start"),
        F.col("revenue").alias("_prev_revenue"),
    )
    # NULL regions form a group of their own: match them null-safely.
    joined = monthly.alias("m").join(
        previous.alias("p"),
        F.col("m.region").eqNullSafe(F.col("p.region")) & (F.col("m.month_start") == F.col("p.month_start")),
        "left",
    )
    return joined.select(
        F.col("m.region").alias("region"),
        F.col("m.month_start").alias("month_start"),
        "transactions",
        "revenue",
        "net_revenue",
        (F.col("revenue") - F.col("_prev_revenue")).cast("decimal(21,2)").alias("revenue_change"),
    )


def monthly_region_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return monthly_region_revenue(loaded_sales(raw.sales_feed), raw.store_master)


def day_part_sales(sales: DataFrame) -> DataFrame:
    """Sales by part of the day and day of the week (Sunday 0)."""
    return sales.groupBy(
        dates.day_part(F.hour("sale_ts")).alias("day_part"),
        dates.day_of_week_sunday0("sale_day").alias("day_of_week"),
    ).agg(
        F.count("*").alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        _sum_cents("total_amount").alias("revenue"),
        mean_of("total_amount").alias("avg_revenue"),
    )


def day_part_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return day_part_sales(loaded_sales(RawTables(spark, source_dir).sales_feed))


def weekday_weekend_sales(sales: DataFrame) -> DataFrame:
    """Weekend (Saturday, Sunday) against weekday revenue per store."""
    weekend = F.dayofweek("sale_day").isin(1, 7)
    per_store = sales.groupBy("store_key").agg(
        F.coalesce(F.sum(F.when(~weekend, F.col("total_amount"))), F.lit(0)).cast(money.SUM_TYPE).alias("weekday_revenue"),
        F.coalesce(F.sum(F.when(weekend, F.col("total_amount"))), F.lit(0)).cast(money.SUM_TYPE).alias("weekend_revenue"),
        F.count_distinct(F.when(~weekend, F.col("sale_day"))).alias("weekday_days"),
        F.count_distinct(F.when(weekend, F.col("sale_day"))).alias("weekend_days"),
    )
    total = F.col("weekday_revenue") + F.col("weekend_revenue")
    share = F.when(total != 0, F.col("weekend_revenue").cast("double") / total.cast("double") * 100)
    return per_store.select(
        "store_key", "weekday_revenue", "weekend_revenue", share.alias("weekend_share"), "weekday_days", "weekend_days"
    )


def weekday_weekend_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_weekend_sales(loaded_sales(RawTables(spark, source_dir).sales_feed))


# ------------------------------------------------------------------ promotions


def promotion_results(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Sales carried by each promotion, inside and outside its dates."""
    per_day = (
        sales.where(F.col("promotion_key").isNotNull())
        .groupBy("promotion_key", "sale_day")
        .agg(
            F.count("*").alias("n"),
            F.sum("total_amount").alias("revenue"),
            F.sum("discount_amount").alias("discounts"),
        )
    )
    promos = promotions.select("promotion_key", "discount_type", "discount_rate", "start_date", "end_date")
    joined = promos.join(per_day, "promotion_key", "left")
    inside = F.coalesce(F.col("sale_day").between(F.col("start_date"), F.col("end_date")), F.lit(False))
    # Promotion rows are kept apart even if a key were repeated.
    grouped = joined.groupBy("promotion_key", "discount_type", "discount_rate", "start_date", "end_date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sales"),
        _sum_cents("revenue").alias("revenue"),
        _sum_cents("discounts").alias("discounts"),
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).cast("bigint").alias("in_window"),
        F.coalesce(F.sum(F.when(~inside & F.col("n").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("out_of_window"),
    )
    return grouped.select(
        "promotion_key", "discount_type", "discount_rate", "sales", "revenue", "discounts", "in_window", "out_of_window"
    )


def promotion_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return promotion_results(loaded_sales(raw.sales_feed), raw.promotion_list)


def promotion_window_mismatch(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Promoted sales whose promotion is unknown, inactive or out of its dates."""
    promos = promotions.select(
        "promotion_key",
        F.lit(True).alias("_known"),
        F.col("is_active").alias("_active"),
        F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end"),
    )
    promoted = sales.where(F.col("promotion_key").isNotNull()).select("transaction_key", "promotion_key", "sale_day")
    joined = promoted.join(promos, "promotion_key", "left")
    outside = (
        F.col("_start").isNull()
        | F.col("_end").isNull()
        | (F.col("sale_day") < F.col("_start"))
        | (F.col("sale_day") > F.col("_end"))
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_promotion")
        .when(F.col("_active") == F.lit(False), "inactive")
        .when(outside, "outside_window")
    )
    return joined.select("transaction_key", "promotion_key", "sale_day", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def promotion_window_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return promotion_window_mismatch(loaded_sales(raw.sales_feed), raw.promotion_list)


# -------------------------------------------------------------------- payments


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Share of transactions and revenue by normalized payment method."""
    per_method = sales.groupBy(F.lower(F.trim("payment_method")).alias("payment_method")).agg(
        F.count("*").alias("transactions"), _sum_cents("total_amount").alias("revenue")
    )
    total = Window.partitionBy(F.lit(1))  # one row per method: a small, bounded window
    grand = F.sum("revenue").over(total)
    return per_method.select(
        "payment_method",
        "transactions",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), grand.cast("double")) * 100,
    ).toDF("payment_method", "transactions", "revenue", "revenue_share")


def payment_method_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_method_mix(loaded_sales(RawTables(spark, source_dir).sales_feed))


# -------------------------------------------------------------------- products


def top_products_per_category(sales: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each category (ties kept)."""
    ref = reference_products(products).select("product_id", "product_name", "category")
    per_product = sales.groupBy("product_id").agg(
        _sum_cents("total_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    ranked = per_product.join(ref, "product_id").withColumn(
        "revenue_rank", F.rank().over(Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue")))
    )
    return ranked.where(F.col("revenue_rank") <= top).select(
        "category", "product_id", "product_name", "revenue", "units", "revenue_rank"
    )


def top_products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return top_products_per_category(loaded_sales(raw.sales_feed), raw.product_catalog)


def discontinued_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of products whose reference catalog row is discontinued."""
    ref = reference_products(products).where(F.col("discontinued")).select("product_id", "product_name")
    per_product = sales.groupBy("product_id").agg(
        F.count("*").alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        _sum_cents("total_amount").alias("revenue"),
        F.max("sale_day").alias("last_sale_day"),
    )
    return per_product.join(ref, "product_id").select(
        "product_id", "product_name", "sales", "units", "revenue", "last_sale_day"
    )


def discontinued_product_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return discontinued_product_sales(loaded_sales(raw.sales_feed), raw.product_catalog)


def price_deviation_report(sales: DataFrame, products: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """How often sale prices stray from the catalog unit price, per product."""
    ref = (
        reference_products(products)
        .where(F.col("unit_price") > 0)
        .select("product_id", F.col("unit_price").alias("catalog_price"))
    )
    joined = sales.select("product_id", "unit_price").join(ref, "product_id")
    deviates = F.abs(F.col("unit_price") - F.col("catalog_price")) > F.lit(tolerance).cast("decimal(4,2)") * F.col(
        "catalog_price"
    )
    per_product = joined.groupBy("product_id", "catalog_price").agg(
        F.count("*").alias("sales"),
        F.count_if(F.coalesce(deviates, F.lit(False))).alias("deviating"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    return per_product.select(
        "product_id",
        "catalog_price",
        "sales",
        "deviating",
        "min_price",
        "max_price",
        (F.col("deviating").cast("double") / F.col("sales").cast("double") * 100).alias("deviating_share"),
    )


def price_deviation_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return price_deviation_report(loaded_sales(raw.sales_feed), raw.product_catalog)


# -------------------------------------------------------------------- outliers


def daily_revenue_outliers(sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store days more than ``threshold`` population deviations from the store's mean day."""
    daily = (
        sales.groupBy("store_key", "sale_day")
        .agg(F.sum("total_amount").alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .withColumn("revenue", F.col("revenue").cast("double"))
    )
    # One row per day: a window is small, and a null store keeps its days.
    store = Window.partitionBy("store_key")
    scored = daily.withColumns({"mean_revenue": F.avg("revenue").over(store), "std_revenue": F.stddev_pop("revenue").over(store)})
    distance = F.col("revenue") - F.col("mean_revenue")
    return scored.where((F.col("std_revenue") > 0) & (F.abs(distance) > F.lit(threshold) * F.col("std_revenue"))).select(
        "store_key", "sale_day", "revenue", "mean_revenue", "std_revenue", (distance / F.col("std_revenue")).alias("z_score")
    )


def daily_revenue_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_revenue_outliers(loaded_sales(RawTables(spark, source_dir).sales_feed))


def sales_returns_by_store(sales: DataFrame) -> DataFrame:
    """Returned items per store from sale lines with negative quantity."""
    return (
        sales.where(F.col("quantity") < 0)
        .groupBy("store_key")
        .agg(
            F.count("*").alias("return_lines"),
            (-F.sum("quantity")).cast("bigint").alias("units_returned"),
            (-F.sum("total_amount")).cast(money.SUM_TYPE).alias("refund_value"),
        )
    )


def sales_returns_by_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_returns_by_store(loaded_sales(RawTables(spark, source_dir).sales_feed))


# ---------------------------------------------------------------- feed health


def latest_sale_versions(feed: DataFrame) -> DataFrame:
    """One row per transaction_key: the current version, with retry and
    correction counts.

    copies counts every delivered row; versions counts distinct rows
    ignoring batch_id (1 when only retries occurred). Two aggregations with
    map-side partial steps: by (key, row content), then by key.
    """
    content = [c for c in feed.columns if c not in ("transaction_key", "batch_id")]
    per_content = feed.groupBy("transaction_key", *content).agg(
        F.count("*").alias("_n"), F.max("batch_id").alias("batch_id")
    )
    picked = F.max(F.struct("received_at", "batch_id", *[c for c in content if c != "received_at"])).alias("_v")
    per_key = per_content.groupBy("transaction_key").agg(
        picked, F.sum("_n").alias("copies"), F.count("*").alias("versions")
    )
    return per_key.select(
        "transaction_key",
        "_v.sale_date",
        "_v.store_key",
        "_v.product_id",
        "_v.quantity",
        "_v.unit_price",
        "_v.received_at",
        F.col("copies").cast("bigint").alias("copies"),
        "versions",
    )


def latest_sale_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_sale_versions(RawTables(spark, source_dir).sales_feed)


LATE_BUCKETS = ["early", "under_1h", "under_1d", "under_7d", "late_7d_plus"]


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """How late sale records arrive after the sale, by delay bucket.

    All five buckets are returned, empty ones with 0 rows.
    """
    sale_ts = dates.strict_timestamp("sale_date")
    rows = feed.select(dates.hours_between("received_at", sale_ts).alias("delay_h")).where(
        F.col("delay_h").isNotNull()
    )
    bucket = (
        F.when(F.col("delay_h") < 0, "early")
        .when(F.col("delay_h") < 1, "under_1h")
        .when(F.col("delay_h") < 24, "under_1d")
        .when(F.col("delay_h") < 24 * 7, "under_7d")
        .otherwise("late_7d_plus")
    )
    per_bucket = rows.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("row_count"), F.max("delay_h").alias("max_delay_hours")
    )
    spark = feed.sparkSession
    all_buckets = spark.createDataFrame([(b,) for b in LATE_BUCKETS], "bucket string")
    joined = all_buckets.join(F.broadcast(per_bucket), "bucket", "left")
    total = F.sum("row_count").over(Window.partitionBy(F.lit(1)))  # five rows
    return joined.select(
        "bucket",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.try_divide(F.coalesce("row_count", F.lit(0)).cast("double"), total.cast("double")) * 100, F.lit(0.0)).alias(
            "share"
        ),
        "max_delay_hours",
    )


def late_arrival_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrival_report(RawTables(spark, source_dir).sales_feed)


# ------------------------------------------------------------ reconciliation


def sold_units_reconciliation(sales: DataFrame, moves: DataFrame) -> DataFrame:
    """Units sold in the feed against units leaving stock as sales, per
    store, product and month. Both sides are aggregated before the join."""
    feed = sales.groupBy("store_key", "product_id", F.trunc("sale_day", "month").alias("month_start")).agg(
        F.sum("quantity").cast("bigint").alias("feed_units")
    )
    moved = (
        moves.where(F.col("transaction_type") == 2)
        .groupBy("store_key", "product_id", F.trunc(F.to_date("created_at"), "month").alias("month_start"))
        .agg(F.sum("quantity").cast("bigint").alias("moved_units"))
    )
    keys = ["store_key", "product_id", "month_start"]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"f.{k}").eqNullSafe(F.col(f"m.{k}"))
    joined = feed.alias("f").join(moved.alias("m"), cond, "full_outer")
    feed_units = F.coalesce("f.feed_units", F.lit(0)).cast("bigint")
    moved_units = F.coalesce("m.moved_units", F.lit(0)).cast("bigint")
    return joined.select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"m.{k}")).alias(k) for k in keys],
        feed_units.alias("feed_units"),
        moved_units.alias("moved_units"),
        (feed_units - moved_units).alias("difference"),
    )


def sold_units_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sold_units_reconciliation(loaded_sales(raw.sales_feed), raw.stock_moves)


# ------------------------------------------------------ DuckDB statements
# Independent statements of what the reports return, over tables registered
# under their raw names; tests compare them with the Spark plans.

SALES_TREND_SQL = (
    "WITH "
    + LOADED_SALES_SQL
    + """,
stores AS (
    SELECT DISTINCT ON (store_key) store_key, region, store_name FROM store_master
    ORDER BY store_key, store_name NULLS FIRST, address NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
             zip_code NULLS FIRST, region NULLS FIRST, store_type NULLS FIRST, opening_date NULLS FIRST,
             closing_date NULLS FIRST, is_active NULLS FIRST
),
products AS (
    SELECT DISTINCT ON (product_id) product_id, category FROM product_catalog
    ORDER BY product_id, product_code NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
             subcategory NULLS FIRST, supplier_ids NULLS FIRST, standard_cost NULLS FIRST, list_price NULLS FIRST,
             base_price NULLS FIRST, unit_price NULLS FIRST, reorder_level NULLS FIRST, target_level NULLS FIRST,
             discontinued NULLS FIRST
)
SELECT CAST(year(sale_day) AS INTEGER) AS year, CAST(quarter(sale_day) AS INTEGER) AS quarter,
       rpad(strftime(sale_day, '%B'), 9, ' ') AS month_name, region, store_name, category,
       count(*) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(discount_amount) AS DECIMAL(20,2)) AS total_discounts,
       CAST(sum(net_amount) AS DECIMAL(20,2)) AS net_revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_transaction_value
FROM loaded JOIN stores USING (store_key) JOIN products USING (product_id)
GROUP BY ALL
ORDER BY year, quarter, month_name
"""
)

DAILY_STORE_SALES_SQL = (
    "WITH "
    + LOADED_SALES_SQL
    + """
SELECT store_key, sale_day, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(discount_amount) AS DECIMAL(20,2)) AS discounts,
       CAST(sum(net_amount) AS DECIMAL(20,2)) AS net_revenue
FROM loaded GROUP BY store_key, sale_day
"""
)

SALES_RETURNS_BY_STORE_SQL = (
    "WITH "
    + LOADED_SALES_SQL
    + """
SELECT store_key, count(*) AS return_lines, CAST(-sum(quantity) AS BIGINT) AS units_returned,
       CAST(-sum(total_amount) AS DECIMAL(20,2)) AS refund_value
FROM loaded WHERE quantity < 0 GROUP BY store_key
"""
)

LATE_ARRIVAL_REPORT_SQL = """
WITH counted AS (
    SELECT epoch_us(received_at) - epoch_us(CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS us
    FROM sales_feed WHERE try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
bucketed AS (
    SELECT CASE WHEN us < 0 THEN 'early' WHEN us < 3600e6 THEN 'under_1h' WHEN us < 86400e6 THEN 'under_1d'
                WHEN us < 7 * 86400e6 THEN 'under_7d' ELSE 'late_7d_plus' END AS bucket, us / 3600e6 AS hours
    FROM counted
),
buckets(bucket) AS (VALUES ('early'), ('under_1h'), ('under_1d'), ('under_7d'), ('late_7d_plus'))
SELECT b.bucket, count(x.bucket) AS row_count,
       count(x.bucket) * 100.0 / (SELECT count(*) FROM bucketed) AS share, max(x.hours) AS max_delay_hours
FROM buckets b LEFT JOIN bucketed x USING (bucket) GROUP BY b.bucket
"""
