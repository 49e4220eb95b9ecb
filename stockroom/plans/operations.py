"""Reports over the operational shop system (orders, order lines, staff) and
the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import dates, money, text
from stockroom.plans.customers import latest_documents
from stockroom.plans.sales import reference_products
from stockroom.sources.tables import RawTables


def order_lines(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order exists, with their amount and order attributes."""
    heads = orders.select("order_id", "employee_id", "customer_id")
    return details.join(heads, "order_id").withColumn(
        "amount", money.line_amount("quantity", "unit_price", "discount")
    )


def _by(lines: DataFrame, group: list[str]) -> DataFrame:
    return lines.groupBy(*group).agg(F.sum("amount").alias("amount"), F.count("*").alias("lines"))


def sales_by_dimension(details: DataFrame, orders: DataFrame, dimension: str, products=None, customers=None, staff=None) -> DataFrame:
    """Operational sales amount by category, country, company, employee or product."""
    lines = order_lines(details, orders)
    if dimension in ("category", "product"):
        ref = reference_products(products).select("product_id", "product_name", "category")
        per_product = lines.groupBy("product_id").agg(
            F.sum("amount").alias("amount"), F.count("*").alias("lines"), F.sum("quantity").alias("units")
        )
        joined = per_product.join(ref, "product_id")
        if dimension == "product":
            return joined.select("product_id", "product_name", "amount", "lines", F.col("units").cast("decimal(28,4)"))
        return joined.groupBy("category").agg(F.sum("amount").alias("amount"), F.sum("lines").cast("bigint").alias("lines"))
    if dimension in ("country", "company"):
        latest = latest_documents(customers).select("customer_id", dimension)
        per_customer = _by(lines, ["customer_id"])
        joined = per_customer.join(latest, "customer_id")
        return joined.groupBy(dimension).agg(F.sum("amount").alias("amount"), F.sum("lines").cast("bigint").alias("lines"))
    if dimension == "employee":
        names = staff.select("employee_id", text.full_name("first_name", "last_name").alias("employee_name"))
        per_employee = _by(lines, ["employee_id"])
        return per_employee.join(names, "employee_id").select("employee_id", "employee_name", "amount", "lines")
    raise ValueError(f"unknown dimension {dimension!r}")


LEVELS = ["category", "country", "employee_id"]


def sales_totals_by_level(details: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and amount for every combination of category, country and employee, with all subtotals.

    ``level`` names the columns that a row is for, or is ``all``; columns
    outside it are null. Lines without a category, country or employee form
    groups of their own, so every level adds up to the grand total.
    """
    lines = order_lines(details, orders)
    # Summed before the joins, and again before the subtotals multiply the rows.
    few = _by(lines, ["product_id", "customer_id", "employee_id"])
    category = reference_products(products).select("product_id", "category")
    country = latest_documents(customers).select("customer_id", "country")
    placed = few.join(category, "product_id", "left").join(country, "customer_id", "left")
    sums = [F.sum("lines").cast("bigint").alias("lines"), F.sum("amount").alias("amount")]
    cells = placed.groupBy(*LEVELS).agg(*sums)
    levels = cells.cube(*LEVELS).agg(*sums, *[F.grouping(c).alias(f"_{c}") for c in LEVELS])
    names = F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, F.lit(c)) for c in LEVELS])
    return levels.select(F.when(names == "", "all").otherwise(names).alias("level"), *LEVELS, "lines", "amount")


def sales_totals_by_level_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sales_totals_by_level(raw.order_details, raw.shop_orders, raw.product_catalog, raw.customer_docs)


SALES_TOTALS_BY_LEVEL_SQL = """
WITH product AS (
    SELECT product_id, category FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_code NULLS FIRST,
        product_name NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST) AS n FROM product_catalog) WHERE n = 1
),
customer_now AS (
    SELECT customer_id, country FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, doc_id DESC) AS n FROM customer_docs WHERE customer_id IS NOT NULL) WHERE n = 1
),
lines AS (
    SELECT p.category, c.country, o.employee_id,
        CAST(d.quantity AS DOUBLE) * CAST(d.unit_price AS DOUBLE) * (1 - d.discount) AS amount
    FROM order_details d JOIN shop_orders o USING (order_id)
    LEFT JOIN product p ON p.product_id = d.product_id LEFT JOIN customer_now c ON c.customer_id = o.customer_id
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END,
        CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(employee_id) = 0 THEN 'employee_id' END), ''), 'all') AS level,
    category, country, employee_id, count(*) AS lines, sum(amount) AS amount
FROM lines GROUP BY CUBE (category, country, employee_id)
"""


def sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sales_by_dimension(raw.order_details, raw.shop_orders, "category", products=raw.product_catalog)


def sales_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sales_by_dimension(raw.order_details, raw.shop_orders, "product", products=raw.product_catalog)


def sales_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sales_by_dimension(raw.order_details, raw.shop_orders, "country", customers=raw.customer_docs)


def sales_by_company_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sales_by_dimension(raw.order_details, raw.shop_orders, "company", customers=raw.customer_docs)


def sales_by_employee_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sales_by_dimension(raw.order_details, raw.shop_orders, "employee", staff=raw.staff_roster)


def filter_value_lists(products: DataFrame, customers: DataFrame, staff: DataFrame) -> DataFrame:
    """Sorted distinct values offered as report filters, one row per value."""
    parts = [
        products.select(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        customers.select(F.lit("country").alias("dimension"), F.col("country").alias("value")),
        customers.select(F.lit("company").alias("dimension"), F.col("company").alias("value")),
        staff.select(F.lit("employee").alias("dimension"), text.full_name("first_name", "last_name").alias("value")),
        products.select(F.lit("product").alias("dimension"), F.col("product_name").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().orderBy("dimension", F.asc_nulls_first("value"))


def filter_value_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return filter_value_lists(raw.product_catalog, raw.customer_docs, raw.staff_roster)


def shop_order_totals(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Per order: lines, items, subtotal, shipping and total."""
    per_order = (
        details.withColumn("amount", money.line_amount("quantity", "unit_price", "discount"))
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"), F.sum(F.col("quantity").cast("double")).alias("items"), F.sum("amount").alias("subtotal"))
    )
    joined = orders.join(per_order, "order_id", "left")
    fee = F.col("shipping_fee").cast("double")
    subtotal = F.coalesce("subtotal", F.lit(0.0))
    return joined.select(
        "order_id",
        "customer_id",
        F.col("status_id").cast("int").alias("status_id"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("items", F.lit(0.0)).alias("items"),
        subtotal.alias("subtotal"),
        fee.alias("shipping_fee"),
        (subtotal + fee).alias("order_total"),
    )


def shop_order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return shop_order_totals(raw.shop_orders, raw.order_details)


def employee_order_ranking(staff: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders and revenue per employee, ranked within each state."""
    per_order = (
        details.withColumn("amount", money.line_amount("quantity", "unit_price", "discount"))
        .groupBy("order_id")
        .agg(F.sum("amount").alias("amount"))
    )
    per_employee = (
        orders.join(per_order, "order_id", "left")
        .groupBy("employee_id")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    )
    joined = staff.select("employee_id", "state_province").join(per_employee, "employee_id", "left")
    revenue = F.coalesce("revenue", F.lit(0.0))
    ranked = joined.select(
        "employee_id",
        "state_province",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        revenue.alias("revenue"),
    )
    return ranked.withColumn(
        "state_rank", F.rank().over(Window.partitionBy("state_province").orderBy(F.desc("revenue")))
    )


def employee_order_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return employee_order_ranking(raw.staff_roster, raw.shop_orders, raw.order_details)


def order_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Shipping lag of shop orders by order month."""
    lag = dates.hours_between("shipped_date", "order_date")
    shipped = F.col("shipped_date").isNotNull()
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(dates.month_start("order_date").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(shipped).alias("shipped"),
            F.avg(F.when(shipped, lag)).alias("avg_lag_hours"),
            F.max(F.when(shipped, lag)).alias("max_lag_hours"),
            F.count_if(shipped & (F.col("shipped_date") < F.col("order_date"))).alias("early_shipments"),
        )
    )


def order_fulfilment_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_fulfilment_times(RawTables(spark, source_dir).shop_orders)


def staff_directory_read_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full read of the employee table, every column unchanged."""
    return RawTables(spark, source_dir).staff_roster


# ------------------------------------------------------------------ catalog


def product_supplier_links(products: DataFrame) -> DataFrame:
    """One row per distinct (product, supplier) from the ';'-separated lists."""
    parts = products.select("product_id", F.explode(F.split("supplier_ids", ";")).alias("part"))
    cleaned = parts.select("product_id", F.trim("part").alias("part")).where(F.col("part").rlike(r"^[0-9]+$"))
    return cleaned.select("product_id", F.col("part").cast("bigint").alias("supplier_id")).distinct()


def product_supplier_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_supplier_links(RawTables(spark, source_dir).product_catalog)


def product_code_conflicts(products: DataFrame) -> DataFrame:
    """Product codes shared by two or more distinct product ids."""
    pairs = products.select("product_code", "product_id").where(
        F.col("product_code").isNotNull() & F.col("product_id").isNotNull()
    )
    return (
        pairs.distinct()
        .groupBy("product_code")
        .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"), F.count("*").alias("product_count"))
        .where(F.col("product_count") >= 2)
    )


def product_code_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_code_conflicts(RawTables(spark, source_dir).product_catalog)


# ------------------------------------------------------ DuckDB statements

SHOP_ORDER_TOTALS_SQL = """
WITH per_order AS (
    SELECT order_id, count(*) AS lines, sum(CAST(quantity AS DOUBLE)) AS items,
           sum(CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) * (1 - discount)) AS subtotal
    FROM order_details GROUP BY order_id
)
SELECT o.order_id, o.customer_id, CAST(o.status_id AS INTEGER) AS status_id, coalesce(p.lines, 0) AS lines,
       coalesce(p.items, 0.0) AS items, coalesce(p.subtotal, 0.0) AS subtotal,
       CAST(o.shipping_fee AS DOUBLE) AS shipping_fee, coalesce(p.subtotal, 0.0) + CAST(o.shipping_fee AS DOUBLE) AS order_total
FROM shop_orders o LEFT JOIN per_order p USING (order_id)
"""

PRODUCT_SUPPLIER_LINKS_SQL = """
SELECT DISTINCT product_id, CAST(trim(part) AS BIGINT) AS supplier_id
FROM (SELECT product_id, unnest(string_split(supplier_ids, ';')) AS part FROM product_catalog)
WHERE regexp_matches(trim(part), '^[0-9]+$')
"""

PRODUCT_CODE_CONFLICTS_SQL = """
SELECT product_code, list(DISTINCT product_id ORDER BY product_id) AS product_ids, count(DISTINCT product_id) AS product_count
FROM product_catalog WHERE product_code IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_code HAVING count(DISTINCT product_id) >= 2
"""
