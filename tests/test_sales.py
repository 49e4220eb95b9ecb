"""Version resolution, quarantine, amounts and the fan-out reports."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.plans.sales import build_fact_sales, loaded_sales, quarantined_sales
from stockroom.plans.sales_reports import customer_segments, product_performance, store_performance
from stockroom.schemas import SALES_FEED

T0 = dt.datetime(2024, 1, 1, 12, 0)


def feed(spark, rows):
    return spark.createDataFrame(rows, SALES_FEED)


def row(key, batch, received, sale="2024-01-01 10:00:00", store="S1", product=1, customer=7, qty=2, price=1.25, rate=0.1):
    return (key, batch, sale, store, product, customer, None, qty, price, rate, 0.5, "Cash", received)


def test_latest_version_wins_and_quarantine_lists_only_latest(spark):
    rows = [
        row("A", 1, T0, qty=1),
        row("A", 1, T0, qty=1),  # a retried delivery
        row("A", 2, T0 + dt.timedelta(hours=1), qty=3),  # a correction
        row("B", 1, T0, sale="unknown"),
        row("B", 2, T0, sale=" 2024-01-02 09:00:00 "),  # same time, higher page wins
        row("C", 1, T0, qty=None, sale=""),
    ]
    loaded = {r.transaction_key: r for r in loaded_sales(feed(spark, rows)).collect()}
    assert set(loaded) == {"A", "B"}
    assert loaded["A"].quantity == 3 and loaded["B"].sale_day == dt.date(2024, 1, 2)
    reasons = sorted((r.transaction_key, r.reason) for r in quarantined_sales(feed(spark, rows)).collect())
    assert reasons == [("C", "bad_sale_date"), ("C", "missing_quantity")]


def test_amounts_round_each_half_away_from_zero(spark):
    rows = [row("A", 1, T0, qty=1, price=0.125, rate=0.1), row("R", 1, T0, qty=-1, price=0.125, rate=0.1)]
    out = {r.transaction_key: r for r in loaded_sales(feed(spark, rows)).collect()}
    assert out["A"].total_amount == Decimal("0.13") and out["A"].discount_amount == Decimal("0.01")
    assert out["A"].net_amount == Decimal("0.11")  # 0.1125 rounds on its own
    assert out["R"].total_amount == Decimal("-0.13")


def test_fact_ids_unique_and_lookups_null_when_unmatched(spark):
    stores = spark.createDataFrame([("S1",), ("S1",), ("S2",)], "store_key string")
    promos = spark.createDataFrame([("P1",)], "promotion_key string")
    rows = [row(f"K{i}", 1, T0, store="S1" if i % 2 else "ZZ") for i in range(20)]
    facts = build_fact_sales(loaded_sales(feed(spark, rows)), stores, promos).collect()
    assert len({r.sales_id for r in facts}) == 20
    assert all((r.store_id is None) == (r.store_key == "ZZ") for r in facts)
    assert len({r.store_id for r in facts if r.store_id is not None}) == 1


def _sales(spark, rows):
    return spark.createDataFrame(
        rows, "sales_id long, store_key string, product_id long, customer_id long, quantity int, total_amount decimal(10,2), discount_amount decimal(10,2), sale_day date"
    )


def test_store_fan_out_matches_literal_double_join(spark):
    stores = spark.createDataFrame(
        [("S1", "One", "R", "Mall", True), ("S2", "Two", "R", "Mall", True)],
        "store_key string, store_name string, region string, store_type string, is_active boolean",
    )
    sales = _sales(
        spark,
        [(1, "S1", 1, 5, 1, Decimal("10.00"), Decimal("1.00"), dt.date(2024, 1, 1)), (2, "S1", 1, None, 2, Decimal("20.00"), None, dt.date(2024, 1, 2))],
    )
    inventory = spark.createDataFrame([("S1", 1, 1), ("S1", 1, 2), ("S1", 1, 3)], "store_key string, product_id long, closing_stock int")
    out = {r.store_key: r for r in store_performance(stores, sales, inventory, fan_out=True).collect()}
    # Brute force: the literal join of both facts on the store.
    literal = (
        stores.join(sales, "store_key", "left")
        .join(inventory.withColumnRenamed("product_id", "ip"), "store_key", "left")
        .groupBy("store_key")
        .agg(F.sum("total_amount").alias("rev"), F.sum("closing_stock").alias("stock"))
        .collect()
    )
    for r in literal:
        assert out[r.store_key].total_revenue == r.rev
        assert (out[r.store_key].current_inventory_value or None) == (r.stock and int(r.stock))
    assert out["S1"].total_revenue == Decimal("90.00") and out["S1"].current_inventory_value == 12
    assert out["S1"].avg_transaction_value == 15.0 and out["S1"].transaction_count == 2
    assert out["S2"].region_rank == 1  # no revenue ranks first, as NULLs sort first descending
    true_totals = {r.store_key: r for r in store_performance(stores, sales, inventory, fan_out=False).collect()}
    assert true_totals["S1"].total_revenue == Decimal("30.00") and true_totals["S1"].current_inventory_value == 6
    assert true_totals["S2"].region_rank == 2


def test_product_tiers(spark):
    products = spark.createDataFrame(
        [(i, f"P{i}", "C", "S", Decimal("1.00")) for i in range(1, 5)],
        "product_id long, product_name string, category string, subcategory string, unit_price decimal(10,2)",
    )
    sales = _sales(
        spark,
        [
            (1, "S1", 1, None, 1001, Decimal("10000.01"), None, dt.date(2024, 1, 1)),
            (2, "S1", 2, None, 1000, Decimal("20000.00"), None, dt.date(2024, 1, 1)),
            (3, "S1", 3, None, 500, Decimal("9000.00"), None, dt.date(2024, 1, 1)),
        ],
    )
    inventory = spark.createDataFrame([], "store_key string, product_id long, closing_stock int")
    tiers = {r.product_id: r.product_performance_category for r in product_performance(products, sales, inventory).collect()}
    assert tiers == {1: "High Performer", 2: "Good Performer", 3: "Low Performer", 4: "No Sales"}


def test_customer_segments_thresholds(spark):
    customers = spark.createDataFrame([(i, "F", "L") for i in range(1, 9)], "customer_id long, first_name string, last_name string")
    as_of = dt.date(2025, 1, 1)
    rows = []
    sid = 0

    def add(cust, n, amount, day):
        nonlocal sid
        for _ in range(n):
            sid += 1
            rows.append((sid, "S1", 1, cust, 1, amount, None, day))

    add(1, 12, Decimal("83.34"), as_of - dt.timedelta(days=400))  # 12 purchases, spend 1000.08
    add(2, 12, Decimal("83.33"), as_of - dt.timedelta(days=400))  # spend 999.96
    add(3, 1, Decimal("1.00"), as_of - dt.timedelta(days=90))
    add(4, 1, Decimal("1.00"), as_of - dt.timedelta(days=91))
    add(5, 1, Decimal("1.00"), as_of - dt.timedelta(days=180))
    add(6, 1, Decimal("1.00"), as_of - dt.timedelta(days=181))
    out = {r.customer_id: r for r in customer_segments(customers, _sales(spark, rows), as_of).collect()}
    assert [out[i].customer_segment for i in range(1, 8)] == ["VIP", "Regular", "Active", "At Risk", "At Risk", "Churned", "Churned"]
    assert out[7].purchase_count == 0 and out[7].total_spend is None
