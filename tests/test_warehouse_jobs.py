"""Loads into a warehouse: lasting ids, dimensions, refreshes and rejected rows. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from stockroom import schemas
from stockroom.plans import calendar, shop_load
from stockroom.sources.documents import read_documents
from stockroom.sources.tables import RawTables
from stockroom.warehouse.contracts import constraint_violations


def feed(spark, *sales):
    at = dt.datetime(2024, 1, 2)
    return spark.createDataFrame([(k, 1, "2024-01-01 10:00:00", s, 1, 1, None, 1, 1.0, 0.0, 0.0, None, at) for k, s in sales], schemas.SALES_FEED)


def store_list(spark, *keys, state="NY"):
    return spark.createDataFrame([(k, k, None, "X", state, None, None, None, None, None, None) for k in keys], schemas.STORE_MASTER)


def test_calendar_reaches_every_fact_and_stays_when_loaded_again(spark, warehouse):
    sales = spark.createDataFrame([(dt.date(2019, 12, 30),)], "sale_day date")
    moves = spark.createDataFrame([(dt.datetime(2025, 1, 2, 5),), (None,)], "created_at timestamp_ntz")
    days = calendar.load_calendar(sales, moves, warehouse)
    assert days.count() == (dt.date(2025, 1, 2) - dt.date(2019, 12, 30)).days + 1
    first = days.orderBy("full_date").first()
    assert (first.date_id, first.day_of_week, first.day_name, first.week_of_year, first.is_weekend) == (20191230, 1, "Monday   ", 1, False)
    hours = {r.hour_24: (r.time_id, r.hour_12, r.period, r.day_part) for r in warehouse.read("dim_time").collect()}
    assert len(hours) == 24 and hours[0] == (1, 0, "AM", "Night") and hours[17] == (18, 5, "PM", "Evening")
    calendar.load_calendar(sales, moves, warehouse)
    assert len(warehouse.segments("dim_date")) == len(warehouse.segments("dim_time")) == 1


def test_each_rejected_row_names_its_first_reason(spark):
    table = shop_load.ShopTable("lines", "source", ("order", "line"), ("amount",), {"item": ("items", "id")})
    frame = spark.createDataFrame(
        [(9, "o", 1, 1, 5), (10, "o", 1, 1, 5), (8, "o", 1, 1, 6), (7, "o", None, 1, 6), (6, "o", 2, None, 5), (5, "o", 3, 1, None)],
        "source long, order string, line int, amount int, item long",
    )
    checked = shop_load.with_reasons(frame, table, {"items": spark.createDataFrame([(5,), (5,), (None,)], "id long")})
    reasons = {r.source: r.reason for r in checked.collect()}
    assert reasons == {9: None, 10: "primary_key", 8: "foreign_key", 7: "not_null", 6: "not_null", 5: None}


def test_lines_of_a_rejected_order_are_rejected(spark, warehouse, sf0001):
    raw = RawTables(spark, sf0001)
    none = {"purchase_orders": "id bigint, created_by bigint, line_no bigint",
            "purchase_order_details": "id bigint, purchase_order_id bigint, product_id bigint, quantity int, unit_cost int, line_no bigint",
            "inventory_transactions": schemas.STOCK_MOVES, "order_lines": schemas.STORE_ORDERS}
    sources = {name: spark.createDataFrame([], schema) for name, schema in none.items()}
    sources["orders"] = spark.createDataFrame([(1, -5, None, None, None, None, None, 0), (2, None, None, None, None, None, None, 0)], schemas.SHOP_ORDERS)
    sources["order_details"] = spark.createDataFrame([(n, n, None, D("1"), None, 0.0, None, None) for n in (1, 2)], schemas.ORDER_DETAILS)
    references = {name: getattr(raw, name) for name in ("staff_roster", "customer_docs", "product_catalog")}
    rejected = shop_load.load_shop_tables(sources, references, warehouse)
    assert sorted(tuple(r) for r in rejected.collect()) == [("order_details", "1", "foreign_key"), ("orders", "1", "foreign_key")]
    assert [r.detail_id for r in warehouse.read("order_details").collect()] == [2]


def test_document_filters_compare_exactly(spark, tmp_path):
    folder = str(tmp_path / "docs")
    spark.createDataFrame([("a", "5", 5), ("b", "", None), ("c", None, 6)], "k string, t string, n int").write.json(folder)

    def found(**query):
        return "".join(sorted(r.k for r in read_documents(spark, folder, "k string, t string, n int", query).collect()))

    assert (found(), found(t="5"), found(t=5), found(n=5), found(n="5")) == ("abc", "a", "", "a", "")
    assert (found(t=None), found(t=""), found(other=None), found(other="x"), found(n=6, t=None)) == ("c", "b", "abc", "", "c")


def test_repeated_composite_keys_are_counted(spark):
    frame = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "a int, b int")
    assert [tuple(r) for r in constraint_violations(frame, unique=[("a", "b")]).collect()] == [("unique", "a,b", 2)]
