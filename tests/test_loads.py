"""Warehouse writes, incremental and resumable loads, and the customer merge."""

import datetime as dt

import pytest

from stockroom.plans.customers import merge_customers, upsert_customers
from stockroom.schemas import CUSTOMER_DOCS

FIXED = ["transaction_key", "date_id", "time_id", "store_key", "store_id", "product_id", "customer_id", "promotion_id",
         "quantity", "unit_price", "discount_amount", "net_amount", "tax_amount", "total_amount", "payment_method"]


def test_write_modes(spark, warehouse):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    warehouse.write(df, "t", "errorifexists")
    with pytest.raises(FileExistsError):
        warehouse.write(df, "t", "errorifexists")
    warehouse.write(df, "t", "append")
    assert warehouse.read("t").count() == 4
    warehouse.write(df, "t", "ignore")
    assert warehouse.read("t").count() == 4
    warehouse.write(df.limit(1), "t", "overwrite")
    assert warehouse.read("t").count() == 1


def test_customer_merge_idempotent_and_order_free(spark, warehouse):
    t = dt.datetime(2024, 1, 1)
    # Made-up customer documents for the test.
    docs = [
        ("d1", 1, "Ann", "Lee", None, "a@x.example", "555-0101", "2020-01-01", "C", "S", "US", "1", t),
        ("d2", 1, "Ann", "Lee", None, "a@x.example", "555-0199", "2020-01-01", "C", "S", "US", "1", t + dt.timedelta(days=1)),
        ("d3", 2, "Bo", "Ray", None, None, " n/a ", "", "C", "S", "US", "2", t),
    ]
    df = spark.createDataFrame(docs, CUSTOMER_DOCS)
    once = sorted(tuple(r) for r in merge_customers(df, warehouse).collect())
    twice = sorted(tuple(r) for r in merge_customers(df, warehouse).collect())
    assert once == twice
    other = warehouse.__class__(spark, warehouse.root + "-split")
    merge_customers(df.where("doc_id = 'd2'"), other)
    split = sorted(tuple(r) for r in merge_customers(df.where("doc_id != 'd2'"), other).collect())
    assert split == once == sorted(tuple(r) for r in upsert_customers(df).collect())
    by_id = {r[0]: r for r in once}
    assert by_id[1][5] == "5550199" and by_id[2][4] == "" and by_id[2][5] == "" and by_id[2][6] is None
