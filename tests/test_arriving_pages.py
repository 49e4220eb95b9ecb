"""Pages that arrive one after another: landing, daily revenue with closing days, and quality history. All rows are made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.plans.delivery_quality import TABLE, add_pages
from stockroom.streaming.revenue_stream import CLOSED_TABLE, COUNTED_TABLE, OPEN_TABLE, RevenueState, counted_records, daily_revenue

T = dt.datetime


def sale(key, day, quantity, at, page=1, store="S1"):
    return (key, page, f"{day} 10:00:00", store, 1, 1, None, quantity, 2.0, 0.0, 0.0, "Cash", at)


def first_arrival_totals(rows):
    """Transactions, revenue and late rows per store and day, computed directly."""
    first, totals = {}, defaultdict(lambda: [0, D(0), 0])
    for row in sorted(rows, key=lambda r: (r[12], r[1])):
        if row[7] is not None:
            first.setdefault(row[0], row)
    for row in first.values():
        day = dt.date.fromisoformat(row[2][:10])
        total = totals[row[3], day]
        if row[12] > T.combine(day, dt.time()) + dt.timedelta(days=3):
            total[2] += 1
        else:
            total[0] += 1
            total[1] += D(str(2 * row[7]))
    return {k: tuple(v) for k, v in totals.items()}


def test_closed_days_keep_their_totals_and_know_their_sales(spark, warehouse):
    draw, start, pages = random.Random(1), T(2024, 1, 1), []
    for page in range(12):  # one page every eight days
        at = start + dt.timedelta(days=8 * page)
        rows = [sale(f"p{page}-{k}", (at - dt.timedelta(days=draw.randint(0, 5))).date(), k, at, page, draw.choice(["S1", None])) for k in range(1, 20)]
        if page:  # retries and corrections of the page before
            rows += [(*r[:7], r[7] + 5, *r[8:12], at) for r in pages[-1][:5]]
        pages.append(rows)
    pages[8].append(sale("sixty days late", "2024-01-05", 7, start + dt.timedelta(days=64), 8))
    pages[9].append((*pages[4][0][:7], 1000, *pages[4][0][8:12], start + dt.timedelta(days=72)))  # a correction after forty days
    batches = [counted_records(spark.createDataFrame(rows, schemas.SALES_FEED)) for rows in pages]
    state = RevenueState(warehouse)
    for number, batch in enumerate(batches[:7], 1):
        state.add(batch, number)
    state = RevenueState(warehouse)  # started again, with the last micro-batch replayed
    for number, batch in enumerate(batches[6:], 7):
        state.add(batch, number)
    found = {(r.store_key, r.sale_day): (r.transactions, r.revenue, r.late_rows) for r in daily_revenue(warehouse).collect()}
    everything = [row for rows in pages for row in rows]
    assert found == first_arrival_totals(everything) and found["S1", dt.date(2024, 1, 5)][2] >= 1
    # Arrivals of closed days are gone, and their corrections leave nothing behind.
    still_open, last, _ = state.open_arrivals(1 << 62)
    assert last == 12 and still_open.count() < 60
    size = lambda: (warehouse.read(CLOSED_TABLE).count(), warehouse.read(COUNTED_TABLE).count())
    before = size()
    state.add(counted_records(spark.createDataFrame([(*r[:7], 3, *r[8:12], start + dt.timedelta(days=88)) for r in pages[0]], schemas.SALES_FEED)), 13)
    assert size() == before and daily_revenue(warehouse).count() == len(found)
    assert len(warehouse.segments(OPEN_TABLE)) < 12


def test_quality_history_grows_without_older_pages(spark, warehouse):
    row = lambda page, key, quantity=1, store="S1": sale(key, "2024-01-01", quantity, T(2024, 1, 1), page, store)
    feed = lambda rows: spark.createDataFrame(rows, schemas.SALES_FEED)
    first = [row(300, "a"), row(300, "a", 0), row(300, "b", 101, None), row(1, "c", None), row(1, "a", 100)]
    assert sorted(map(tuple, add_pages(feed(first), warehouse).collect())) == [(1, 2, 0, 0, 2, 2), (300, 3, 1, 2, 5, 3)]
    # Page 300 comes again and is not looked at; 301 builds on what is stored.
    later = add_pages(feed([row(300, "zzz"), row(301, "a"), row(301, "new", -1)]), warehouse).collect()
    assert sorted(map(tuple, later)) == [(1, 2, 0, 0, 2, 2), (300, 3, 1, 2, 5, 3), (301, 2, 0, 1, 7, 4)]
    files = warehouse.segments(TABLE)
    add_pages(feed(first), warehouse)
    assert warehouse.segments(TABLE) == files
    assert add_pages(feed([]), warehouse.__class__(spark, warehouse.root + "-empty")).count() == 0


def test_distinct_transactions_so_far_are_close(spark, warehouse):
    pages = spark.range(60_000).select(
        F.floor(F.col("id") / 100).cast("bigint").alias("batch_id"), F.concat(F.lit("T"), F.pmod(F.hash("id"), F.lit(50_000))).alias("transaction_key"),
        F.lit("S").alias("store_key"), F.lit(1).alias("product_id"), F.lit("x").alias("sale_date"), F.lit(1).alias("quantity"),
    ).checkpoint()
    seen, exact = set(), {}
    for page, keys in sorted(pages.groupBy("batch_id").agg(F.collect_set("transaction_key")).collect()):
        seen.update(keys)
        exact[page] = len(seen)
    add_pages(pages.where("batch_id < 350"), warehouse)
    found = {r.batch_id: r.transactions_so_far for r in add_pages(pages, warehouse).collect()}
    errors = sorted(abs(found[p] / n - 1) for p, n in exact.items())
    assert len(found) == 600 and errors[570] < 0.05 and errors[-1] < 0.1
