"""Customer details at the time of a sale, misspelt names, outlying days and stock at cost. All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal as D

from stockroom import schemas
from stockroom.plans.customer_details import customer_details_at_sale
from stockroom.plans.customers import customer_history
from stockroom.plans.misspelt_customers import misspelt_customer_groups, one_change_links
from stockroom.plans.sales_reports import daily_revenue_outliers

T = dt.datetime


def test_each_sale_has_the_details_of_its_time(spark):
    document = lambda n, customer, city, at: (f"d{n}", customer, "Ann", "Lee", None, "a@x.example", "5", "2020-01-01", city, "NY", "US", "1", at)
    history = customer_history(spark.createDataFrame([
        document(1, 1, "Albany", T(2024, 1, 10)), document(2, 1, "Buffalo", T(2024, 2, 10)), document(3, 1, "Utica", T(2024, 3, 10)),
        document(4, 2, "Troy", None), document(5, 2, "Rome", T(2024, 2, 1)),
    ], schemas.CUSTOMER_DOCS))
    times = {"before": T(2024, 1, 1), "first": T(2024, 1, 10), "last moment": T(2024, 2, 9, 23, 59, 59), "change": T(2024, 2, 10), "now": T(2025, 1, 1)}
    sales = [(k, at, "S1", 1, D("1.00")) for k, at in times.items()]
    sales += [("unknown start", T(2020, 1, 1), "S1", 2, D("1.00")), ("nobody", T(2024, 1, 1), "S1", None, None), ("no history", T(2024, 1, 1), None, 9, None)]
    sales += [(f"many {k}", T(2024, 2, 20), "S1", 1, D("1.00")) for k in range(50)]
    frame = spark.createDataFrame(sales, "transaction_key string, sale_ts timestamp_ntz, store_key string, customer_id bigint, total_amount decimal(10,2)")
    for hot_rows in (10, 1_000_000):  # the first cuts customer 1 into parts
        rows = customer_details_at_sale(frame, history, hot_rows).collect()
        found = {r.transaction_key: (r.version, r.city) for r in rows}
        assert len(rows) == len(sales)
        assert [found[k] for k in times] == [(1, "Albany"), (1, "Albany"), (1, "Albany"), (2, "Buffalo"), (3, "Utica")]
        assert found["unknown start"] == (1, "Troy") and found["nobody"] == found["no history"] == (None, None)
        assert {found[f"many {k}"] for k in range(50)} == {(2, "Buffalo")}


def one_change(a, b):
    if a == b or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1:
        return True
    if abs(len(a) - len(b)) == 1:
        short, long = sorted((a, b), key=len)
        return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))
    return len(a) == len(b) and any(a[:k] + a[k + 1] + a[k] + a[k + 2 :] == b for k in range(len(a) - 1))


def test_misspelt_names_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    name = lambda: "".join(draw.choices("abé", k=draw.randint(1, 4)))
    records = [(f"r{k}", name(), name(), draw.choice(["501", "00501", " 00501 ", "12345"])) for k in range(150)]
    records += [("blank", " ", "a", "501"), ("none", None, "a", "501"), ("no code", "a", "a", None), ("case", " A", "B ", "777"), ("same", "a", "b", "00777")]
    usable = [(r, f"{f.strip()} {n.strip()}".lower(), c.strip().zfill(5)) for r, f, n, c in records if f and f.strip() and n and c]
    group = {r: {r} for r, _, _ in usable}
    for r, a, c in usable:
        for s, b, d in usable:
            if r < s and c == d and group[r] is not group[s] and one_change(a, b):
                group[r] |= group[s]
                group.update({member: group[r] for member in group[s]})
    expected = {(r, min(g), len(g)) for r, g in group.items() if len(g) > 1}
    found = misspelt_customer_groups(spark.createDataFrame(records, "record_id string, first_name string, last_name string, postal_code string"))
    assert {tuple(r) for r in found.collect()} == expected and ("same", "case", 2) in expected


def test_what_remains_of_names_is_shuffled_once(spark):
    people = spark.createDataFrame([(1, "00501\x01ann lee"), (2, "00501\x01ann le"), (3, "00501\x01nan lee"), (4, "00502\x01ann lee")], "id long, person string")
    links = one_change_links(people)
    assert {frozenset(link) for link in links.collect()} == {frozenset({1, 2}), frozenset({1, 3})}
    assert links._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def test_sales_without_a_store_have_outlying_days_too(spark):
    sales = [(None, dt.date(2024, 1, 1) + dt.timedelta(days=k), D(100 if k == 20 else 1)) for k in range(30)]
    rows = daily_revenue_outliers(spark.createDataFrame(sales, "store_key string, sale_day date, total_amount decimal(10,2)")).collect()
    assert [(r.store_key, r.sale_day, r.revenue) for r in rows] == [(None, dt.date(2024, 1, 21), 100.0)]
