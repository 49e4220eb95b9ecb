"""Reports over small inputs, with results worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from stockroom import schemas
from stockroom.plans import customers, operations, sales_reports, store_orders
from stockroom.plans.sales import loaded_sales

T0 = dt.datetime(2024, 6, 1, 12)


def rows(frame, *order):
    return [tuple(r) for r in frame.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def sales(spark):
    def sale(key, day, store, product, customer, promotion, quantity, price, rate=0.0, paid="Cash"):
        return (key, 1, day, store, product, customer, promotion, quantity, price, rate, 0.0, paid, T0)

    feed = [
        sale("a", "2024-01-06 09:00:00", "S1", 1, 7, "P1", 2, 10.0, 0.5, "Cash"),  # a Saturday morning
        sale("b", "2024-01-08 13:00:00", "S1", 1, 7, None, 1, 12.0, 0.0, " cash "),  # a Monday afternoon
        sale("c", "2024-02-05 23:00:00", "S2", 2, 8, "P2", 3, 5.0, 0.0, "Card"),
        sale("d", "2024-02-06 23:00:00", None, None, None, "P9", -1, 5.0, 0.0, None),
        sale("e", "2024-03-01 04:00:00", "S1", 2, None, "P1", 1, 5.0, None, "Card"),
        sale("f", "2024-02-30 04:00:00", "S1", 2, None, "P1", 1, 5.0),  # no such day: never loaded
    ]
    return loaded_sales(spark.createDataFrame(feed, schemas.SALES_FEED))


@pytest.fixture(scope="module")
def products(spark):
    def product(number, name, category, price, gone=False):
        return (number, f"C{number}", name, category, None, "1; 2;x", D("3"), D("4"), D("5"), price, 2, 9, gone)

    return spark.createDataFrame(
        [product(1, "Pen", "Office", D("10")), product(1, "Pen", "Office", D("10")), product(2, "Mug", None, D("5"), True)],
        schemas.PRODUCT_CATALOG,
    )


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame(
        [(key, key, None, "X", "NY", None, region, "Mall", None, None, True) for key, region in (("S1", "East"), ("S1", "East"), ("S2", None))],
        schemas.STORE_MASTER,
    )


@pytest.fixture(scope="module")
def promotions(spark):
    day = dt.date
    return spark.createDataFrame(
        [
            ("P1", "One", None, day(2024, 1, 1), day(2024, 1, 31), "Percentage", D("50"), None, True),
            ("P2", "Two", None, day(2024, 2, 1), day(2024, 2, 28), "Bundle", D("0"), None, False),
            ("P3", "Unused", None, None, None, "Bundle", D("0"), None, True),
        ],
        schemas.PROMOTION_LIST,
    )


def test_revenue_by_region_and_month(sales, stores):
    got = rows(sales_reports.monthly_region_revenue(sales, stores), "region", "month_start")
    assert got == [
        (None, dt.date(2024, 2, 1), 1, D("15.00"), D("15.00"), None),
        ("East", dt.date(2024, 1, 1), 2, D("32.00"), D("22.00"), None),
        ("East", dt.date(2024, 3, 1), 1, D("5.00"), None, None),  # February is missing, so there is no change to report
    ]


def test_sales_by_time_of_day_and_week(sales):
    got = rows(sales_reports.day_part_sales(sales), "day_part", "day_of_week")
    assert [r[:5] for r in got] == [
        ("Afternoon", 1, 1, 1, D("12.00")),
        ("Morning", 6, 1, 2, D("20.00")),
        ("Night", 1, 1, 3, D("15.00")),
        ("Night", 2, 1, -1, D("-5.00")),
        ("Night", 5, 1, 1, D("5.00")),
    ]
    first_store = {r[0]: r for r in rows(sales_reports.weekday_weekend_sales(sales), "store_key")}["S1"]
    assert first_store[1:3] == (D("17.00"), D("20.00")) and first_store[4:] == (2, 1)
    assert first_store[3] == pytest.approx(20 / 37 * 100)


def test_promotions(sales, promotions):
    got = {r[0]: r[3:] for r in rows(sales_reports.promotion_results(sales, promotions), "promotion_key")}
    assert got["P1"] == (2, D("25.00"), D("10.00"), 1, 1)
    assert got["P2"][0] == 1 and got["P3"][0] == 0 and set(got) == {"P1", "P2", "P3"}
    wrong = rows(sales_reports.promotion_window_mismatch(sales, promotions), "transaction_key")
    assert [(r[0], r[3]) for r in wrong] == [("c", "inactive"), ("d", "unknown_promotion"), ("e", "outside_window")]


def test_payment_methods_are_compared_without_case_and_blanks(sales):
    got = {r[0]: r[1:] for r in rows(sales_reports.payment_method_mix(sales), "payment_method")}
    assert got["cash"][:2] == (2, D("32.00")) and got["card"][:2] == (2, D("20.00")) and got[None][:2] == (1, D("-5.00"))
    assert got["cash"][2] == pytest.approx(32 / 47 * 100)


def test_product_reports(sales, products):
    top = rows(sales_reports.top_products_per_category(sales, products, top=1), "product_id")
    assert [(r[1], r[3], r[5]) for r in top] == [(1, D("32.00"), 1), (2, D("20.00"), 1)]
    gone = rows(sales_reports.discontinued_product_sales(sales, products), "product_id")
    assert gone == [(2, "Mug", 2, 4, D("20.00"), dt.date(2024, 3, 1))]
    strayed = {r[0]: r[2:4] for r in rows(sales_reports.price_deviation_report(sales, products), "product_id")}
    assert strayed == {1: (2, 1), 2: (2, 0)}  # 12 is more than a tenth above 10


def test_days_far_from_the_mean(spark):
    day = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(20)]
    frame = spark.createDataFrame([("S", d, D("10.00")) for d in day[:-1]] + [("S", day[-1], D("500.00"))], "store_key string, sale_day date, total_amount decimal(10,2)")
    got = rows(sales_reports.daily_revenue_outliers(frame), "sale_day")
    assert [r[1] for r in got] == [day[-1]] and got[0][5] == pytest.approx(19**0.5)


def test_retries_and_corrections_are_counted(spark):
    later = T0 + dt.timedelta(hours=1)
    first = ("a", 1, "2024-01-01 00:00:00", "S", 1, None, None, 1, 1.0, None, None, None, T0)
    feed = [first, first, (*first[:1], 2, *first[2:]), (*first[:1], 3, *first[2:7], 9, *first[8:12], later)]
    got = rows(sales_reports.latest_sale_versions(spark.createDataFrame(feed, schemas.SALES_FEED)), "transaction_key")
    assert got == [("a", "2024-01-01 00:00:00", "S", 1, 9, 1.0, later, 4, 2)]


@pytest.fixture(scope="module")
def moves(spark):
    def move(number, kind, day, quantity, product=1, store="S1"):
        return (number, kind, day and dt.datetime(2024, 1, day, 8), product, store, quantity, None, None, None)

    return spark.createDataFrame(
        [move(1, 1, 2, 10), move(2, 2, 2, 3), move(3, 4, 5, 6), move(4, 3, 6, 50), move(5, 1, None, 99), move(6, 2, 3, 1, product=5)],
        schemas.STOCK_MOVES,
    )


@pytest.fixture(scope="module")
def documents(spark):
    def document(key, customer, updated, email, registered="2024-01-15", city="A"):
        return (key, customer, "Ann", "Lee", "Co", email, "1-2", registered, city, None, "US", "1", updated and dt.datetime(2024, 1, updated))

    return spark.createDataFrame(
        [
            document("d0", 7, None, "old@x.example"),
            document("d1", 7, 1, "a@x.example"),
            document("d2", 7, 1, " A@X.example "),  # same time as d1, greater id
            document("d3", 7, 2, " A@X.example "),  # nothing changed
            document("d4", 7, 3, " A@X.example ", city="B"),
            document("d5", 8, 1, "a@x.example", registered=""),
            document("d6", None, 1, "a@x.example"),
        ],
        schemas.CUSTOMER_DOCS,
    )


def test_customer_history_starts_a_version_only_on_a_change(documents):
    got = rows(customers.customer_history(documents), "customer_id", "version")
    day = [None] + [dt.datetime(2024, 1, n) for n in range(1, 4)]
    assert [(*r[:5], r[8], r[11]) for r in got] == [
        (7, 1, None, day[1], False, "old@x.example", "A"),
        (7, 2, day[1], day[3], False, " A@X.example ", "A"),
        (7, 3, day[3], None, True, " A@X.example ", "B"),
        (8, 1, day[1], None, True, "a@x.example", "A"),
    ]


def test_shared_emails_and_cohorts(documents, sales):
    current = customers.upsert_customers(documents)
    assert rows(customers.customer_contact_duplicates(current), "email") == [("a@x.example", [7, 8], 2)]
    january = dt.date(2024, 1, 1)
    assert rows(customers.customer_cohorts(current, sales), "cohort_month") == [(january, january, 1, 1, 2, D("32.00"))]


def test_shop_reports(spark, products, documents):
    staff = spark.createDataFrame([(n, "Jo", f"No{n}", None, None, None, None, "WA", None) for n in (1, 2, 3)], schemas.STAFF_ROSTER)
    ordered = dt.datetime(2024, 1, 31, 12)
    orders = spark.createDataFrame(
        [(1, 1, 7, ordered, ordered + dt.timedelta(hours=6), D("1"), None, 3), (2, 2, 8, ordered, ordered - dt.timedelta(hours=2), D("0"), None, 3),
         (3, None, None, ordered, None, None, None, 0)],
        schemas.SHOP_ORDERS,
    )
    details = spark.createDataFrame(
        [(1, 1, 1, D("2"), D("10"), 0.5, 1, None), (2, 2, 2, D("1"), D("10"), 0.0, 1, None), (3, 99, 1, D("1"), D("10"), 0.0, 1, None)],
        schemas.ORDER_DETAILS,
    )

    def by(dimension, **tables):
        return rows(operations.sales_by_dimension(details, orders, dimension, **tables), "amount", "lines")

    assert sorted(by("category", products=products), key=str) == [("Office", 10.0, 1), (None, 10.0, 1)]
    assert [r[:4] for r in sorted(by("product", products=products))] == [(1, "Pen", 10.0, 1), (2, "Mug", 10.0, 1)]
    assert by("country", customers=documents) == [("US", 20.0, 2)] and by("company", customers=documents) == [("Co", 20.0, 2)]
    assert sorted(by("employee", staff=staff)) == [(1, "Jo No1", 10.0, 1), (2, "Jo No2", 10.0, 1)]
    ranked = rows(operations.employee_order_ranking(staff, orders, details), "employee_id")
    assert ranked == [(1, "WA", 1, 10.0, 1), (2, "WA", 1, 10.0, 1), (3, "WA", 0, 0.0, 3)]
    assert rows(operations.order_fulfilment_times(orders), "month_start") == [(dt.date(2024, 1, 1), 3, 2, 2.0, 6.0, 1)]
    values = rows(operations.filter_value_lists(products, documents, staff), "dimension", "value")
    assert values[:2] == [("category", None), ("category", "Office")] and len(values) == 9


def test_store_order_documents(spark):
    def line(key, shipped, postal="501"):
        return (key, "o1", 1, "3-2-2024", shipped, "Fast", None, None, None, None, None, postal, "West", "Office", None, "Pen", 10.0, 2, 0.25)

    orders = spark.createDataFrame([line("d1", "05-02-2024"), line("d2", "05-02-2024"), line("d3", "")], schemas.STORE_ORDERS)
    transformed = store_orders.store_orders_transform(orders).where("doc_id = 'd1'").first()
    assert (transformed.total_amount, transformed.discount_amount, transformed.final_amount) == (20.0, 5.0, 15.0)
    assert (transformed.order_month, transformed.ship_quarter, transformed.ship_date) == (2, 1, dt.datetime(2024, 2, 5))
    cleaned = store_orders.order_address_cleaning(orders)
    assert cleaned.count() == 2 and {(r.postal_code, r.city) for r in cleaned.collect()} == {("00501", "Unknown")}
    assert rows(store_orders.store_orders_region_summary(orders), "region") == [("West", "Office", 2024, 1, 2, 4, 40.0, 30.0)]
    assert rows(store_orders.shipping_delay_by_region(orders), "region") == [("West", "Fast", 2, 1, 2.0, 2)]
