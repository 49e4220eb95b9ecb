"""Column expressions: phones, postal codes, dates, names, day parts."""

import datetime as dt

from pyspark.sql import functions as F

from stockroom.functions import dates, text


def test_digits_only_keeps_unicode_digits(spark):
    rows = [("+1 (555) 010-2000 x7",), (" n/a ",), ("",), (None,), ("０１２-３",)]
    out = spark.createDataFrame(rows, "p string").select(text.digits_only("p").alias("d")).collect()
    assert [r.d for r in out] == ["155501020007", "", "", None, "０１２３"]


def test_strict_timestamp(spark):
    rows = [("2023-02-30 10:15:00",), (" 2023-01-05 10:00:00 ",), ("",), (None,), ("unknown",), ("2023-01-05",)]
    out = spark.createDataFrame(rows, "s string").select(dates.strict_timestamp("s").alias("t")).collect()
    assert [r.t for r in out] == [None, dt.datetime(2023, 1, 5, 10), None, None, None, None]


def test_flexible_and_day_first_dates(spark):
    df = spark.createDataFrame([("2024-01-02", "1-2-2020"), ("", "31-01-2020"), (None, None)], "a string, b string")
    out = df.select(dates.flexible_timestamp("a").alias("a"), dates.day_first_timestamp("b").alias("b")).collect()
    assert out[0].a == dt.datetime(2024, 1, 2) and out[0].b == dt.datetime(2020, 2, 1)
    assert out[1].a is None and out[1].b == dt.datetime(2020, 1, 31)
    assert out[2].a is None and out[2].b is None


def test_names_and_day_parts(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 5),)], "d date")
    row = df.select(
        dates.month_name_padded("d").alias("m"), dates.day_name_padded("d").alias("n"), dates.day_of_week_sunday0("d").alias("w")
    ).first()
    assert row.m == "January  " and row.n == "Sunday   " and row.w == 0
    hours = spark.range(24).select(dates.day_part(F.col("id")).alias("p")).groupBy("p").count().collect()
    assert {r.p: r["count"] for r in hours} == {"Morning": 7, "Afternoon": 5, "Evening": 4, "Night": 8}


def test_plain_sale_dates_are_cast_and_read_as_the_strict_parser_reads_them(spark):
    # Made up for this test.
    texts = ["2024-02-29 23:59:59", " 2024-01-05 00:00:00 ", "2023-02-29 10:00:00", "2024-01-05 24:00:00", "2024-01-05 10:00:60",
             "2024-01-05T10:00:00", "2024-1-05 10:00:00", "2024-01-05 10:00:00\n", "2024-01-05", "0000-01-05 10:00:00",
             "0001-01-01 00:00:00", "1582-10-10 00:00:00", "9999-12-31 23:59:59", "+12024-01-05 10:00:00", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("read", dates.strict_timestamp("t"))
    parsed = F.when(dates.is_strict_timestamp("t"), F.to_timestamp_ntz(F.trim("t"), F.lit(dates.SALE_TS_FORMAT)))
    assert frame.where(~F.col("read").eqNullSafe(parsed)).select("t").collect() == []
    assert frame.where("t = '2024-02-29 23:59:59'").first().read == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert "try_cast" in frame._jdf.queryExecution().analyzed().toString().lower()
