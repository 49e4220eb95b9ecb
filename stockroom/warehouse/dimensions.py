"""Generated calendar and clock dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import dates

DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_DAYS = 1826


def build_dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, days: int = DEFAULT_DAYS, pad_names: bool = True) -> DataFrame:
    """One row per day from ``start`` for ``days`` days.

    Sunday is day 0, weeks are ISO weeks, the weekend is days 0 and 6, and
    day and month names are blank-padded to nine characters.
    """
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        dates.date_id("full_date").alias("date_id"),
        "full_date",
        dates.day_of_week_sunday0("full_date").alias("day_of_week"),
        dates.day_name_padded("full_date", pad_names).alias("day_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofyear("full_date").alias("day_of_year"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.month("full_date").alias("month_number"),
        dates.month_name_padded("full_date", pad_names).alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        dates.day_of_week_sunday0("full_date").isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def build_dim_time(spark: SparkSession) -> DataFrame:
    """24 hourly rows: time_id = hour + 1; hour_12 is h - 12 above 12, else
    h (midnight is 0); AM below 12; day parts as ``dates.day_part``."""
    h = F.col("id").cast("int")
    return spark.range(24).select(
        (F.col("id") + 1).alias("time_id"),
        h.alias("hour_24"),
        F.when(h > 12, h - 12).otherwise(h).alias("hour_12"),
        F.lit(0).alias("minute"),
        F.when(h < 12, "AM").otherwise("PM").alias("period"),
        dates.day_part(h).alias("day_part"),
    )
