"""Load of the date and time dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans.sales import loaded_sales
from stockroom.session import run_folder
from stockroom.sources.tables import RawTables
from stockroom.warehouse.dimensions import DEFAULT_DAYS, DEFAULT_START, build_dim_date, build_dim_time
from stockroom.warehouse.sinks import Warehouse


def load_calendar(sales: DataFrame, moves: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store ``dim_date`` and ``dim_time`` so that every sale and stock movement finds its day and hour.

    The default calendar grows at either end as far as the facts reach. Tables
    that already hold these days and hours are left as they are. Returns the
    stored days.
    """
    spark = warehouse.spark
    days = sales.select(F.col("sale_day").alias("day")).unionByName(moves.select(F.to_date("created_at").alias("day")))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    start, end = DEFAULT_START, DEFAULT_START + dt.timedelta(days=DEFAULT_DAYS - 1)
    if first is not None:
        start, end = min(start, first), max(end, last)
    if not warehouse.exists("dim_time"):
        warehouse.overwrite(build_dim_time(spark), "dim_time")
    if warehouse.exists("dim_date"):
        stored = warehouse.read("dim_date")
        if tuple(stored.agg(F.min("full_date"), F.max("full_date")).first()) == (start, end):
            return stored
    return warehouse.overwrite(build_dim_date(spark, start, (end - start).days + 1), "dim_date")


def calendar_dimension_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return load_calendar(loaded_sales(raw.sales_feed), raw.stock_moves, Warehouse(spark, run_folder(spark, "warehouse")))
