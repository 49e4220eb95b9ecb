"""Facts stored by month: pruning, joins without a shuffle, and reloads that touch only what changed. All rows are made up."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from stockroom.warehouse.monthly import MonthlyTable


@pytest.fixture()
def table(spark):
    return MonthlyTable(spark, f"sales_{uuid.uuid4().hex[:12]}", "product_id", buckets=3)


def test_a_month_is_read_alone_and_buckets_join_without_a_shuffle(spark, table):
    rows = spark.range(60).select((F.col("id") % 7).alias("product_id"), (202401 + F.col("id") % 3).cast("int").alias("month"), "id")
    table.create(rows)
    january = table.read([202401])
    assert january.count() == 20 and {os.path.dirname(f).rsplit("/", 1)[-1] for f in january.inputFiles()} >= {"month=202401"}
    plan = january._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan or "PartitionFilters: [month" in plan
    other = MonthlyTable(spark, table.name + "_stock", "product_id", buckets=3)
    other.create(rows)
    joined = table.read().hint("merge").join(other.read(), "product_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(Exception, match="no month"):
        MonthlyTable(spark, table.name + "_bad", "product_id").create(rows.withColumn("month", F.lit(None).cast("int")))


def files_by_month(spark, table):
    folder = os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), table.name)
    return {m: sorted(glob.glob(f"{folder}/month={m}/*.parquet")) for m in (202409, 202410, 202411, 202412)}
