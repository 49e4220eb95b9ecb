"""Load of the operational shop tables with their keys enforced.

Each table is checked before it is stored: required values, references to
parent tables (as loaded, so a rejected order also rejects its lines), then
the primary key. Rejected rows are kept with the first reason that applies.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans.purchasing import purchase_order_details, purchase_orders
from stockroom.session import run_folder
from stockroom.sources.tables import RawTables
from stockroom.warehouse.sinks import Warehouse

REJECTED_TABLE = "rejected_rows"


@dataclass(frozen=True)
class ShopTable:
    """Keys of one table. ``source_id`` names the column that identifies a source row."""

    name: str
    source_id: str
    primary_key: tuple[str, ...]
    required: tuple[str, ...] = ()
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)  # column -> (table, column)


SHOP_TABLES = (
    ShopTable("purchase_orders", "line_no", ("id",), references={"created_by": ("staff_roster", "employee_id")}),
    ShopTable(
        "purchase_order_details",
        "line_no",
        ("id",),
        required=("purchase_order_id", "quantity", "unit_cost"),
        references={"purchase_order_id": ("purchase_orders", "id"), "product_id": ("product_catalog", "product_id")},
    ),
    ShopTable(
        "orders",
        "order_id",
        ("order_id",),
        references={"employee_id": ("staff_roster", "employee_id"), "customer_id": ("customer_docs", "customer_id")},
    ),
    ShopTable(
        "order_details",
        "detail_id",
        ("detail_id",),
        references={"order_id": ("orders", "order_id"), "product_id": ("product_catalog", "product_id")},
    ),
    ShopTable(
        "inventory_transactions",
        "move_id",
        ("move_id",),
        references={
            "product_id": ("product_catalog", "product_id"),
            "purchase_order_id": ("purchase_orders", "id"),
            "customer_order_id": ("orders", "order_id"),
        },
    ),
    ShopTable("order_lines", "doc_id", ("order_ref", "line_no")),
)


def with_reasons(rows: DataFrame, table: ShopTable, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``reason``: why a row can't be stored, or NULL.

    Of rows with the same primary key that pass the other checks, the one with
    the smallest source id is stored.
    """
    columns = rows.columns
    missing = F.lit(False)
    for column in (*table.primary_key, *table.required):
        missing = missing | F.col(column).isNull()
    unmatched = F.lit(False)
    for number, (column, (parent, parent_column)) in enumerate(table.references.items()):
        key, found = f"_key{number}", f"_found{number}"
        keys = parents[parent].select(F.col(parent_column).alias(key)).where(F.col(key).isNotNull()).distinct()
        rows = rows.join(keys.withColumn(found, F.lit(True)), F.col(column) == F.col(key), "left")
        unmatched = unmatched | (F.col(column).isNotNull() & F.col(found).isNull())
    reason = F.when(missing, "not_null").when(unmatched, "foreign_key")
    checked = rows.select(*columns, reason.alias("reason"))
    first = checked.where("reason IS NULL").groupBy(*table.primary_key).agg(F.min(table.source_id).alias("_first"))
    repeated = F.col("reason").isNull() & (F.col(table.source_id) > F.col("_first"))
    return checked.join(first, list(table.primary_key), "left").select(
        *columns, F.when(repeated, "primary_key").otherwise(F.col("reason")).alias("reason")
    )


def load_shop_tables(sources: Mapping[str, DataFrame], references: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store the shop tables of ``sources``, parents first, and the rejected rows.

    ``references`` holds the tables that are referred to but not loaded here.
    Returns one row (table_name, source_id, reason) per rejected row.
    """
    parents = dict(references)
    rejected = []
    for table in SHOP_TABLES:
        # The checked rows are written once; both outcomes are then plain scans of them.
        checked = warehouse.overwrite(with_reasons(sources[table.name], table, parents), f"{table.name}_checked")
        stored = checked.where("reason IS NULL").drop("reason")
        parents[table.name] = warehouse.overwrite(stored, table.name)
        rejected.append(
            checked.where("reason IS NOT NULL").select(
                F.lit(table.name).alias("table_name"), F.col(table.source_id).cast("string").alias("source_id"), "reason"
            )
        )
    rows = rejected[0]
    for more in rejected[1:]:
        rows = rows.unionByName(more)
    return warehouse.overwrite(rows, REJECTED_TABLE)


def shop_database_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    sources = {
        "purchase_orders": purchase_orders(raw.dump_lines, keep=("line_no",)),
        "purchase_order_details": purchase_order_details(raw.dump_lines, keep=("line_no",)),
        "orders": raw.shop_orders,
        "order_details": raw.order_details,
        "inventory_transactions": raw.stock_moves,
        "order_lines": raw.store_orders,
    }
    references = {name: getattr(raw, name) for name in ("staff_roster", "customer_docs", "product_catalog")}
    return load_shop_tables(sources, references, Warehouse(spark, run_folder(spark, "warehouse")))
