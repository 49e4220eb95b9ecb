"""Typed warehouse table contracts: columns, keys, defaults and length limits.

Parquet enforces none of these, so loads conform rows to a contract
(``conform_to_table``) and count violations before writing
(``constraint_violations``); a load with any violation writes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    nullable: bool = True
    default: str | None = None  # a Spark SQL expression, e.g. "true" or "localtimestamp()"
    max_length: int | None = None


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)  # column -> (table, column)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)


def _c(name, dtype, nullable=True, default=None, max_length=None):
    return ColumnSpec(name, dtype, nullable, default, max_length)


# Star schema of the warehouse. Generated ids are widened to bigint.
CONTRACTS: dict[str, TableContract] = {
    "dim_store": TableContract(
        "dim_store",
        (
            _c("store_id", "bigint", False),
            _c("store_key", "string", False, max_length=50),
            _c("store_name", "string", False, max_length=100),
            _c("address", "string"),
            _c("city", "string", max_length=50),
            _c("state", "string", max_length=2),
            _c("zip_code", "string", max_length=10),
            _c("region", "string", max_length=50),
            _c("store_type", "string", max_length=50),
            _c("opening_date", "date"),
            _c("closing_date", "date"),
            _c("is_active", "boolean", default="true"),
            _c("last_update_timestamp", "timestamp_ntz", default="localtimestamp()"),
        ),
        ("store_id",),
        unique=(("store_key",),),
    ),
    "dim_date": TableContract(
        "dim_date",
        (
            _c("date_id", "int", False),
            _c("full_date", "date", False),
            _c("day_of_week", "int"),
            _c("day_name", "string", max_length=10),
            _c("day_of_month", "int"),
            _c("day_of_year", "int"),
            _c("week_of_year", "int"),
            _c("month_number", "int"),
            _c("month_name", "string", max_length=10),
            _c("quarter", "int"),
            _c("year", "int"),
            _c("is_weekend", "boolean"),
            _c("is_holiday", "boolean"),
        ),
        ("date_id",),
        unique=(("full_date",),),
    ),
    "dim_time": TableContract(
        "dim_time",
        (
            _c("time_id", "bigint", False),
            _c("hour_24", "int"),
            _c("hour_12", "int"),
            _c("minute", "int"),
            _c("period", "string", max_length=2),
            _c("day_part", "string", max_length=20),
        ),
        ("time_id",),
    ),
    "dim_promotion": TableContract(
        "dim_promotion",
        (
            _c("promotion_id", "bigint", False),
            _c("promotion_key", "string", False, max_length=50),
            _c("promotion_name", "string", max_length=100),
            _c("description", "string"),
            _c("start_date", "date"),
            _c("end_date", "date"),
            _c("discount_type", "string", max_length=50),
            _c("discount_rate", "decimal(5,2)"),
            _c("minimum_purchase", "decimal(10,2)"),
            _c("is_active", "boolean", default="true"),
        ),
        ("promotion_id",),
        unique=(("promotion_key",),),
    ),
    "dim_customer": TableContract(
        "dim_customer",
        (
            _c("customer_id", "bigint", False),
            _c("first_name", "string"),
            _c("last_name", "string"),
            _c("company", "string"),
            _c("email", "string"),
            _c("phone", "string"),
            _c("registration_date", "timestamp_ntz"),
            _c("city", "string"),
            _c("state", "string"),
            _c("country", "string"),
            _c("postal_code", "string"),
            _c("updated_at", "timestamp_ntz"),
        ),
        ("customer_id",),
    ),
    "dim_product": TableContract(
        "dim_product",
        (
            _c("product_id", "bigint", False),
            _c("product_code", "string"),
            _c("product_name", "string"),
            _c("category", "string"),
            _c("subcategory", "string"),
            _c("supplier_ids", "string"),
            _c("standard_cost", "decimal(19,4)"),
            _c("list_price", "decimal(19,4)"),
            _c("base_price", "decimal(10,2)"),
            _c("unit_price", "decimal(10,2)"),
            _c("reorder_level", "int"),
            _c("target_level", "int"),
            _c("discontinued", "boolean"),
        ),
        ("product_id",),
    ),
    "fact_sales": TableContract(
        "fact_sales",
        (
            _c("transaction_key", "string", False, max_length=50),
            _c("sales_id", "bigint", False),
            _c("date_id", "int"),
            _c("time_id", "bigint"),
            _c("store_key", "string", max_length=50),
            _c("store_id", "bigint"),
            _c("product_id", "bigint"),
            _c("customer_id", "bigint"),
            _c("promotion_id", "bigint"),
            _c("quantity", "int", False),
            _c("unit_price", "decimal(10,2)", False),
            _c("discount_amount", "decimal(10,2)"),
            _c("net_amount", "decimal(10,2)"),
            _c("tax_amount", "decimal(10,2)"),
            _c("total_amount", "decimal(10,2)"),
            _c("payment_method", "string", max_length=50),
            _c("created_timestamp", "timestamp_ntz", default="localtimestamp()"),
        ),
        ("sales_id",),
        unique=(("transaction_key",),),
        foreign_keys={
            "date_id": ("dim_date", "date_id"),
            "time_id": ("dim_time", "time_id"),
            "store_id": ("dim_store", "store_id"),
            "product_id": ("dim_product", "product_id"),
            "customer_id": ("dim_customer", "customer_id"),
            "promotion_id": ("dim_promotion", "promotion_id"),
        },
    ),
    "fact_inventory": TableContract(
        "fact_inventory",
        (
            _c("store_key", "string", max_length=50),
            _c("product_id", "bigint"),
            _c("date_id", "int"),
            _c("opening_stock", "int"),
            _c("received_stock", "int"),
            _c("sold_stock", "int"),
            _c("damaged_stock", "int"),
            _c("closing_stock", "int"),
            _c("minimum_stock_level", "int"),
            _c("maximum_stock_level", "int"),
            _c("reorder_point", "int"),
            _c("stock_value", "decimal(10,2)"),
        ),
        ("store_key", "product_id", "date_id"),
    ),
}


def conform_to_table(df: DataFrame, contract: TableContract) -> DataFrame:
    """Cast to the contract's types and fill omitted columns with their
    default (or NULL). A column present with NULL stays NULL."""
    cols = []
    for spec in contract.columns:
        if spec.name in df.columns:
            cols.append(F.col(spec.name).cast(spec.dtype).alias(spec.name))
        elif spec.default is not None:
            cols.append(F.expr(spec.default).cast(spec.dtype).alias(spec.name))
        else:
            cols.append(F.lit(None).cast(spec.dtype).alias(spec.name))
    return df.select(*cols)


def constraint_violations(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[str | tuple[str, ...]] = (),
    lengths: Mapping[str, int] | None = None,
    foreign_keys: Mapping[str, tuple[DataFrame, str]] | None = None,
) -> DataFrame:
    """Count violations per (constraint_type, column_name), 0 rows included.

    NOT NULL and length checks run in one pass over ``df``. Each foreign key
    and each unique key (one column, or a tuple of them) adds a grouped count,
    so that a value which many rows share is joined as one row. A NULL foreign
    key is no violation.
    """
    lengths = lengths or {}
    foreign_keys = foreign_keys or {}
    structs = [F.struct(F.lit("not_null").alias("t"), F.lit(c).alias("c"), F.count_if(F.col(c).isNull()).alias("n")) for c in not_null]
    structs += [
        F.struct(F.lit("length").alias("t"), F.lit(c).alias("c"), F.count_if(F.length(c) > n).alias("n"))
        for c, n in lengths.items()
    ]
    parts = []
    if structs:
        parts.append(df.agg(F.array(*structs).alias("_m")).select(F.inline("_m")))
    for c, (parent, parent_col) in foreign_keys.items():
        keys = parent.select(F.col(parent_col).alias("_key")).distinct()
        per_value = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("_key")).agg(F.count("*").alias("_k"))
        parts.append(
            per_value.join(keys, "_key", "left_anti")
            .agg(F.coalesce(F.sum("_k"), F.lit(0)).alias("n"))
            .select(F.lit("foreign_key").alias("t"), F.lit(c).alias("c"), "n")
        )
    for key in unique:
        key = (key,) if isinstance(key, str) else key
        c = ",".join(key)
        per_key = df.groupBy(*key).agg(F.count("*").alias("_k"))
        parts.append(
            per_key.agg(F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)).alias("n")).select(
                F.lit("unique").alias("t"), F.lit(c).alias("c"), "n"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.col("t").alias("constraint_type"), F.col("c").alias("column_name"), F.col("n").cast("bigint").alias("violations")
    )


def contract_violations(df: DataFrame, contract: TableContract, parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """All violations of a contract by rows about to be loaded.

    ``parents`` maps a referenced table name to its current rows; foreign
    keys to tables not given are not checked.
    """
    parents = parents or {}
    not_null = [c.name for c in contract.columns if not c.nullable and c.name in df.columns]
    unique = [k for k in (contract.primary_key,) + contract.unique if set(k) <= set(df.columns)]
    lengths = {c.name: c.max_length for c in contract.columns if c.max_length and c.name in df.columns}
    fks = {
        col: (parents[table], pcol)
        for col, (table, pcol) in contract.foreign_keys.items()
        if table in parents and col in df.columns
    }
    return constraint_violations(df, not_null, unique, lengths, fks)
