"""Data-quality checks.

Every check returns a small metrics DataFrame with a ``passed`` column; the
rows being checked never leave the executors. Metrics of one table are
computed in a single aggregation pass (``count_if``, ``min``, ``max``) and
turned into one row per column with ``inline``. Percentages are 0-100 of
all input rows and 0 for an empty input, which passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from stockroom.functions import dates


def _percent(count: Column, total: Column) -> Column:
    return F.coalesce(F.try_divide(count.cast("double"), total.cast("double")) * 100, F.lit(0.0))


def _value(df: DataFrame, col: str) -> Column:
    """Column value with NaN read as missing, as the source systems mean it."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return F.nanvl(c, F.lit(None).cast(df.schema[col].dataType))
    return c


def check_null_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Per column: null_count, null_percentage, passed (no NULL).

    An empty or blank string is not NULL; NaN in a float column is.
    """
    total = F.count(F.lit(1))
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(_value(df, c).isNull()).alias("null_count"),
        )
        for c in required_columns
    ]
    one = df.agg(total.alias("_rows"), F.array(*structs).alias("_m"))
    rows = one.select("_rows", F.inline("_m"))
    return rows.select(
        "column_name",
        "null_count",
        _percent(F.col("null_count"), F.col("_rows")).alias("null_percentage"),
        (F.col("null_count") == 0).alias("passed"),
    )


def count_repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows whose key occurs on more than one row (every such row
    counts; NULL keys equal each other) and all rows.

    A per-key count with a map-side partial step, then a global sum: no key
    is ever collected whole.
    """
    per_key = df.groupBy(*key).agg(F.count("*").alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("repeated"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
    )


def check_duplicates(df: DataFrame, unique_columns: Sequence[str]) -> DataFrame:
    """duplicate_count, duplicate_percentage and passed for a key."""
    counts = count_repeated_keys(df, unique_columns)
    return counts.select(
        F.col("repeated").alias("duplicate_count"),
        _percent(F.col("repeated"), F.col("rows")).alias("duplicate_percentage"),
        (F.col("repeated") == 0).alias("passed"),
    )


def check_value_ranges(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Per column: outliers outside inclusive bounds, observed extremes.

    NULL (and NaN) is no outlier but counts in the denominator.
    """
    structs = []
    for c, (lo, hi) in ranges.items():
        v = _value(df, c)
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias("outlier_count"),
                F.min(v).cast("double").alias("min_value"),
                F.max(v).cast("double").alias("max_value"),
            )
        )
    one = df.agg(F.count(F.lit(1)).alias("_rows"), F.array(*structs).alias("_m"))
    return one.select("_rows", F.inline("_m")).select(
        "column_name",
        "outlier_count",
        _percent(F.col("outlier_count"), F.col("_rows")).alias("outlier_percentage"),
        "min_value",
        "max_value",
        (F.col("outlier_count") == 0).alias("passed"),
    )


def check_referential_integrity(child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """orphaned_count (a NULL foreign key is an orphan), orphaned_percentage, passed.

    Child rows are counted per key before the join, so a key that many rows
    share is one row there.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct().withColumn(
        "_hit", F.lit(True)
    )
    counts = child.groupBy(F.col(foreign_key).alias("_fk")).agg(F.count("*").alias("_n"))
    joined = counts.join(keys, F.col("_fk") == F.col("_pk"), "left")
    none = F.lit(0).cast("bigint")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), none).alias("orphaned_count"),
        F.coalesce(F.sum("_n"), none).alias("_rows"),
    ).select(
        "orphaned_count",
        _percent(F.col("orphaned_count"), F.col("_rows")).alias("orphaned_percentage"),
        (F.col("orphaned_count") == 0).alias("passed"),
    )


def missing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Required names absent from the frame (case-sensitive), in the given order."""
    present = set(df.columns)
    return [c for c in columns if c not in present]


def check_required_columns(df: DataFrame, columns: Sequence[str]) -> bool:
    """True when every required column exists; values are not examined."""
    return not missing_columns(df, columns)


def rule_rows(
    df: DataFrame,
    required: Sequence[str],
    rules: Mapping[str, tuple[Sequence[str], Column]],
    unique_rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Evaluate named rules: one output row per rule, in the given order.

    The first row is ``required_columns`` (1 when a required column is
    absent). ``rules`` maps a rule name to (columns it needs, a condition
    true on a failing row); they are evaluated together in one pass.
    ``unique_rules`` maps a rule name to a key column whose repeated rows
    fail. A rule whose columns are absent is reported failed with count 1,
    without reading values.
    """
    spark = df.sparkSession
    cols = set(df.columns)
    missing = [c for c in required if c not in cols]
    parts = [spark.createDataFrame([("required_columns", 1 if missing else 0, 0)], "rule string, failed_count bigint, _o int")]
    structs = []
    order = 1
    for name, key in (unique_rules or {}).items():
        if key in cols:
            parts.append(count_repeated_keys(df, [key]).select(F.lit(name).alias("rule"), F.col("repeated").alias("failed_count"), F.lit(order).alias("_o")))
        else:
            parts.append(spark.createDataFrame([(name, 1, order)], "rule string, failed_count bigint, _o int"))
        order += 1
    for name, (needs, failing) in rules.items():
        if all(c in cols for c in needs):
            structs.append(
                F.struct(
                    F.lit(name).alias("rule"),
                    F.count_if(F.coalesce(failing, F.lit(False))).alias("failed_count"),
                    F.lit(order).alias("_o"),
                )
            )
        else:
            parts.append(spark.createDataFrame([(name, 1, order)], "rule string, failed_count bigint, _o int"))
        order += 1
    if structs:
        parts.append(df.agg(F.array(*structs).alias("_m")).select(F.inline("_m")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("_o").select("rule", "failed_count", (F.col("failed_count") == 0).alias("passed"))


def check_product_data(df: DataFrame) -> DataFrame:
    """Rules required_columns, unique_product_id, positive_base_price."""
    return rule_rows(
        df,
        ["product_id", "product_name", "category", "base_price"],
        {"positive_base_price": (["base_price"], F.col("base_price") <= 0 if "base_price" in df.columns else F.lit(False))},
        unique_rules={"unique_product_id": "product_id"},
    )


def check_transaction_data(df: DataFrame) -> DataFrame:
    """Rules required_columns, positive_quantity, positive_price, parseable_date."""
    required = ["transaction_key", "product_id", "quantity", "unit_price", "sale_date"]
    cols = set(df.columns)
    return rule_rows(
        df,
        required,
        {
            "positive_quantity": (["quantity"], F.col("quantity") <= 0 if "quantity" in cols else F.lit(False)),
            "positive_price": (["unit_price"], F.col("unit_price") <= 0 if "unit_price" in cols else F.lit(False)),
            "parseable_date": (["sale_date"], ~dates.is_strict_timestamp("sale_date") if "sale_date" in cols else F.lit(False)),
        },
    )


DEFAULT_STATES = ("NY", "NJ", "CA", "OR")


def invalid_state(allowed_states: Sequence[str] = DEFAULT_STATES) -> Column:
    """True unless ``state`` is exactly an allowed code (NULL is invalid)."""
    return ~F.coalesce(F.col("state").isin(list(allowed_states)), F.lit(False))


def check_store_data(df: DataFrame, allowed_states: Sequence[str] = DEFAULT_STATES, unique_key: bool = False) -> DataFrame:
    """Rules required_columns and valid_state (exact match; NULL fails);
    with ``unique_key`` also unique_store_key."""
    required = ["store_key", "store_name", "city", "state"]
    invalid = invalid_state(allowed_states) if "state" in df.columns else F.lit(False)
    return rule_rows(
        df,
        required,
        {"valid_state": (["state"], invalid)},
        unique_rules={"unique_store_key": "store_key"} if unique_key else None,
    )


def run_all_checks(df: DataFrame, config: Mapping) -> DataFrame:
    """Configured null, duplicate and range checks plus their AND.

    Config keys: ``required_columns``, ``unique_columns``, ``range_checks``.
    Returns (check_name, passed); an empty config gives only
    overall_status = true.
    """
    spark = df.sparkSession
    parts = []
    if config.get("required_columns"):
        parts.append(
            check_null_values(df, config["required_columns"]).agg(F.bool_and("passed").alias("passed")).select(
                F.lit("null_values").alias("check_name"), "passed"
            )
        )
    if config.get("unique_columns"):
        parts.append(
            check_duplicates(df, config["unique_columns"]).select(F.lit("duplicates").alias("check_name"), "passed")
        )
    if config.get("range_checks"):
        parts.append(
            check_value_ranges(df, config["range_checks"]).agg(F.bool_and("passed").alias("passed")).select(
                F.lit("value_ranges").alias("check_name"), "passed"
            )
        )
    if not parts:
        return spark.createDataFrame([("overall_status", True)], "check_name string, passed boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # At most three rows: gather them with their AND in one pass.
    gathered = out.agg(F.collect_list(F.struct("check_name", "passed")).alias("_l"), F.bool_and("passed").alias("_all"))
    overall = F.struct(F.lit("overall_status").alias("check_name"), F.col("_all").alias("passed"))
    return gathered.select(F.inline(F.concat("_l", F.array(overall))))
