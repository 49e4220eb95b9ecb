"""Quality checks: passing, failing and empty inputs."""

from stockroom.operators import quality
from stockroom.warehouse.contracts import constraint_violations


def test_null_check_counts_nan_and_not_blank(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, ""), (float("nan"), " "), (2.0, None)], "x double, s string")
    out = {r.column_name: r for r in quality.check_null_values(df, ["x", "s"]).collect()}
    assert out["x"].null_count == 2 and out["x"].null_percentage == 50.0 and not out["x"].passed
    assert out["s"].null_count == 1


def test_duplicates_count_every_repeated_row(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    r = quality.check_duplicates(df, ["k"]).first()
    assert r.duplicate_count == 4 and r.duplicate_percentage == 80.0 and not r.passed


def test_ranges_inclusive_with_nulls_in_denominator(spark):
    df = spark.createDataFrame([(0,), (10,), (11,), (None,)], "v long")
    r = quality.check_value_ranges(df, {"v": (0, 10)}).first()
    assert (r.outlier_count, r.outlier_percentage, r.min_value, r.max_value) == (1, 25.0, 0.0, 11.0)


def test_null_foreign_key_orphan_in_check_but_not_constraint(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert quality.check_referential_integrity(child, "k", parent, "k").first().orphaned_count == 2
    v = {r.constraint_type: r.violations for r in constraint_violations(child, foreign_keys={"k": (parent, "k")}).collect()}
    assert v["foreign_key"] == 1


def test_empty_inputs_pass_with_zero_percent(spark):
    empty = spark.createDataFrame([], "k long, x double")
    assert quality.check_null_values(empty, ["x"]).first().passed
    assert quality.check_duplicates(empty, ["k"]).first().duplicate_percentage == 0.0
    assert quality.check_value_ranges(empty, {"x": (0, 1)}).first().passed
    assert quality.check_referential_integrity(empty, "k", empty, "k").first().orphaned_percentage == 0.0


def test_rule_checks_and_suite(spark):
    stores = spark.createDataFrame(
        [("ST1", "A", "X", "NY"), ("ST2", "B", "Y", "ny"), ("ST3", "C", "Z", None), ("ST4", "D", "W", "IL")],
        "store_key string, store_name string, city string, state string",
    )
    rules = {r.rule: r.failed_count for r in quality.check_store_data(stores).collect()}
    assert rules == {"required_columns": 0, "valid_state": 3}
    missing = {r.rule: r.failed_count for r in quality.check_store_data(stores.drop("city")).collect()}
    assert missing["required_columns"] == 1
    sales = spark.createDataFrame([("a", 1), ("a", 200)], "transaction_key string, quantity long")
    suite = {r.check_name: r.passed for r in quality.run_all_checks(sales, {"unique_columns": ["transaction_key"], "range_checks": {"quantity": (1, 100)}}).collect()}
    assert suite == {"duplicates": False, "value_ranges": False, "overall_status": False}
    assert {r.check_name: r.passed for r in quality.run_all_checks(sales, {}).collect()} == {"overall_status": True}
