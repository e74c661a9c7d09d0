import pytest

from streamvault.operators.quality import Rule, evaluate_table, integrity_check, rules_from_table
from streamvault.sources.feeds import read_table


def test_null_rate_and_counts(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",), (None,)], "k string")
    rules = [Rule(1, "null_rate", 0.0, "CRITICAL", column_name="k"), Rule(2, "null_rate", 0.5, column_name="k"),
             Rule(3, "row_count_min", 5.0), Rule(4, "row_count_max", 4.9), Rule(5, "row_count_min", 4.0)]
    out = {r["rule_id"]: (r["actual"], r["passed"]) for r in evaluate_table(df, rules, "t").collect()}
    assert out == {1: (0.5, False), 2: (0.5, True), 3: (4.0, False), 4: (4.0, True), 5: (4.0, True)}


def test_empty_table_counts_fail_min_and_rates_are_zero(spark):
    df = spark.createDataFrame([], "k string")
    rules = [Rule(1, "null_rate", 0.0, "CRITICAL", column_name="k"), Rule(2, "row_count_min", 1.0), Rule(3, "row_count_max", 0.0)]
    out = {r["rule_id"]: (r["actual"], r["passed"]) for r in evaluate_table(df, rules, "t").collect()}
    assert out == {1: (0.0, True), 2: (0.0, False), 3: (0.0, True)}


def test_invalid_rules_raise(spark):
    with pytest.raises(ValueError):
        Rule(1, "no_such_check")
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        evaluate_table(df, [Rule(1, "null_rate", column_name="missing")], "t")


def test_integrity_counts_null_and_unknown_keys(spark):
    link = spark.createDataFrame([("l1", "h1"), ("l2", None), ("l3", "hx"), ("l4", "h2")], "lk string, fk string")
    hub = spark.createDataFrame([("h1",), ("h2",)], "fk string")
    rule = Rule(9, "referential_integrity", 0.05, table_name="link", column_name="fk", ref_table="hub", ref_column="fk")
    r = integrity_check(link, hub, rule).first()
    assert (r["link_rows"], r["orphans"], r["actual"], r["passed"]) == (4, 2, 0.5, False)
    empty = integrity_check(link.limit(0), hub, rule).first()
    assert (empty["link_rows"], empty["actual"], empty["passed"]) == (0, 0.0, True)


def test_shipped_rules_load(spark, sf001):
    rules = rules_from_table(read_table(spark, sf001, "quality_rules"))
    assert len(rules) == 18
    assert {r.layer for r in rules} == {"flatten", "rdv", "gold"}


def test_one_scan_per_table(spark, sf001):
    df = read_table(spark, sf001, "feed_claims").select("key", "value")
    rules = [Rule(1, "null_rate", column_name="key"), Rule(2, "null_rate", column_name="value"), Rule(3, "row_count_min", 1.0)]
    plan = evaluate_table(df, rules, "t")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
