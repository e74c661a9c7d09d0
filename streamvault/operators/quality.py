"""Data-quality rules as DataFrames.

Rules run over whole tables.  All rules of one table are fused into a single
aggregate (one scan), and each result is one row, so results can be stored,
joined and checked.  An unknown check type or a missing column raises before
any job runs; failed rules never stop a load unless the caller gates on the
verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKS = ("null_rate", "row_count_min", "row_count_max", "referential_integrity")
SEVERITIES = ("CRITICAL", "WARNING")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    check_type: str
    threshold: float = 0.0
    severity: str = "WARNING"
    topic: str | None = None
    layer: str | None = None
    table_name: str | None = None
    column_name: str | None = None
    ref_table: str | None = None
    ref_column: str | None = None

    def __post_init__(self) -> None:
        if self.check_type not in CHECKS:
            raise ValueError(f"rule {self.rule_id}: unknown check type {self.check_type!r}")
        if self.severity not in SEVERITIES:
            raise ValueError(f"rule {self.rule_id}: unknown severity {self.severity!r}")


def rules_from_table(rules: DataFrame) -> tuple[Rule, ...]:
    """Rules from a rules table; it is configuration of fixed size, so it is collected."""
    names = [f.name for f in Rule.__dataclass_fields__.values()]
    out = []
    for r in rules.select(*names).orderBy("rule_id").collect():
        d = r.asDict()
        d["threshold"] = float(d["threshold"]) if d["threshold"] is not None else 0.0
        d["severity"] = d["severity"] or "WARNING"
        out.append(Rule(**d))
    return tuple(out)


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _rate(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def evaluate_table(df: DataFrame, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """Evaluate null-rate and row-count rules on one table in one aggregate.

    ``null_rate``: actual = NULL rows / rows (0.0 on an empty table), passes
    when actual <= threshold.  ``row_count_min``/``row_count_max``: actual = rows,
    compared with the threshold truncated to an integer; empty tables included.
    """
    for r in rules:
        if r.check_type == "referential_integrity":
            raise ValueError(f"rule {r.rule_id}: integrity rules need a link and a hub")
        if r.check_type == "null_rate" and r.column_name not in df.columns:
            raise ValueError(f"rule {r.rule_id}: column {r.column_name!r} not in {table_name}")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, r in enumerate(rules):
        if r.check_type == "null_rate":
            aggs.append(F.count_if(F.col(r.column_name).isNull()).alias(f"_n{i}"))
    totals = df.agg(*aggs)
    results = []
    for i, r in enumerate(rules):
        rows = F.col("_rows")
        threshold = F.lit(float(r.threshold))
        if r.check_type == "null_rate":
            actual = _rate(F.col(f"_n{i}"), rows)
            passed = actual <= threshold
        elif r.check_type == "row_count_min":
            actual = rows.cast("double")
            passed = rows >= F.lit(int(r.threshold))
        else:
            actual = rows.cast("double")
            passed = rows <= F.lit(int(r.threshold))
        results.append(
            F.struct(
                F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                F.lit(r.topic).cast("string").alias("topic"),
                F.lit(table_name).alias("table_name"),
                F.lit(r.check_type).alias("check_type"),
                F.lit(r.column_name).cast("string").alias("column_name"),
                F.lit(r.severity).alias("severity"),
                threshold.alias("threshold"),
                actual.alias("actual"),
                passed.alias("passed"),
            )
        )
    if not results:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return totals.select(F.inline(F.array(*results)))


def evaluate_counts(rules: Sequence[Rule], table_name: str, rows: int, nulls: dict[str, int]) -> list[tuple]:
    """The same results as :func:`evaluate_table`, from counts already known
    (rows, and NULLs per column), as rows in :data:`RESULT_SCHEMA` order."""
    out = []
    for r in rules:
        if r.check_type == "null_rate":
            if r.column_name not in nulls:
                raise ValueError(f"rule {r.rule_id}: no NULL count for column {r.column_name!r}")
            actual = nulls[r.column_name] / rows if rows else 0.0
            passed = actual <= float(r.threshold)
        elif r.check_type == "row_count_min":
            actual, passed = float(rows), rows >= int(r.threshold)
        elif r.check_type == "row_count_max":
            actual, passed = float(rows), rows <= int(r.threshold)
        else:
            raise ValueError(f"rule {r.rule_id}: integrity rules need a link and a hub")
        out.append((r.rule_id, r.topic, table_name, r.check_type, r.column_name, r.severity, float(r.threshold), actual, passed))
    return out


INTEGRITY_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ref_table", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("link_rows", T.LongType()),
        T.StructField("orphans", T.LongType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def orphan_flags(link: DataFrame, hub: DataFrame, column: str, ref_column: str) -> DataFrame:
    """Link rows with ``_orphan`` true when ``column`` is NULL or not among the hub's keys."""
    if column not in link.columns:
        raise ValueError(f"link has no column {column!r}")
    if ref_column not in hub.columns:
        raise ValueError(f"hub has no column {ref_column!r}")
    keys = hub.select(F.col(ref_column).alias("_rk")).withColumn("_hit", F.lit(True))
    joined = link.join(keys, link[column] == keys["_rk"], "left")
    return joined.withColumn("_orphan", F.col("_hit").isNull()).drop("_rk", "_hit")


def integrity_check(link: DataFrame, hub: DataFrame, rule: Rule) -> DataFrame:
    """Orphan rate of one link column against its hub, as one result row.

    actual = orphans / link rows (0.0 for an empty link); passes when <= threshold.
    """
    if rule.check_type != "referential_integrity":
        raise ValueError(f"rule {rule.rule_id} is not an integrity rule")
    flagged = orphan_flags(link, hub, rule.column_name, rule.ref_column)
    totals = flagged.agg(F.count(F.lit(1)).alias("link_rows"), F.count_if("_orphan").alias("orphans"))
    actual = _rate(F.col("orphans"), F.col("link_rows"))
    return totals.select(
        F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
        F.lit(rule.topic).cast("string").alias("topic"),
        F.lit(rule.table_name).cast("string").alias("table_name"),
        F.lit(rule.column_name).cast("string").alias("column_name"),
        F.lit(rule.ref_table).cast("string").alias("ref_table"),
        F.lit(rule.severity).alias("severity"),
        F.lit(float(rule.threshold)).alias("threshold"),
        F.col("link_rows").cast("bigint"),
        F.col("orphans").cast("bigint"),
        actual.alias("actual"),
        (actual <= F.lit(float(rule.threshold))).alias("passed"),
    )


def verdict(results: DataFrame) -> Column:
    """Aggregate: false when any CRITICAL rule failed."""
    return F.coalesce(F.bool_and(F.when(F.col("severity") == "CRITICAL", F.col("passed"))), F.lit(True))
