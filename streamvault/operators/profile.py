"""Payload profiles and schema drift, computed from the messages themselves.

Each payload is parsed once into a VARIANT and its top-level keys exploded to
``(topic, field_name, json_type)`` rows; a grouped count with partial
aggregation gives the profile.  Drift compares the profile of a recent window
with the declared fields, both as DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamvault.functions.payload import utf8_text
from streamvault.model import JSON_CLASS, TopicSpec
from streamvault.session import conf_set


def json_class(v: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, object, array or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def payload_fields_long(spark: SparkSession, envelopes: DataFrame) -> DataFrame:
    """One row per top-level key of each object payload.

    Columns: ``topic, field_name, json_type, timestamp``.  NULL, empty and
    non-object values give no rows; a key written twice counts its last value.
    """
    with conf_set(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = envelopes.select(
            "topic",
            "timestamp",
            F.try_variant_get(F.try_parse_json(utf8_text("value")), "$", "map<string,variant>").alias("_m"),
        )
    exploded = parsed.where(F.col("_m").isNotNull()).select(
        "topic", "timestamp", F.explode("_m").alias("field_name", "_v")
    )
    return exploded.select("topic", "field_name", json_class(F.col("_v")).alias("json_type"), "timestamp")


def payload_profile(spark: SparkSession, envelopes: DataFrame) -> DataFrame:
    """Messages, first and last arrival per (topic, field_name, json_type)."""
    return (
        payload_fields_long(spark, envelopes)
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def declared_classes(payload_fields: DataFrame) -> DataFrame:
    """``topic, field_name, declared_class`` from a declared-fields table."""
    mapping = F.create_map(*[x for k, v in JSON_CLASS.items() for x in (F.lit(k), F.lit(v))])
    return payload_fields.select("topic", "field_name", mapping[F.col("field_type")].alias("declared_class"))


def observed_classes(profile: DataFrame) -> DataFrame:
    """``topic, field_name, observed_class`` (most frequent non-null type, ties
    alphabetical; NULL for null-only fields)."""
    non_null = F.when(F.col("json_type") != "null", F.struct(-F.col("messages"), F.col("json_type")))
    return profile.groupBy("topic", "field_name").agg(F.min(non_null)["json_type"].alias("observed_class"))


def declared_fields(spark: SparkSession, topics: Iterable[TopicSpec]) -> DataFrame:
    """The declared fields of some topics as a table: ``topic, field_name, field_type``."""
    return spark.createDataFrame([(t.name, f.name, f.type) for t in topics for f in t.fields], "topic string, field_name string, field_type string")


def schema_drift(
    spark: SparkSession, envelopes: DataFrame, payload_fields: DataFrame, since: Column | None = None
) -> DataFrame:
    """Fields added, removed or retyped in payloads, of those that arrived at or after ``since`` if it is given.

    FIELD_ADDED: an observed field that is not declared (never for null-only
    fields).  FIELD_REMOVED: a declared field absent from every payload in the
    window.  TYPE_CHANGED: both classes exist and differ.  Topics with no object
    payload in the window report nothing.
    """
    recent = envelopes if since is None else envelopes.where(F.col("timestamp") >= since)
    observed = observed_classes(payload_profile(spark, recent)).withColumn("_seen", F.lit(True))
    active = observed.select("topic").distinct()
    declared = declared_classes(payload_fields).join(active, "topic", "left_semi")
    both = observed.join(declared, ["topic", "field_name"], "full_outer")
    declared_c, observed_c = F.col("declared_class"), F.col("observed_class")
    change = (
        F.when(declared_c.isNull() & observed_c.isNotNull(), "FIELD_ADDED")
        .when(declared_c.isNotNull() & F.col("_seen").isNull(), "FIELD_REMOVED")
        .when(declared_c.isNotNull() & observed_c.isNotNull() & (declared_c != observed_c), "TYPE_CHANGED")
    )
    return (
        both.withColumn("change_type", change)
        .where(F.col("change_type").isNotNull())
        .select("topic", "change_type", "field_name", declared_c.alias("old_type"), observed_c.alias("new_type"))
    )
