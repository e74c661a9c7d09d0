"""Envelope decoding and payload typing (the flatten layer).

A flatten row keeps the lineage of its message (``key, raw_json, topic,
partition, offset, kafka_timestamp``) followed by the topic's declared payload
fields in order.  Every envelope row gives one flatten row; nothing is filtered
or deduplicated.  All of it is narrow (no shuffle) and works on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamvault.functions.payload import CORRUPT_COLUMN, parse_payload, utf8_text
from streamvault.model import TopicSpec
from streamvault.session import conf_set

LINEAGE_COLUMNS = ("key", "raw_json", "topic", "partition", "offset", "kafka_timestamp")
RESCUED_COLUMN = "_rescued_data"

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def _check_names(topic: TopicSpec) -> None:
    clash = set(topic.field_names) & set(LINEAGE_COLUMNS)
    if clash:
        raise ValueError(f"payload fields of {topic.name} clash with lineage columns: {sorted(clash)}")


def spread(envelopes: DataFrame, min_partitions: int | None) -> DataFrame:
    """Spread envelopes over at least ``min_partitions`` tasks before parsing.

    JSON parsing is the costly, row-local step; a source that arrives in few
    splits (one large file, a topic with few partitions) would otherwise parse in
    few tasks.  A batch input already split that finely is left as it is, so big
    inputs pay no shuffle; a stream is spread on every micro-batch.
    """
    if not min_partitions:
        return envelopes
    if not envelopes.isStreaming and envelopes.rdd.getNumPartitions() >= min_partitions:
        return envelopes
    return envelopes.repartition(min_partitions)


def decode_envelope(envelopes: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; topic, partition, offset kept; timestamp renamed."""
    return envelopes.select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("raw_json"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


def flatten(envelopes: DataFrame, topic: TopicSpec) -> DataFrame:
    """Type every message of one topic (see module docstring)."""
    _check_names(topic)
    decoded = decode_envelope(envelopes)
    parsed = decoded.withColumn("_p", parse_payload(F.col("raw_json"), topic.payload_schema()))
    return parsed.select(*LINEAGE_COLUMNS, *[F.col(f"_p.{f}").alias(f) for f in topic.field_names])


def _rescued(raw: Column, declared: tuple[str, ...]) -> Column:
    """Undeclared top-level keys of an object payload, each value as text.

    Strings are unescaped without quotes; other values keep their JSON text.
    NULL when there is no such key or the payload is not an object.
    """
    as_map = F.try_variant_get(F.try_parse_json(raw), "$", "map<string,variant>")
    names = F.array(*[F.lit(n) for n in declared])
    extra = F.map_filter(as_map, lambda k, v: ~F.array_contains(names, k))
    as_text = F.transform_values(
        extra,
        lambda k, v: F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")).otherwise(
            F.to_json(v)
        ),
    )
    return F.when(F.size(as_text) > 0, as_text)


def flatten_with_rescue(spark: SparkSession, envelopes: DataFrame, topic: TopicSpec) -> DataFrame:
    """:func:`flatten` plus ``_corrupt_record`` and ``_rescued_data``.

    Dropping the two columns gives exactly :func:`flatten`.  A key written twice
    in one payload counts its last value, as in the typed parse.
    """
    _check_names(topic)
    decoded = decode_envelope(envelopes)
    with conf_set(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = decoded.select(
            "*",
            parse_payload(F.col("raw_json"), topic.payload_schema(), keep_corrupt=True).alias("_p"),
            _rescued(F.col("raw_json"), topic.field_names).alias(RESCUED_COLUMN),
        )
    return parsed.select(
        *LINEAGE_COLUMNS,
        *[F.col(f"_p.{f}").alias(f) for f in topic.field_names],
        F.col(f"_p.{CORRUPT_COLUMN}").alias(CORRUPT_COLUMN),
        F.col(RESCUED_COLUMN),
    )
