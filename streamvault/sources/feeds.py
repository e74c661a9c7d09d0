"""Reading feeds of message envelopes, in batch or as streams.

A feed holds one row per landed message with the transport envelope
``key, value, topic, partition, offset, timestamp, timestampType``.  Offline
feeds are parquet files, or folders of them, in a folder; a topic on a broker is read through
Spark's Kafka source with the same envelope columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from streamvault.operators.flatten import ENVELOPE_SCHEMA


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Batch-read ``<folder>/<table>.parquet``."""
    return spark.read.parquet(table_path(folder, table))


def feed_table(topic: str) -> str:
    return f"feed_{topic}"


def read_feed(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Batch-read one topic's landed envelopes."""
    return read_table(spark, folder, feed_table(topic)).select(*ENVELOPE_SCHEMA.fieldNames())


def stream_files(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream envelope parquet files of a folder, oldest first, from the earliest file.

    Each micro-batch takes at most ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*ENVELOPE_SCHEMA.fieldNames())


def stream_feed(spark: SparkSession, folder: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one topic's feed from a folder: ``feed_<topic>.parquet`` and any ``feed_<topic>-<part>.parquet``
    (so ``customer`` never picks up ``customers``), each a single file or a folder of files."""
    stream_files(spark, folder)  # a missing folder is an error; a feed that has yet to land is not
    return stream_files(spark, table_path(folder, f"{feed_table(topic)}{{,-*}}"), "*", max_files_per_trigger)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream a broker topic from its earliest offset (needs Spark's Kafka connector).

    ``options`` carries security settings such as ``kafka.security.protocol``,
    ``kafka.sasl.mechanism`` and ``kafka.sasl.jaas.config``.  ``min_partitions``
    splits the topic's partitions into at least that many Spark tasks, so a topic
    with few partitions is still read and parsed in parallel;
    ``max_offsets_per_trigger`` bounds each micro-batch of a large backlog.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_SCHEMA.fieldNames())
