"""Streaming writers for the bronze and flatten layers, and a micro-batch vault loader.

Bronze appends envelopes unchanged; flatten appends typed rows.  Both use the
parquet file sink, whose commit log makes each micro-batch land exactly once,
and one checkpoint per layer and topic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamvault.model import TopicSpec, VaultModel
from streamvault.operators.flatten import ENVELOPE_SCHEMA, flatten, flatten_with_rescue, spread
from streamvault.plans.loads import LoadResult, is_small, load_topic
from streamvault.session import utc_micros, utc_timestamp
from streamvault.sources.tables import COMPRESSION, TableStore

BRONZE = "bronze"
FLATTEN = "flatten"
INGEST_DATE = "ingest_date"
COUNTS = "rows_and_nulls"
ROWS = "_rows"


def file_sink(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    writer = df.writeStream.format("parquet").outputMode("append").option("compression", COMPRESSION)
    return writer.option("path", path).option("checkpointLocation", checkpoint)


def bronze_writer(store: TableStore, source: DataFrame, topic: str) -> DataStreamWriter:
    """Append one topic's envelopes, unchanged, to its bronze table."""
    return file_sink(source.select(*ENVELOPE_SCHEMA.fieldNames()), store.path(BRONZE, topic), store.checkpoint(BRONZE, topic))


def stream_bronze(store: TableStore, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Only the bronze rows not yet processed by the reading query's checkpoint."""
    reader = store.spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(store.path(BRONZE, topic))


def flatten_writer(
    spark: SparkSession,
    store: TableStore,
    source: DataFrame,
    topic: TopicSpec,
    rescue: bool = False,
    parse_partitions: int | None = None,
    partition_by_day: bool = False,
    counted_columns: Sequence[str] | None = None,
) -> DataStreamWriter:
    """Append one topic's typed rows to its flatten table (parsed over at least
    ``parse_partitions`` tasks per micro-batch when given).

    With ``partition_by_day`` the table gains ``ingest_date`` (the UTC day of
    arrival) as a partition column, so reads limited to an arrival window and
    retention by day touch only those folders.  With ``counted_columns`` every
    micro-batch reports its rows and the NULLs of those columns as observed
    metrics named ``rows_and_nulls`` (so quality totals need no rescan).
    """
    source = spread(source, parse_partitions)
    flat = flatten_with_rescue(spark, source, topic) if rescue else flatten(source, topic)
    if counted_columns is not None:
        flat = flat.observe(
            COUNTS,
            F.count(F.lit(1)).alias(ROWS),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in dict.fromkeys(counted_columns)],
        )
    if partition_by_day:
        day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("kafka_timestamp").cast("timestamp_ntz")))
        flat = flat.withColumn(INGEST_DATE, day)
    writer = file_sink(flat, store.path(FLATTEN, topic.name), store.checkpoint(FLATTEN, topic.name))
    return writer.partitionBy(INGEST_DATE) if partition_by_day else writer


def vault_batch_loader(
    store: TableStore,
    model: VaultModel,
    topic: str,
    load_time_of: Callable[[int], str],
    seq_base: int,
    results: list[LoadResult],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that loads each micro-batch into the topic's vault.

    Hubs and links are insert-only and satellites upsert by ``hash_diff``, so a
    micro-batch replayed after a failure changes nothing.  Micro-batches must
    arrive in message order for same-time corrections to land last.
    """
    spec = model.topic(topic)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            narrow = is_small(batch)
            flat = flatten(batch, spec)
            load_time = load_time_of(batch_id)
            for r in load_topic(store, flat, model, topic, utc_timestamp(load_time), seq_base + batch_id, narrow=narrow):
                results.append(r)
        finally:
            batch.unpersist()

    return load


def batch_time(start: str) -> Callable[[int], str]:
    """Load times one second apart per micro-batch, from ``start`` (UTC)."""
    base = utc_micros(start)

    def at(batch_id: int) -> str:
        return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=base + batch_id * 1_000_000)).isoformat(sep=" ")

    return at
