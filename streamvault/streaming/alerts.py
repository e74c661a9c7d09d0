"""Alerts raised while messages arrive, judged by all that came before them.

Each micro-batch is judged together with what earlier ones left behind in a table of the
store.  Alerts and new knowledge are written to a folder named after the micro-batch, which
a replay after a failure overwrites, and a micro-batch looks only at earlier folders.  So a
restart knows all it knew and repeats no alert, and the cut into micro-batches doesn't matter.
Messages must arrive in the order of their arrival times, partitions and offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamvault.model import TopicSpec
from streamvault.operators.flatten import flatten
from streamvault.sources.tables import TableStore

ALERTS, KNOWN = "alerts", "alerts_known"
ORDER = ("kafka_timestamp", "partition", "offset")
Judge = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def alert_writer(store: TableStore, source: DataFrame, topic: TopicSpec, name: str, judge: Judge) -> DataStreamWriter:
    """Type a topic's envelopes and append what ``judge`` finds to the alert table ``name``.

    ``judge`` takes a micro-batch and the knowledge of all earlier ones (None at first), and
    returns the alerts and what to know from now on.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        known = store.read(KNOWN, name).where(F.col("batch") < batch_id).drop("batch") if batch_id and store.exists(KNOWN, name) else None
        for table, rows in zip((ALERTS, KNOWN), judge(flatten(batch, topic), known)):
            rows.write.mode("overwrite").parquet(f"{store.path(table, name)}/batch={batch_id}")

    return source.writeStream.foreachBatch(load).option("checkpointLocation", store.checkpoint(ALERTS, name))


def late_messages(key: str) -> Judge:
    """Alerts for messages older than one that arrived before with the same ``key``; exact repeats count once."""

    def judge(rows: DataFrame, known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        rows = rows.where(F.col(key).isNotNull() & F.col("event_timestamp").isNotNull()).dropDuplicates(["partition", "offset"])
        rows = rows.select("topic", "partition", "offset", F.col(key).alias("business_key"), "event_timestamp", "kafka_timestamp", F.struct(*ORDER).alias("place"))
        if known is None:
            rows = rows.withColumn("newest", F.lit(None).cast("timestamp"))
        else:
            known = known.join(rows.select("business_key").distinct(), "business_key", "left_semi")
            known = known.groupBy("business_key").agg(F.max("newest").alias("newest"), F.max("last").alias("last"))
            rows = rows.join(known, "business_key", "left").where(F.col("last").isNull() | (F.col("place") > F.col("last")))
        before = Window.partitionBy("business_key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        newest = F.greatest("newest", F.max("event_timestamp").over(before))
        alerts = rows.withColumn("newest_timestamp", newest).where("event_timestamp < newest_timestamp")
        news = rows.groupBy("business_key").agg(F.max("event_timestamp").alias("newest"), F.max("place").alias("last"))
        return alerts.select("topic", "partition", "offset", "business_key", "event_timestamp", F.col("kafka_timestamp").alias("arrived_at"), "newest_timestamp"), news

    return judge


def claim_bursts(window_days: int = 30, min_claims: int = 3) -> Judge:
    """Alerts for new claims whose policy had at least ``min_claims`` claims reported in less than ``window_days``, this one included.

    A claim is reported by its first message that names it and a policy; later ones count for nothing.
    """
    width = window_days * 86_400_000_000

    def judge(rows: DataFrame, known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        first = F.min(F.struct(F.struct(*ORDER).alias("place"), "policy_id", "claim_amount")).alias("m")
        news = rows.where("claim_id is not null and policy_id is not null").groupBy("claim_id").agg(first).select("claim_id", "m.*")
        reported = news.withColumn("new", F.lit(True))
        if known is not None:
            news = news.join(known, "claim_id", "left_anti")
            old = known.join(news.select("policy_id").distinct(), "policy_id", "left_semi")
            reported = news.withColumn("new", F.lit(True)).unionByName(old.withColumn("new", F.lit(False)))
        reported = reported.withColumn("time", F.unix_micros("place.kafka_timestamp"))
        policy = Window.partitionBy("policy_id")
        past = F.count("*").over(policy.orderBy("time").rangeBetween(Window.unboundedPreceding, -width))
        recent = F.row_number().over(policy.orderBy("place")) - past
        alerts = reported.withColumn("recent_claims", recent.cast("long")).where(F.col("new") & (F.col("recent_claims") >= min_claims))
        return alerts.select("claim_id", "policy_id", "claim_amount", F.col("place.kafka_timestamp").alias("reported_at"), "recent_claims"), news

    return judge
