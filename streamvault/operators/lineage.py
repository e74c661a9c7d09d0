"""Lineage: the messages that vault rows, and so the gold rows built on them, came from.

Each question is one partial aggregation over keys and message positions; no attribute
is moved, and exact repeats of a message count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamvault.functions.hashing import hash_key, link_hash_key
from streamvault.model import LinkSpec
from streamvault.operators.vault import ARRIVAL_ORDER, drop_null_group


def _position(message: str = "_m") -> list[Column]:
    names = {"partition": "partition", "offset": "offset", "kafka_timestamp": "arrived_at"}
    return [F.col(f"{message}.{c}").alias(name) for c, name in names.items()]


def value_messages(messages: DataFrame, business_key: str, time_column: str = "event_timestamp") -> DataFrame:
    """``business_key, partition, offset, arrived_at``: the message behind each entity's latest satellite row."""
    time = F.col(time_column)
    last = F.max(F.struct(time.isNotNull().alias("_dated"), time.alias("_time"), *ARRIVAL_ORDER)).alias("_m")
    found = drop_null_group(messages.groupBy(business_key).agg(last), business_key, "_m")
    return found.select(F.col(business_key).alias("business_key"), *_position())


def key_messages(messages: DataFrame, link: LinkSpec) -> DataFrame:
    """``business_key, partition, offset, arrived_at``: the first message to carry each link row's own and foreign keys.

    Where combinations share a link hash, only the one that the link keeps is traced.
    """
    keys = [link.own_key, *[fk.column for fk in link.foreign_keys]]
    first = drop_null_group(messages.groupBy(*keys).agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_m")), link.own_key, "_m")
    order = [hash_key(k).alias(f"_{i}") for i, k in enumerate([*keys[1:], keys[0]])]
    kept = first.groupBy(link_hash_key(keys)).agg(F.min(F.struct(*order, F.col(link.own_key).alias("business_key"), "_m")).alias("_row"))
    return kept.select("_row.*").select("business_key", *_position())
