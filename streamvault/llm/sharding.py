"""Placement of rows on shards by a permutation-filled lookup table.

Each shard ranks all slots of a prime-sized table in an order of its own; the shards
take turns claiming their best free slot until the table is full.  Slots per shard
differ by one at most, and when a shard joins or leaves, few other slots change hands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, so that every step width visits every slot


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index into ``shards`` that owns each slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > min(slots, 65_535):
        raise ValueError("shards must be distinct, at least one, and no more than the slots or 65,535")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode("utf-8")).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owner[place[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows ``slot, shard``: as many as there are slots, whatever the data."""
    packed = b"".join(i.to_bytes(2, "big") for i in claim_slots(shards, slots))
    names = F.array(*[F.lit(s) for s in shards])
    index = F.conv(F.hex(F.substring(F.lit(packed), (F.col("id") * 2 + 1).cast("int"), F.lit(2))), 16, 10).cast("int")
    return spark.range(slots).select(F.col("id").alias("slot"), F.get(names, index).alias("shard"))


def assign_shards(docs: DataFrame, shards: Sequence[str], id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Each document's place: ``doc_id, slot, shard``, one row per input row.

    The id alone decides, so repeated ids share a shard, a frequent source or text
    spreads evenly, and no text is read.  Rows without an id are spread by their
    position in the input.  An empty table gives no rows.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id()))
    placed = docs.select(F.col(id_col).alias("doc_id"), F.pmod(F.xxhash64(key), F.lit(slots)).alias("slot"))
    return placed.join(F.broadcast(slot_table(docs.sparkSession, shards, slots)), "slot").select("doc_id", "slot", "shard")
