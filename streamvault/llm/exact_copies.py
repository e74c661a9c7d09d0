"""Exact copies by progressive refinement: length, then prefix hash, then full hash.

Each level looks only at rows that still share their key with another row, so whole
texts are hashed only where length and prefix agree.  What a level passes on is a
fixed-size bitmap, never the set of keys, and texts are not shuffled to find copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamvault.llm.bitmaps import key_bitmap, may_hold
from streamvault.llm.texts import lower_sha256, saved, text_or_empty

PREFIX_CHARS = 128
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _shared(rows: DataFrame, key: Column) -> DataFrame:
    """Bitmap of the keys that more than one row has."""
    counts = rows.groupBy(key.alias("_key")).count().where("count > 1")
    return saved(key_bitmap(counts, "_key"), "shared-keys")


def possible_copies(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Split into rows that may have a copy and rows that surely have none."""
    text = text_or_empty(text_col)
    length = F.octet_length(text).cast("long")
    prefix = F.xxhash64(length, F.translate(F.substring(text, 1, PREFIX_CHARS), _UPPER, _LOWER))
    lengths = _shared(docs.select(text.alias(text_col)), length)
    prefixes = _shared(may_hold(docs.select(text.alias(text_col)), length, lengths), prefix)
    return may_hold(docs, prefix, prefixes), may_hold(docs, prefix, prefixes, keep=False)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept`` (and ``text_sha256`` with ``digest``).

    Texts are equal when they agree after lower-casing A-Z only; NULL counts as empty.
    The largest id of a group stays.  Rows that repeat an id and its text count towards
    the group's size and share the id's answer; a NULL id stays only if its group has no other.
    """
    maybe, alone = possible_copies(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    sha = lower_sha256(text_or_empty())
    maybe = saved(maybe.select("doc_id", sha.alias("text_sha256")), "full-hashes")
    groups = saved(maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    found = maybe.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    single = alone.select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        (sha if digest else F.lit(None).cast("string")).alias("text_sha256"),
    )
    rows = found.unionByName(single)
    return rows if digest else rows.drop("text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts, the one with the largest id.

    Columns and values stay as they were.  Only rows that may have a copy are shuffled.
    """
    maybe, alone = possible_copies(docs, text_col)
    names = docs.columns
    packed = maybe.select(lower_sha256(text_or_empty(text_col)).alias("_sha"), F.col(id_col).alias("_id"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"))
    best = saved(packed.groupBy("_sha").agg(F.max("_id").alias("_best")), "copy-groups")
    stays = packed.join(best, "_sha").where(F.col("_id").eqNullSafe(F.col("_best"))).dropDuplicates(["_sha"]).select("_row.*")
    return alone.unionByName(stays)
