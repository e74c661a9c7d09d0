"""Data Vault row builders and merge labelling.

Hubs and links are insert-only: each key is registered once and keeps the load
time of the run that first brought it.  Satellites hold one version per
(hash key, event time); a later message at the same (key, time) with a new
``hash_diff`` replaces the stored version.

Deduplication uses ``groupBy`` with ``min``/``max`` over structs, so Spark
aggregates partially on the map side before the shuffle: a key that holds a
large share of all messages collapses to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamvault.functions.hashing import hash_diff, hash_key, link_hash_key
from streamvault.model import HubSpec, LinkSpec, SatelliteSpec

LOAD_SEQ = "_load_seq"
ACTION = "_action"

# Order that decides which message wins at equal (key, event time).
ARRIVAL_ORDER = ("kafka_timestamp", "partition", "offset")


# Merge keys for (hash key, event time): the time with NULL replaced, plus a NULL flag.
# Grouping and joining on these plain columns matches NULL to NULL and lets the
# merge join reuse the partitioning of both aggregates instead of shuffling again.
TIME_KEY = "_tk"
TIME_NULL = "_tn"


def with_time_keys(df: DataFrame, time_column: str = "load_date") -> DataFrame:
    """Add the merge-key columns for ``time_column``."""
    if TIME_KEY in df.columns:
        return df
    epoch = F.timestamp_micros(F.lit(0))
    if isinstance(df.schema[time_column].dataType, T.TimestampNTZType):
        epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return df.withColumn(TIME_KEY, F.coalesce(F.col(time_column), epoch)).withColumn(TIME_NULL, F.col(time_column).isNull())


def _packed(hash_text: str | Column) -> Column:
    """A hash as bytes: half as long as its text to shuffle, and in the same order."""
    return F.unhex(hash_text)


def _unpacked(packed: str | Column) -> Column:
    return F.lower(F.hex(packed))


def _time_from_keys() -> Column:
    return F.when(~F.col(TIME_NULL), F.col(TIME_KEY))


def drop_null_group(grouped: DataFrame, key: str, witness: str) -> DataFrame:
    """Drop the group whose ``key`` is NULL, after aggregating.

    The predicate also reads ``witness`` (an aggregate output, never NULL), so the
    optimizer keeps it above the aggregation instead of pushing it down under the
    payload projection, where the JSON would be parsed a second time.
    """
    keep = F.when(F.col(key).isNull(), F.lit(False)).otherwise(F.col(witness).isNotNull())
    return grouped.where(keep).drop(*([witness] if witness.startswith("_n") else []))


def hub_rows(source: DataFrame, hub: HubSpec, load_time: Column, record_source: str) -> DataFrame:
    """One row per distinct non-NULL business key: hash key, key, load time, source."""
    grouped = source.select(F.col(hub.business_key).alias("_bk")).groupBy("_bk").agg(F.max(F.lit(1)).alias("_n"))
    keys = drop_null_group(grouped, "_bk", "_n")
    return keys.select(
        hash_key("_bk").alias(hub.hash_key),
        F.col("_bk").alias(hub.business_key),
        load_time.alias("load_date"),
        F.lit(record_source).alias("record_source"),
    )


def link_rows(
    source: DataFrame,
    link: LinkSpec,
    load_time: Column,
    record_source: str,
    null_token: str | None = None,
) -> DataFrame:
    """One row per distinct link hash over messages with a non-NULL own key.

    Every combination ever sent is a row, NULL and unknown foreign keys included.
    When two combinations share a link hash, the smallest foreign hash keys win
    (NULL first), then the smallest own hash key.
    """
    combined = link_hash_key([link.own_key, *[fk.column for fk in link.foreign_keys]], null_token)
    combos = source.select(
        F.when(F.col(link.own_key).isNotNull(), combined).alias(link.hash_key),
        *[_packed(hash_key(fk.column)).alias(fk.hash_key) for fk in link.foreign_keys],
        _packed(hash_key(link.own_key)).alias(link.own_hash_key),
    )
    order = [fk.hash_key for fk in link.foreign_keys] + [link.own_hash_key]
    best = drop_null_group(combos.groupBy(link.hash_key).agg(F.min(F.struct(*order)).alias("_m")), link.hash_key, "_m")
    return best.select(
        link.hash_key,
        _unpacked(f"_m.{link.own_hash_key}").alias(link.own_hash_key),
        *[_unpacked(f"_m.{fk.hash_key}").alias(fk.hash_key) for fk in link.foreign_keys],
        load_time.alias("load_date"),
        F.lit(record_source).alias("record_source"),
    )


def satellite_rows(
    source: DataFrame,
    sat: SatelliteSpec,
    business_key: str,
    record_source: str,
    order: Sequence[str] = ARRIVAL_ORDER,
    null_token: str | None = None,
    keep_order: bool = False,
    merge_keys: bool = False,
) -> DataFrame:
    """One version per (hash key, event time) over messages with a non-NULL key.

    A NULL event time is one value.  Where messages share both, the one with the
    greatest ``order`` columns then ``hash_diff`` wins; exact repeats agree.
    ``load_date`` is the event time.  With ``keep_order`` the winner's order
    columns (its arrival) are kept after ``record_source``; with ``merge_keys``
    the rows are grouped by, and keep, the merge-key columns used by
    :func:`label_satellite`.
    """
    types = dict(source.dtypes)
    schema = {f.name: f.dataType for f in source.schema.fields}
    missing = [c for c in (*sat.attributes, sat.time_column, *order) if c not in types]
    if missing:
        raise ValueError(f"satellite {sat.table}: source lacks {missing}")
    diff = hash_diff([(a, schema[a]) for a in sat.attributes], null_token)
    rows = source.select(
        hash_key(business_key).alias(sat.hash_key),
        F.col(sat.time_column).alias("load_date"),
        *[F.col(c) for c in order],
        _packed(diff).alias("hash_diff"),
        *[F.col(a) for a in sat.attributes],
    )
    winner = F.max(F.struct(*order, "hash_diff", *sat.attributes)).alias("_w")
    if merge_keys:
        grouped = with_time_keys(rows).groupBy(sat.hash_key, TIME_KEY, TIME_NULL).agg(winner)
        time_col, extra = _time_from_keys().alias("load_date"), [TIME_KEY, TIME_NULL]
    else:
        grouped = rows.groupBy(sat.hash_key, "load_date").agg(winner)
        time_col, extra = F.col("load_date"), []
    best = drop_null_group(grouped, sat.hash_key, "_w")
    return best.select(
        sat.hash_key,
        *[F.col(f"_w.{a}").alias(a) for a in sat.attributes],
        time_col,
        _unpacked("_w.hash_diff").alias("hash_diff"),
        F.lit(record_source).alias("record_source"),
        *([F.col(f"_w.{c}").alias(c) for c in order] if keep_order else []),
        *extra,
    )


def new_keys(candidates: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Candidates whose ``key`` is not present yet (insert-only merge).

    An anti-join never multiplies rows, so the stored keys need no deduplication.
    """
    if existing is None:
        return candidates
    return candidates.join(existing.select(key), on=key, how="left_anti")


def current_satellite(stored: DataFrame, hash_key_col: str, merge_keys: bool = False, keep_seq: bool = False) -> DataFrame:
    """The live version per (key, event time) of a satellite stored with load sequences.

    Updates are appended with a higher ``_load_seq``; the highest one wins.  With
    ``merge_keys`` the rows are grouped by, and keep, the merge-key columns; with
    ``keep_seq`` they keep their load sequence, as they are stored.
    """
    if merge_keys:
        keyed = with_time_keys(stored)
        cols = [c for c in stored.columns if c not in (hash_key_col, LOAD_SEQ)]
        first = [F.col(LOAD_SEQ)] if LOAD_SEQ in stored.columns else []
        best = keyed.groupBy(hash_key_col, TIME_KEY, TIME_NULL).agg(F.max(F.struct(*first, *cols)).alias("_v"))
        return best.select(
            *[F.col(c) if c == hash_key_col else F.col(f"_v.{c}").alias(c) for c in stored.columns if c != LOAD_SEQ],
            TIME_KEY,
            TIME_NULL,
        )
    if LOAD_SEQ not in stored.columns:
        return stored
    cols = [c for c in stored.columns if c not in (hash_key_col, "load_date", LOAD_SEQ)]
    best = stored.groupBy(hash_key_col, "load_date").agg(F.max(F.struct(LOAD_SEQ, *cols)).alias("_v"))
    ordered = [c for c in stored.columns if keep_seq or c != LOAD_SEQ]
    return best.select(*[F.col(c) if c in (hash_key_col, "load_date") else F.col(f"_v.{c}").alias(c) for c in ordered])


def without_superseded(stored: DataFrame, hash_key_col: str) -> DataFrame:
    """A stored satellite without the versions that a later load replaced; load sequences are kept.

    Few versions are ever replaced.  A short fingerprint per row finds those that may be, so
    only they are compared in full and all others stay where they are, unshuffled.
    """
    rows = stored.withColumn("_f", F.xxhash64(hash_key_col, "load_date"))
    repeated = rows.groupBy("_f").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_f")
    alone = rows.join(repeated, "_f", "left_anti").drop("_f")
    return alone.unionByName(current_satellite(rows.join(repeated, "_f", "left_semi").drop("_f"), hash_key_col, keep_seq=True))


def label_satellite(candidates: DataFrame, current: DataFrame | None, hash_key_col: str) -> DataFrame:
    """Label each candidate ``insert`` (new key and time), ``update`` (new hash_diff)
    or ``skip``; event times match NULL to NULL."""
    out_cols = [c for c in candidates.columns if c not in (TIME_KEY, TIME_NULL)]
    if current is None:
        return candidates.select(*out_cols, F.lit("insert").alias(ACTION))
    candidates, current = with_time_keys(candidates), with_time_keys(current)
    cur = current.select(
        F.col(hash_key_col).alias("_ck"),
        F.col(TIME_KEY).alias("_ctk"),
        F.col(TIME_NULL).alias("_ctn"),
        F.col("hash_diff").alias("_cd"),
    )
    cond = (F.col(hash_key_col) == F.col("_ck")) & (F.col(TIME_KEY) == F.col("_ctk")) & (F.col(TIME_NULL) == F.col("_ctn"))
    joined = candidates.join(cur, cond, "left")
    action = (
        F.when(F.col("_ck").isNull(), F.lit("insert"))
        .when(F.col("hash_diff") != F.col("_cd"), F.lit("update"))
        .otherwise(F.lit("skip"))
    )
    return joined.select(*out_cols, action.alias(ACTION))
