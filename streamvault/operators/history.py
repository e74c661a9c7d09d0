"""Questions about history: late arrivals, unbroken periods, and how things stood on a day.

There is no watermark: a message that arrives after a newer version of the same
entity joins the history at its own event time and does not displace the
current version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamvault.operators.vault import ARRIVAL_ORDER, drop_null_group
from streamvault.session import work_root

_DAY_SECONDS = 86_400


def latest_messages(messages: DataFrame, keys: Sequence[str], columns: Sequence[str], time_column: str = "event_timestamp") -> DataFrame:
    """``columns`` of the last message for each combination of ``keys``.

    Last is the greatest event time (NULL oldest), then the latest arrival: the message
    behind the latest satellite row.  Messages whose first key is NULL are left out.
    """
    order = [F.col(time_column).isNotNull().alias("_dated"), F.col(time_column).alias("_time"), *ARRIVAL_ORDER]
    found = messages.groupBy(*keys).agg(F.max(F.struct(*order, *columns)).alias("_last"))
    return drop_null_group(found, keys[0], "_last").select(*keys, *[F.col(f"_last.{c}").alias(c) for c in columns])


def _in_ranges(versions: DataFrame, key: str, partitions: int | None) -> DataFrame:
    """Range-partition by (key, event time) and number the partitions as ``_block``.

    An entity with a huge history is spread over many partitions instead of one task.
    The rows are checkpointed (into ``spark.checkpoint.dir``), so every later pass sees
    the same blocks.
    """
    spark = versions.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return versions.repartitionByRange(n, key, "load_date").withColumn("_block", F.spark_partition_id()).checkpoint(eager=True)


def _with_neighbour(ranged: DataFrame, key: str, value: Column, name: str, later: bool = False) -> DataFrame:
    """Add ``value`` of the key's row just before (or after) each row, whichever block holds it; NULL at the end."""
    time, block = (F.col(c).desc() if later else F.col(c).asc() for c in ("load_date", "_block"))
    edge = (F.min_by if later else F.max_by)(value, F.col("load_date"))
    edges = ranged.groupBy("_block", key).agg(edge.alias("_edge"))
    edges = edges.select("_block", key, F.lag("_edge").over(Window.partitionBy(key).orderBy(block)).alias("_edge"))
    near = ranged.withColumn(name, F.lag(value).over(Window.partitionBy("_block", key).orderBy(time)))
    return near.join(edges, ["_block", key]).withColumn(name, F.coalesce(name, "_edge")).drop("_edge")


def periods(versions: DataFrame, key: str, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Periods in which ``columns`` did not change: ``key, *columns, valid_from, valid_to``.

    ``versions`` has one row per (``key``, ``load_date``), neither of them NULL.  NULL equals
    NULL in ``columns``.  A period ends where the key's next one begins; the last has no end.
    """
    ranged = _in_ranges(versions.select(key, "load_date", *columns), key, partitions)
    state = F.struct(*columns)
    starts = _with_neighbour(ranged, key, state, "_before").where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)).drop("_before")
    return _with_neighbour(starts, key, F.col("load_date"), "valid_to", later=True).select(
        key, *columns, F.col("load_date").alias("valid_from"), "valid_to"
    )


def as_of_day(asked: DataFrame, messages: DataFrame, key: str, day: str, columns: Sequence[str], time_column: str = "event_timestamp") -> DataFrame:
    """How each key stood at the end (UTC) of each asked day: ``key, day, version``.

    ``version`` is a struct of ``time_column`` and ``columns`` of the last message up to then,
    NULL if there is none.  Both sides are first reduced to one row per key and day, so even
    a key with very many messages or questions leaves no more rows to sort than it has days.
    """
    number = F.floor(F.unix_seconds(time_column) / _DAY_SECONDS)
    daily = latest_messages(messages.withColumn("_day", number), [key, "_day"], [time_column, *columns])
    daily = drop_null_group(daily, "_day", time_column).select(key, "_day", F.struct(time_column, *columns).alias("version"))
    wanted = asked.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, day).distinct()
    wanted = wanted.withColumn("_day", F.unix_date(day).cast("long"))
    so_far = Window.partitionBy(key).orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = wanted.unionByName(daily, allowMissingColumns=True).withColumn("version", F.last("version", ignorenulls=True).over(so_far))
    return timeline.where(F.col(day).isNotNull()).select(key, day, "version")


def late_versions(versions: DataFrame, hash_key: str, arrived_at: str = "arrived_at", partitions: int | None = None) -> DataFrame:
    """Versions with a non-NULL event time for which a version with a later event
    time arrived earlier.

    ``versions`` has one row per (``hash_key``, ``load_date``) with its arrival
    time.  A version is late when its arrival is after the earliest arrival among
    the key's later versions (a suffix minimum over event time).

    The suffix minimum is taken in two passes: inside each (partition, key) block, and
    across the later blocks of the same key (at most one block per partition).
    """
    dated = versions.where(F.col("load_date").isNotNull()).select(hash_key, "load_date", arrived_at)
    ranged = _in_ranges(dated, hash_key, partitions)
    later_here = Window.partitionBy("_block", hash_key).orderBy(F.col("load_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_here", F.min(arrived_at).over(later_here))
    blocks = ranged.groupBy("_block", hash_key).agg(F.min(arrived_at).alias("_block_min"))
    later_blocks = Window.partitionBy(hash_key).orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", hash_key, F.min("_block_min").over(later_blocks).alias("_after"))
    joined = local.join(blocks, ["_block", hash_key], "inner")
    first_later = F.least(F.col("_here"), F.col("_after"))
    late = joined.where(first_later < F.col(arrived_at)).select(hash_key, "load_date", arrived_at)
    return late
