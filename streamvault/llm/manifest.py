"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Each row is a leaf.  The leaves of a group are hashed in runs of ``FANOUT``, the digests
of the runs likewise, until one is left: the group's digest.  The groups' digests give the
dataset's in the same way.  A level is one aggregation: conditional aggregates spread a
run's members into slot columns; the columns together are hashed, and without a member's
own slot they are its siblings.

Everything is built-in expressions.  Members are numbered by a range partitioning, so a
group with a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamvault.llm.texts import saved

FANOUT = 16
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row; NULL parts are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def field_text(value: Column) -> Column:
    """A value as it is hashed: ``-`` if NULL, else its number of UTF-8 bytes, a colon and its text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(values: Sequence[Column]) -> Column:
    return digest(*map(field_text, values))


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's place in its group, from 0, and the group's size.

    Rows are ranged over tasks and counted there; only the counts of each task's part of
    a group are put in order.
    """
    ranged = nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    placed = saved(ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("at", 33).alias("part")
    counts = placed.groupBy("group", part).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    whole = placed.groupBy("group").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    counts = counts.select("group", "part", (before - F.col("first")).alias("shift")).join(whole, "group")
    return placed.withColumn("part", part).join(counts, ["group", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _slots(fanout: int) -> list[str]:
    return [f"slot_{i}" for i in range(fanout)]


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level: each run of ``fanout`` neighbours with their digests side by side, and its own digest."""
    slot = F.pmod("place", F.lit(fanout))
    members = [F.max(F.when(slot == i, F.col("hash"))).alias(name) for i, name in enumerate(_slots(fanout))]
    place, size = F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size")
    return nodes.where("size > 1").groupBy("group", place, size).agg(*members).withColumn("hash", digest(*map(F.col, _slots(fanout))))


def _with_siblings(nodes: DataFrame, runs: DataFrame, fanout: int) -> DataFrame:
    """Add each node's path: its siblings to the left and right, level by level up to its group's digest."""
    slot = F.pmod("place", F.lit(fanout))
    sides = (F.concat_ws("", *[F.when(side, F.col("above")[name]) for name, side in zip(_slots(fanout), sides)]) for sides in (
        [slot > i for i in range(fanout)], [slot < i for i in range(fanout)]))
    own = F.array(F.struct(*[side.alias(name) for name, side in zip(("left", "right"), sides)]))
    above = runs.select("group", F.col("place").alias("run"), F.col("path").alias("rest"), F.struct(*_slots(fanout)).alias("above"))
    joined = nodes.withColumn("run", F.floor(F.col("place") / fanout)).join(above, ["group", "run"], "left")
    path = F.when(F.col("rest").isNull(), F.array().cast(PATH)).otherwise(F.concat(own, "rest"))
    return joined.withColumn("path", path).drop("run", "rest", "above")


def merkle_tree(nodes: DataFrame, order: Sequence[str], fanout: int = FANOUT) -> tuple[DataFrame, DataFrame]:
    """The trees over ``nodes``, which have a ``group`` (not NULL), a ``hash`` and the ``order`` columns.

    Returns the nodes with their ``path``, and ``group, hash`` with each group's digest.
    """
    nodes = saved(_numbered(nodes, order), "manifest-nodes")
    most = nodes.agg(F.max("size")).first()[0] or 0
    levels, level = [], nodes
    tops = nodes.where("size = 1").select("group", "hash")
    while most > 1:
        level = saved(_runs(level, fanout), "manifest-level")
        levels.append(level)
        tops = tops.unionByName(level.where("size = 1").select("group", "hash"))
        most = -(-most // fanout)
    paths = None
    for level in [*reversed(levels), nodes]:
        paths = level.withColumn("path", F.array().cast(PATH)) if paths is None else _with_siblings(level, paths, fanout)
    return paths.drop("size", "place"), tops


def manifest(rows: DataFrame, group_col: str, id_col: str, leaf: Column, fanout: int = FANOUT, keep: Sequence[Column] = ()) -> DataFrame:
    """One row per input row: its id as ``doc_id``, the ``keep`` columns, ``leaf, subroot, root`` and ``path``.

    ``leaf`` is the row's digest (see :func:`leaf_digest`), ``subroot`` that of all rows with
    its ``group_col``, ``root`` that of the table.  Rows of a group are in order of their id,
    then of their digest, so rows that repeat an id have a fixed order too; groups are in
    order of their text.  NULL comes first in both.  An empty table has no rows and no root.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    leaves = rows.select(group.alias("group"), F.col(f"`{id_col}`").alias("doc_id"), leaf.alias("hash"), F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    nodes, subroots = merkle_tree(saved(leaves, "manifest-leaves"), ["doc_id", "hash"], fanout)
    groups = saved(subroots, "manifest-groups").select(F.lit("").alias("group"), F.col("group").alias("name"), "hash")
    tops, root = merkle_tree(groups, ["name"], fanout)
    tops = tops.crossJoin(F.broadcast(root.select(F.col("hash").alias("root")))).select(
        F.col("name").alias("group"), F.col("hash").alias("subroot"), "root", F.col("path").alias("rest"))
    found = nodes.join(tops, "group").withColumn("path", F.concat("path", "rest"))
    return found.select("doc_id", "kept.*", F.col("hash").alias("leaf"), "subroot", "root", "path").drop("_")


def proof_digest(path: Column) -> Column:
    """Digest of a row's proof: all its siblings, level by level, from left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; it equals the manifest's if the row is unchanged."""
    return F.aggregate(path, leaf, lambda hash_, s: digest(s["left"], hash_, s["right"]))
