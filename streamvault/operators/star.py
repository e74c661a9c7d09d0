"""Star-schema builders over the vault: type 1 dimensions and facts.

The latest satellite version per key is found with one partial aggregation
(``max`` over a struct led by the event time, NULL oldest), not a window: no
per-key sort, and a hot key is reduced on the map side.  Joins are plain
equi-joins; Spark's adaptive execution chooses broadcast or sort-merge from
measured sizes and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamvault.model import DimensionSpec, FactSpec, HubSpec, LinkSpec
from streamvault.operators.vault import LOAD_SEQ


def latest_per_key(sat: DataFrame, hash_key: str, columns: Sequence[str], time_column: str = "load_date") -> DataFrame:
    """One row per key: the version with the greatest time, a NULL time oldest.

    (key, time) must be unique, as it is in a satellite.  A satellite stored with
    load sequences (corrections appended, not rewritten) may be passed as is: the
    highest sequence at the greatest time wins, so one shuffle finds the row.
    """
    cols = [c for c in columns if c != time_column]
    seq = [F.col(LOAD_SEQ).alias("_s")] if LOAD_SEQ in sat.columns else []
    best = sat.groupBy(hash_key).agg(
        F.max(F.struct(F.col(time_column).isNotNull().alias("_has"), F.col(time_column).alias("_t"), *seq, *cols)).alias("_l")
    )
    return best.select(
        hash_key, *[F.col(f"_l.{c}").alias(c) for c in cols], F.col("_l._t").alias(time_column)
    )


def dimension(hub: DataFrame, hub_spec: HubSpec, sat: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Current attributes of every hub key that has a satellite row."""
    latest = latest_per_key(sat, hub_spec.hash_key, spec.attributes)
    return hub.select(hub_spec.hash_key, hub_spec.business_key).join(latest, hub_spec.hash_key, "inner").select(
        hub_spec.hash_key, hub_spec.business_key, *spec.attributes, "load_date"
    )


def fact(
    hub: DataFrame,
    hub_spec: HubSpec,
    sat: DataFrame,
    spec: FactSpec,
    link: DataFrame | None = None,
    link_spec: LinkSpec | None = None,
    dimensions: Mapping[str, DataFrame] | None = None,
    dimension_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Latest measures per entity with its dimension keys, one row per link row.

    Each link row is joined once for all dimensions, so an entity with n link
    rows gives n fact rows; one without link rows gives one row with NULL keys.
    A dimension key is kept only when the dimension has it, else NULL.
    """
    hk = hub_spec.hash_key
    latest = latest_per_key(sat, hk, spec.measures)
    base = hub.select(hk, hub_spec.business_key).join(latest, hk, "inner")
    dim_cols: list[str] = []
    if link is not None and link_spec is not None:
        fk_cols = [fd.link_hash_key for fd in spec.dimensions]
        edges = link.select(F.col(link_spec.own_hash_key).alias(hk), *fk_cols)
        base = base.join(edges, hk, "left")
        dimensions = dimensions or {}
        dimension_keys = dimension_keys or {}
        for fd in spec.dimensions:
            dim_key = dimension_keys.get(fd.dimension, fd.link_hash_key)
            present = dimensions[fd.dimension].select(F.col(dim_key).alias("_dk"))
            base = (
                base.join(present, base[fd.link_hash_key] == present["_dk"], "left")
                .withColumn(fd.link_hash_key, F.col("_dk"))
                .drop("_dk")
            )
            dim_cols.append(fd.link_hash_key)
    return base.select(hk, hub_spec.business_key, *spec.measures, *dim_cols, "load_date")
