"""Vault loads into a :class:`~streamvault.sources.tables.TableStore`, with counts.

Each load is one Spark job: the source is scanned once (with only the columns
that table needs), deduplicated with partial aggregation, merged against the
target and appended.  Rows in, inserted and updated are counted during that
same write with :class:`pyspark.sql.Observation`, so no second pass is made.
A missing target is created by its first load.  Loads are idempotent: rerunning
one after a failure inserts nothing twice.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import functools
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamvault.functions.hashing import hash_key
from streamvault.model import HubSpec, LinkSpec, SatelliteSpec, VaultModel
from streamvault.operators.vault import (
    ACTION,
    ARRIVAL_ORDER,
    LOAD_SEQ,
    TIME_KEY,
    TIME_NULL,
    current_satellite,
    hub_rows,
    label_satellite,
    link_rows,
    new_keys,
    satellite_rows,
)
from streamvault.session import conf_set
from streamvault.sources.tables import TableStore

VAULT = "vault"
SMALL_SLICE = 100_000  # rows whose keys Spark can broadcast


@dataclass
class LoadResult:
    entity: str
    topic: str | None
    records_in: int | None
    records_inserted: int = 0
    records_updated: int = 0
    status: str = "SUCCESS"
    started_at: dt.datetime | None = None
    ended_at: dt.datetime | None = None

    @property
    def records_skipped(self) -> int | None:
        if self.records_in is None:
            return None
        return max(0, self.records_in - self.records_inserted - self.records_updated)


def timed(load: Callable[..., LoadResult]) -> Callable[..., LoadResult]:
    """Note on a load's result when it started and ended."""

    @functools.wraps(load)
    def run(*args, **kwargs) -> LoadResult:
        started_at = dt.datetime.now(dt.timezone.utc)
        result = load(*args, **kwargs)
        result.started_at, result.ended_at = started_at, dt.datetime.now(dt.timezone.utc)
        return result

    return run


def _observation(name: str) -> Observation:
    """An observation with a name unique to this run (names must not repeat in a session)."""
    return Observation(f"{name}_{uuid.uuid4().hex[:12]}")


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = _observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# Adaptive execution replaces a finished stage that produced no rows with an empty
# relation, which would drop the counters observed inside that stage.
_KEEP_COUNTERS = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@contextlib.contextmanager
def counters_kept(spark: SparkSession) -> Iterator[None]:
    """Keep observed counters for writes run inside this block (set once, before threads start)."""
    excluded = spark.conf.get("spark.sql.adaptive.optimizer.excludedRules", None) or ""
    if _KEEP_COUNTERS in excluded:
        yield
        return
    rules = ",".join(r for r in [excluded, _KEEP_COUNTERS] if r)
    with conf_set(spark, "spark.sql.adaptive.optimizer.excludedRules", rules):
        yield


def write_counted(store: TableStore, df: DataFrame, layer: str, name: str) -> None:
    """Append ``df`` while keeping every observed counter of its plan."""
    with counters_kept(store.spark):
        store.append(df, layer, name)


def _rows(obs: Observation, key: str = "rows") -> int:
    return int(obs.get.get(key, 0) or 0)


def is_small(batch: DataFrame) -> bool:
    """Whether a cached micro-batch is worth narrowing by.  Counting fills the cache, from which Spark then knows the size."""
    return batch.count() <= SMALL_SLICE


def _keys_of(source: DataFrame, key_col: str, hash_col: str) -> DataFrame:
    return source.select(hash_key(key_col).alias(hash_col)).distinct()


def _narrowed(existing: DataFrame | None, source: DataFrame, key_col: str, hash_col: str, narrow: bool) -> DataFrame | None:
    """With ``narrow``, only the stored rows whose key occurs in ``source``.

    For a small slice (see :func:`is_small`) the planner broadcasts the slice's keys into
    a semi-join, so the stored table is scanned but never shuffled.
    """
    if existing is None or not narrow:
        return existing
    return existing.join(_keys_of(source, key_col, hash_col), hash_col, "left_semi")


@timed
def load_hub(
    store: TableStore,
    source: DataFrame,
    hub: HubSpec,
    load_time: Column,
    record_source: str,
    layer: str = VAULT,
    narrow: bool = False,
) -> LoadResult:
    """Insert business keys not yet in the hub; existing rows never change.

    ``narrow`` suits small slices: stored keys are first cut to the slice's keys.
    """
    src, obs_in = _counted(source.select(hub.business_key), f"in_{hub.table}")
    existing = _narrowed(store.read_or_none(layer, hub.table), source, hub.business_key, hub.hash_key, narrow)
    fresh, obs_new = _counted(new_keys(hub_rows(src, hub, load_time, record_source), existing, hub.hash_key), f"new_{hub.table}")
    write_counted(store, fresh, layer, hub.table)
    return LoadResult(hub.table, hub.topic, _rows(obs_in), _rows(obs_new))


@timed
def load_link(
    store: TableStore,
    source: DataFrame,
    link: LinkSpec,
    load_time: Column,
    record_source: str,
    layer: str = VAULT,
    narrow: bool = False,
) -> LoadResult:
    """Insert link hashes not yet in the link; links never expire."""
    cols = [link.own_key, *[fk.column for fk in link.foreign_keys]]
    src, obs_in = _counted(source.select(*cols), f"in_{link.table}")
    existing = _narrowed(store.read_or_none(layer, link.table), source, link.own_key, link.own_hash_key, narrow)
    fresh, obs_new = _counted(new_keys(link_rows(src, link, load_time, record_source), existing, link.hash_key), f"new_{link.table}")
    write_counted(store, fresh, layer, link.table)
    return LoadResult(link.table, link.topic, _rows(obs_in), _rows(obs_new))


def read_satellite(
    store: TableStore, sat: SatelliteSpec, layer: str = VAULT, keys: DataFrame | None = None
) -> DataFrame | None:
    """The live satellite rows (of the given hash keys only, when ``keys`` is given)."""
    stored = store.read_or_none(layer, sat.table)
    if stored is None:
        return None
    if keys is not None:
        stored = stored.join(keys, sat.hash_key, "left_semi")
    return current_satellite(stored, sat.hash_key).drop(LOAD_SEQ)


@timed
def load_satellite(
    store: TableStore,
    source: DataFrame,
    sat: SatelliteSpec,
    business_key: str,
    record_source: str,
    load_seq: int,
    order: Sequence[str] = ARRIVAL_ORDER,
    layer: str = VAULT,
    candidates: DataFrame | None = None,
    narrow: bool = False,
) -> LoadResult:
    """Upsert versions on (key, event time): insert new ones, replace those whose
    ``hash_diff`` differs, skip the rest.  ``load_seq`` must grow from run to run.

    ``narrow`` suits small slices: only the stored versions of the slice's keys
    are resolved and compared.  An attribute that the stored satellite lacks is
    added to it; versions without a value for it keep their fingerprint.
    """
    keys = None
    if narrow and candidates is None:
        keys = _keys_of(source, business_key, sat.hash_key)
    elif narrow:
        keys = candidates.select(sat.hash_key).distinct()
    if candidates is None:
        needed = [business_key, sat.time_column, *order, *sat.attributes]
        src, obs_in = _counted(source.select(*dict.fromkeys(needed)), f"in_{sat.table}")
        candidates = satellite_rows(src, sat, business_key, record_source, order, merge_keys=True)
    else:
        candidates, obs_in = _counted(candidates, f"in_{sat.table}")
    stored = store.read_or_none(layer, sat.table)
    current = None
    if stored is not None:
        if not set(sat.attributes) <= set(stored.columns):  # declared since the last load
            merged = {f.name: f for f in (*candidates.schema.fields, *stored.schema.fields) if f.name not in (TIME_KEY, TIME_NULL)}
            store.change_schema(layer, sat.table, T.StructType([T.StructField(f.name, f.dataType) for f in merged.values()]))
            stored = store.read(layer, sat.table)
        stored = stored.select(sat.hash_key, "load_date", "hash_diff", LOAD_SEQ)  # all that a comparison needs
        if keys is not None:
            stored = stored.join(keys, sat.hash_key, "left_semi")
        current = current_satellite(stored, sat.hash_key, merge_keys=True)
    labeled = label_satellite(candidates, current, sat.hash_key)
    obs = _observation(f"act_{sat.table}")
    labeled = labeled.observe(
        obs,
        F.count_if(F.col(ACTION) == "insert").alias("inserted"),
        F.count_if(F.col(ACTION) == "update").alias("updated"),
    )
    out = labeled.where(F.col(ACTION) != "skip").drop(ACTION).withColumn(LOAD_SEQ, F.lit(int(load_seq)).cast("bigint"))
    write_counted(store, out, layer, sat.table)
    metrics = obs.get
    return LoadResult(
        sat.table,
        sat.topic,
        _rows(obs_in),
        int(metrics.get("inserted", 0) or 0),
        int(metrics.get("updated", 0) or 0),
    )


def load_topic(
    store: TableStore,
    flat: DataFrame,
    model: VaultModel,
    topic: str,
    load_time: Column,
    load_seq: int,
    record_source: str | None = None,
    layer: str = VAULT,
    narrow: bool = False,
) -> list[LoadResult]:
    """Load a topic's hub, then its satellites, then its links from one flatten DataFrame."""
    return [load() for _, load in topic_loads(store, flat, model, topic, load_time, load_seq, record_source, layer, narrow)]


def topic_loads(
    store: TableStore,
    flat: DataFrame,
    model: VaultModel,
    topic: str,
    load_time: Column,
    load_seq: int,
    record_source: str | None = None,
    layer: str = VAULT,
    narrow: bool = False,
) -> list[tuple[str, Callable[[], LoadResult]]]:
    """The independent loads of one topic (hub, satellites, links), not yet run."""
    source = record_source or model.record_source
    hub = model.hub_of_topic(topic)
    if hub is None:
        return []
    tasks: list[tuple[str, Callable[[], LoadResult]]] = [
        (hub.table, lambda: load_hub(store, flat, hub, load_time, source, layer, narrow))
    ]
    for sat in model.satellites_of_topic(topic):
        tasks.append((sat.table, lambda sat=sat: load_satellite(
            store, flat, sat, hub.business_key, source, load_seq, layer=layer, narrow=narrow)))
    for link in model.links_of_topic(topic):
        tasks.append((link.table, lambda link=link: load_link(store, flat, link, load_time, source, layer, narrow)))
    return tasks


def run_concurrently(
    spark: SparkSession, tasks: Sequence[tuple[str, Callable[[], LoadResult]]], workers: int = 8
) -> dict[str, LoadResult | BaseException]:
    """Run independent loads as concurrent Spark jobs; returns each result or its error.

    Every load writes its own table, so they can share the cluster; small
    tables no longer wait behind big ones.
    """
    out: dict[str, LoadResult | BaseException] = {}
    if not tasks:
        return out
    with counters_kept(spark), ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks}
        for name, fut in futures.items():
            try:
                out[name] = fut.result()
            except BaseException as exc:
                out[name] = exc
    return out


def load_topics(
    store: TableStore,
    flats: Mapping[str, DataFrame],
    model: VaultModel,
    load_time: Column,
    load_seq: int,
    record_source: str | None = None,
    layer: str = VAULT,
    workers: int = 8,
) -> dict[str, LoadResult | BaseException]:
    """Load every topic's vault tables concurrently; keys are table names."""
    tasks = []
    for topic, flat in flats.items():
        tasks += topic_loads(store, flat, model, topic, load_time, load_seq, record_source, layer)
    return run_concurrently(store.spark, tasks, workers)


def read_vault(store: TableStore, model: VaultModel, table: str, layer: str = VAULT) -> DataFrame:
    """A vault table as users see it (satellites without load sequences)."""
    for sat in model.satellites:
        if sat.table == table:
            df = read_satellite(store, sat, layer)
            if df is None:
                raise FileNotFoundError(f"{table} has not been loaded")
            return df
    return store.read(layer, table)
