"""Gold brought up to date after a vault load, building again only the entities that the load changed.

An entity's gold rows change when its satellite gained a version, when its link gained a
row, or when a dimension row that its link names has appeared.  All other rows are taken
over as stored, and a table without changes is not written at all.  The full rebuild in
:mod:`streamvault.plans.stages` stays the default; both end in the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamvault.operators.vault import LOAD_SEQ
from streamvault.plans.gold import GOLD, build_dimension, build_fact
from streamvault.plans.loads import VAULT, LoadResult, run_concurrently, timed
from streamvault.plans.stages import StageContext, gold_checks
from streamvault.session import utc_timestamp

CHANGES = "gold_changes"


def changed_entities(ctx: StageContext, table: str, last_seq: int, last_time: str, appeared: dict[str, DataFrame]) -> DataFrame:
    """Hash keys whose rows in ``table`` may differ since the load with ``last_seq`` at ``last_time``.

    ``appeared`` holds the hash keys that each dimension gained.  Load times must rise from load to load.
    """
    model = ctx.model
    spec = model.dimension(table) if table in appeared else model.fact(table)
    key = model.hub(spec.hub).hash_key
    found = ctx.store.read(VAULT, spec.satellite).where(F.col(LOAD_SEQ) > last_seq).select(key)
    if getattr(spec, "link", None):
        link, own = ctx.store.read(VAULT, spec.link), F.col(model.link(spec.link).own_hash_key).alias(key)
        found = found.unionByName(link.where(F.col("load_date") > utc_timestamp(last_time)).select(own))
        for d in spec.dimensions:
            gained = appeared[d.dimension].toDF(d.link_hash_key)
            found = found.unionByName(link.join(gained, d.link_hash_key, "left_semi").select(own))
    return found.distinct()


def row_changes(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows of ``old`` are gone and how many of ``new`` are added, over all columns and counting repeats."""
    both = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    net = both.groupBy(*old.columns).agg(F.sum("_n").alias("_n"))
    gone, added = net.agg(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.sum(F.greatest("_n", F.lit(0)))).first()
    return gone or 0, added or 0


def refresh_gold(ctx: StageContext, last_seq: int, last_time: str) -> DataFrame:
    """Take over what vault loads since ``last_seq`` and ``last_time`` changed, dimensions before facts.

    Returns ``table_name, records, removed, added``.  Records the gold rules and one load-audit row per table.
    """
    store, model = ctx.store, ctx.model
    audit = ctx.audit("rdv_to_gold")
    appeared: dict[str, DataFrame] = {d.table: None for d in model.dimensions}
    counts: dict[str, tuple[int, int, int]] = {}

    def kept(rows: DataFrame, name: str) -> DataFrame:
        name = f"{name}-{ctx.load_seq}"
        store.replace(rows, CHANGES, name)
        return store.read(CHANGES, name)

    @timed
    def update(table: str) -> LoadResult:
        is_dimension = table in appeared
        key = model.hub((model.dimension if is_dimension else model.fact)(table).hub).hash_key
        entities = kept(changed_entities(ctx, table, last_seq, last_time, appeared), f"{table}-entities")
        build = build_dimension if is_dimension else build_fact
        new = kept(build(store, model, table, entities=entities), f"{table}-rows")
        old = store.read(GOLD, table)
        before = old.join(entities, key, "left_semi")
        if is_dimension:
            appeared[table] = kept(new.select(key).join(before.select(key), key, "left_anti"), f"{table}-appeared")
        removed, added = row_changes(before, new)
        if removed or added:
            store.replace(old.join(entities, key, "left_anti").unionByName(new), GOLD, table)
        counts[table] = store.read(GOLD, table).count(), removed, added
        return LoadResult(table, None, counts[table][0], added)

    failed = None
    started = dt.datetime.now(dt.timezone.utc)
    for group in ([d.table for d in model.dimensions], [f.table for f in model.facts]):
        results = run_concurrently(ctx.spark, [(t, lambda t=t: update(t)) for t in group])
        for table in group:
            r = results[table]
            if isinstance(r, BaseException):
                failed = failed or r
                audit.load(GOLD, None, table.upper(), "FAILED", started, error=str(r))
            else:
                audit.load(GOLD, None, table.upper(), "SUCCESS", r.started_at, inserted=r.records_inserted, ended_at=r.ended_at)
        if failed:
            audit.flush(ctx.spark)
            raise failed
    if ctx.rules:
        ctx.gold_checks = gold_checks(ctx, {t: store.read(GOLD, t) for t in counts}).collect()
        audit.rule_results(ctx.gold_checks, GOLD)
    audit.flush(ctx.spark)
    return ctx.spark.createDataFrame([(t, *n) for t, n in counts.items()], "table_name string, records bigint, removed bigint, added bigint")
