"""Upkeep of the stored tables: merge the small files that repeated runs leave behind."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from streamvault.operators.vault import without_superseded
from streamvault.plans.loads import VAULT, read_vault
from streamvault.plans.stages import RULE_LAYER, StageContext
from streamvault.streaming.layers import BRONZE, FLATTEN

TARGET_BYTES = 128 << 20


def compact_tables(ctx: StageContext, target_bytes: int = TARGET_BYTES, workers: int = 8) -> DataFrame:
    """Merge the small files of every bronze, flatten and vault table; satellites also drop superseded versions.

    Returns ``layer, table_name, records, files_before, files_after``: the rows that a reader
    sees, and the files it opens.  Streams carry on from their checkpoints.
    """
    store = ctx.store
    hash_keys = {s.table: s.hash_key for s in ctx.model.satellites}
    vault = [t.table for t in (*ctx.model.hubs, *ctx.model.satellites, *ctx.model.links)]
    tables = [(layer, t) for layer in (BRONZE, FLATTEN) for t in ctx.topics()] + [(VAULT, t) for t in vault]

    def compact(layer: str, name: str) -> tuple:
        before = len(store.files(layer, name))
        key = hash_keys.get(name) if layer == VAULT else None
        store.compact(layer, name, target_bytes, (lambda rows: without_superseded(rows, key)) if key else None)
        rows = read_vault(store, ctx.model, name) if layer == VAULT else store.read(layer, name)
        return RULE_LAYER if layer == VAULT else layer, name, rows.count(), before, len(store.files(layer, name))

    with ThreadPoolExecutor(max_workers=workers) as pool:
        rows = list(pool.map(lambda t: compact(*t), [t for t in tables if store.exists(*t)]))
    return ctx.spark.createDataFrame(rows, "layer string, table_name string, records bigint, files_before bigint, files_after bigint")
