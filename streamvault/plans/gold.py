"""Gold rebuilds: dimensions first, then facts, each replaced in full from the vault."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamvault.model import VaultModel
from streamvault.operators.star import dimension, fact
from streamvault.plans.loads import VAULT, read_vault
from streamvault.sources.tables import TableStore

GOLD = "gold"


def _of(rows: DataFrame, entities: DataFrame | None, hash_key: str) -> DataFrame:
    return rows if entities is None else rows.join(entities, hash_key, "left_semi")


def build_dimension(store: TableStore, model: VaultModel, table: str, entities: DataFrame | None = None) -> DataFrame:
    """A dimension from its hub and latest satellite rows; with ``entities``, only the rows of these hash keys."""
    spec = model.dimension(table)
    hub = model.hub(spec.hub)
    return dimension(_of(read_vault(store, model, hub.table), entities, hub.hash_key), hub, _of(store.read(VAULT, spec.satellite), entities, hub.hash_key), spec)


def build_fact(
    store: TableStore, model: VaultModel, table: str, dimensions: dict[str, DataFrame] | None = None, entities: DataFrame | None = None
) -> DataFrame:
    """A fact from its hub, latest satellite rows, link and (stored) dimensions; with ``entities``, only the rows of these hash keys."""
    spec = model.fact(table)
    hub = model.hub(spec.hub)
    link_df = link_spec = None
    dims: dict[str, DataFrame] = {}
    keys: dict[str, str] = {}
    if spec.link is not None:
        link_spec = model.link(spec.link)
        link_df = _of(read_vault(store, model, spec.link, VAULT), entities, link_spec.own_hash_key)
        for fd in spec.dimensions:
            dim_hub = model.hub(model.dimension(fd.dimension).hub)
            keys[fd.dimension] = dim_hub.hash_key
            given = (dimensions or {}).get(fd.dimension)
            if given is None:
                given = store.read_or_none(GOLD, fd.dimension)
            if given is None:
                given = store.spark.createDataFrame([], f"{dim_hub.hash_key} string")
            dims[fd.dimension] = given
    return fact(
        _of(read_vault(store, model, hub.table), entities, hub.hash_key),
        hub,
        _of(store.read(VAULT, spec.satellite), entities, hub.hash_key),
        spec,
        link_df,
        link_spec,
        dims,
        keys,
    )


def buildable(store: TableStore, model: VaultModel, table: str) -> bool:
    """True when the vault tables a gold table is built from have been loaded."""
    spec = model.dimension(table) if table.startswith("dim_") else model.fact(table)
    needed = [spec.hub, spec.satellite] + ([spec.link] if getattr(spec, "link", None) else [])
    return all(store.exists(VAULT, t) for t in needed)
