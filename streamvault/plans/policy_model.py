"""The shipped model: six policy topics, their vault and their star schema.

Topics and fields come from the declared-fields table.  Vault names follow one
rule: a topic's entity is its business key without ``_id`` (``claim_id`` ->
``claim``), its hub is ``hub_<entity>``, its satellite ``sat_<entity>`` and,
when it names foreign keys, its link ``link_<entity>_<fk entities>``.  A
foreign key refers to the hub whose business key has the same name.
"""

from __future__ import annotations

from dataclasses import replace

from streamvault.model import (
    DimensionSpec,
    FactDimension,
    FactSpec,
    FieldSpec,
    ForeignKey,
    HubSpec,
    LinkSpec,
    SatelliteSpec,
    TopicSpec,
    VaultModel,
)

# Topic names in load order: masters first, then the feeds that refer to them.
TOPIC_ORDER = ("agents", "customers", "policies", "claims", "booking_line", "risk_assessment")

# Gold tables made of the shipped topics, for topics that do not name their own.
GOLD_OF_TOPIC = {
    "customers": {"dimension": "dim_customer"},
    "agents": {"dimension": "dim_agent"},
    "policies": {"dimension": "dim_policy", "fact": "fact_policies", "measures": ("premium_amount",)},
    "claims": {"fact": "fact_claims", "measures": ("claim_amount",)},
    "booking_line": {"fact": "fact_bookings", "measures": ("amount",)},
}

# Order in which gold tables are built and reported; others follow, by name.
GOLD_ORDER = ("dim_customer", "dim_agent", "dim_policy", "fact_claims", "fact_policies", "fact_bookings")

# A topic that can be added to the shipped ones: this definition is all it takes.
PAYMENTS = TopicSpec(
    "payments",
    (
        FieldSpec("payment_id", "string", "business_key"),
        FieldSpec("policy_id", "string", "foreign_key"),
        FieldSpec("amount", "double"),
        FieldSpec("currency", "string"),
        FieldSpec("payment_date", "date"),
        FieldSpec("status", "string"),
        FieldSpec("event_id", "string", "event"),
        FieldSpec("event_timestamp", "timestamp", "event"),
        FieldSpec("event_type", "string", "event"),
    ),
    fact="fact_payments",
    measures=("amount",),
)


def entity_of(business_key: str) -> str:
    return business_key[:-3] if business_key.endswith("_id") else business_key


def vault_model(topics: tuple[TopicSpec, ...], record_source: str = "KAFKA") -> VaultModel:
    """Hubs, satellites, links, dimensions and facts for the given topics.

    A fact reaches every dimension whose key its topic names.
    """
    topics = tuple(t if t.dimension or t.fact else replace(t, **GOLD_OF_TOPIC.get(t.name, {})) for t in topics)
    by_key = {t.business_key: t for t in topics}
    hubs, sats, links = [], [], []
    for t in topics:
        ent = entity_of(t.business_key)
        hub = HubSpec(f"hub_{ent}", t.name, t.business_key, f"{ent}_hash_key")
        hubs.append(hub)
        sats.append(
            SatelliteSpec(f"sat_{ent}", t.name, hub.table, hub.hash_key, t.versioned, t.event_time)
        )
        if t.foreign_keys:
            fks = []
            for col in t.foreign_keys:
                ref = by_key.get(col)
                fk_ent = entity_of(ref.business_key if ref else col)
                fks.append(ForeignKey(col, f"{fk_ent}_hash_key", f"hub_{fk_ent}"))
            name = "_".join([ent, *[entity_of(fk.column) for fk in fks]])
            links.append(
                LinkSpec(f"link_{name}", t.name, hub.table, f"{name}_link_hash_key", t.business_key, hub.hash_key, tuple(fks))
            )
    by_order = {name: i for i, name in enumerate(GOLD_ORDER)}

    def ordered(tables):
        return tuple(sorted(tables, key=lambda t: (by_order.get(t.table, len(by_order)), t.table)))

    entity = {t.name: entity_of(t.business_key) for t in topics}
    dims = ordered(DimensionSpec(t.dimension, f"hub_{entity[t.name]}", f"sat_{entity[t.name]}", t.attributes) for t in topics if t.dimension)
    dim_of_hub = {d.hub: d.table for d in dims}
    link_of = {link.topic: link for link in links}
    facts = []
    for t in topics:
        if t.fact:
            link = link_of.get(t.name)
            reached = tuple(FactDimension(fk.hash_key, dim_of_hub[fk.hub]) for fk in (link.foreign_keys if link else ()) if fk.hub in dim_of_hub)
            facts.append(FactSpec(t.fact, f"hub_{entity[t.name]}", f"sat_{entity[t.name]}", t.measures, link.table if link else None, reached, t.business_key))
    return VaultModel(topics, tuple(hubs), tuple(sats), tuple(links), dims, ordered(facts), record_source).validate()
