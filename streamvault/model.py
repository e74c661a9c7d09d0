"""Frozen specs that describe a feed model: topics, vault tables and gold tables.

The model is data, not code.  A topic declares its payload fields; the vault
declares at most one hub per topic plus any number of satellites and links;
gold declares type 1 dimensions and facts.  :func:`VaultModel.validate`
rejects specs that cannot be loaded (for example a satellite without a hub).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Declared field types and their Spark types.
SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}

# JSON value class each declared type is sent as; used by schema-drift checks.
JSON_CLASS = {
    "string": "string",
    "date": "string",
    "timestamp": "string",
    "int": "number",
    "bigint": "number",
    "double": "number",
    "boolean": "boolean",
}

ROLES = ("business_key", "foreign_key", "attribute", "event")


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type: str
    role: str = "attribute"

    def __post_init__(self) -> None:
        if self.type not in SPARK_TYPES:
            raise ValueError(f"unknown field type {self.type!r} for {self.name}")
        if self.role not in ROLES:
            raise ValueError(f"unknown role {self.role!r} for {self.name}")

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.type]


@dataclass(frozen=True)
class TopicSpec:
    """One keyed feed: its name, its declared payload fields in order, and the gold tables made of it.

    A ``dimension`` takes all attributes, a ``fact`` the ``measures``.  Declare fields that a
    producer began to send later at the end, after the event fields: they then come last in
    the satellite, where they leave the fingerprints of earlier versions as they were.
    """

    name: str
    fields: tuple[FieldSpec, ...]
    event_time: str = "event_timestamp"
    dimension: str | None = None
    fact: str | None = None
    measures: tuple[str, ...] = ()

    @property
    def business_key(self) -> str:
        keys = [f.name for f in self.fields if f.role == "business_key"]
        if len(keys) != 1:
            raise ValueError(f"topic {self.name} must declare exactly one business key")
        return keys[0]

    @property
    def foreign_keys(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.role == "foreign_key")

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.role == "attribute")

    @property
    def versioned(self) -> tuple[str, ...]:
        """What a satellite keeps: attributes, the event's type and id, then attributes declared after these."""
        names = self.field_names
        first = next((i for i, f in enumerate(self.fields) if f.role == "event"), len(names))
        late = tuple(a for a in self.attributes if names.index(a) > first)
        return (*[a for a in self.attributes if a not in late], "event_type", "event_id", *late)

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.name} has no field {name}")

    def payload_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])


@dataclass(frozen=True)
class HubSpec:
    table: str
    topic: str
    business_key: str
    hash_key: str


@dataclass(frozen=True)
class SatelliteSpec:
    table: str
    topic: str
    hub: str
    hash_key: str
    attributes: tuple[str, ...]
    time_column: str = "event_timestamp"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign business-key column, the hash column it becomes and its hub."""

    column: str
    hash_key: str
    hub: str


@dataclass(frozen=True)
class LinkSpec:
    table: str
    topic: str
    hub: str
    hash_key: str
    own_key: str
    own_hash_key: str
    foreign_keys: tuple[ForeignKey, ...]


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    hub: str
    satellite: str
    attributes: tuple[str, ...]


@dataclass(frozen=True)
class FactDimension:
    """A dimension a fact reaches through one hash column of its link."""

    link_hash_key: str
    dimension: str


@dataclass(frozen=True)
class FactSpec:
    table: str
    hub: str
    satellite: str
    measures: tuple[str, ...]
    link: str | None = None
    dimensions: tuple[FactDimension, ...] = ()
    grain: str | None = None


@dataclass(frozen=True)
class VaultModel:
    topics: tuple[TopicSpec, ...]
    hubs: tuple[HubSpec, ...]
    satellites: tuple[SatelliteSpec, ...]
    links: tuple[LinkSpec, ...]
    dimensions: tuple[DimensionSpec, ...] = ()
    facts: tuple[FactSpec, ...] = ()
    record_source: str = "KAFKA"

    def topic(self, name: str) -> TopicSpec:
        return _one(self.topics, "name", name, "topic")

    def hub(self, table: str) -> HubSpec:
        return _one(self.hubs, "table", table, "hub")

    def hub_of_topic(self, topic: str) -> HubSpec | None:
        found = [h for h in self.hubs if h.topic == topic]
        return found[0] if found else None

    def satellite(self, table: str) -> SatelliteSpec:
        return _one(self.satellites, "table", table, "satellite")

    def link(self, table: str) -> LinkSpec:
        return _one(self.links, "table", table, "link")

    def dimension(self, table: str) -> DimensionSpec:
        return _one(self.dimensions, "table", table, "dimension")

    def fact(self, table: str) -> FactSpec:
        return _one(self.facts, "table", table, "fact")

    def satellites_of_topic(self, topic: str) -> tuple[SatelliteSpec, ...]:
        return tuple(s for s in self.satellites if s.topic == topic)

    def links_of_topic(self, topic: str) -> tuple[LinkSpec, ...]:
        return tuple(link for link in self.links if link.topic == topic)

    def validate(self) -> VaultModel:
        """Reject specs that cannot load: a satellite or link whose topic has no hub,
        more than one hub per topic, unknown columns, or unknown gold references."""
        names = [t.name for t in self.topics]
        if len(set(names)) != len(names):
            raise ValueError("topic names must be unique")
        per_topic: dict[str, int] = {}
        for h in self.hubs:
            topic = self.topic(h.topic)
            if h.business_key not in topic.field_names:
                raise ValueError(f"hub {h.table}: {h.business_key} is not a field of {h.topic}")
            per_topic[h.topic] = per_topic.get(h.topic, 0) + 1
        for t, n in per_topic.items():
            if n > 1:
                raise ValueError(f"topic {t} has {n} hubs; at most one is allowed")
        for s in self.satellites:
            hub = self.hub_of_topic(s.topic)
            if hub is None or hub.table != s.hub:
                raise ValueError(f"satellite {s.table} needs the hub of topic {s.topic}")
            topic = self.topic(s.topic)
            for a in (*s.attributes, s.time_column):
                if a not in topic.field_names:
                    raise ValueError(f"satellite {s.table}: {a} is not a field of {s.topic}")
        hub_tables = {h.table for h in self.hubs}
        for link in self.links:
            hub = self.hub_of_topic(link.topic)
            if hub is None or hub.table != link.hub:
                raise ValueError(f"link {link.table} needs the hub of topic {link.topic}")
            topic = self.topic(link.topic)
            for fk in link.foreign_keys:
                if fk.column not in topic.field_names:
                    raise ValueError(f"link {link.table}: {fk.column} is not a field of {link.topic}")
                if fk.hub not in hub_tables:
                    raise ValueError(f"link {link.table}: unknown hub {fk.hub}")
        for d in self.dimensions:
            self.hub(d.hub)
            self.satellite(d.satellite)
        dims = {d.table for d in self.dimensions}
        for f in self.facts:
            self.hub(f.hub)
            self.satellite(f.satellite)
            if f.link is not None:
                link = self.link(f.link)
                cols = {fk.hash_key for fk in link.foreign_keys}
                for fd in f.dimensions:
                    if fd.link_hash_key not in cols:
                        raise ValueError(f"fact {f.table}: {fd.link_hash_key} is not in {f.link}")
            elif f.dimensions:
                raise ValueError(f"fact {f.table} names dimensions but no link")
            for fd in f.dimensions:
                if fd.dimension not in dims:
                    raise ValueError(f"fact {f.table}: unknown dimension {fd.dimension}")
        return self


def _one(items, attr: str, value: str, what: str):
    for item in items:
        if getattr(item, attr) == value:
            return item
    raise KeyError(f"no {what} named {value!r}")


def topics_from_fields(payload_fields: DataFrame) -> tuple[TopicSpec, ...]:
    """Build topic specs from a declared-fields table.

    The table has one row per field (``topic, position, field_name, field_type,
    role``).  It is configuration of fixed size, so it is collected.
    """
    rows = payload_fields.select("topic", "position", "field_name", "field_type", "role").collect()
    by_topic: dict[str, list] = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append(r)
    topics = []
    for name in sorted(by_topic):
        ordered = sorted(by_topic[name], key=lambda r: r["position"])
        fields = tuple(FieldSpec(r["field_name"], r["field_type"], r["role"]) for r in ordered)
        topics.append(TopicSpec(name, fields))
    return tuple(topics)
