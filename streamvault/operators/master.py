"""Batch master data: agent register files as satellite versions of the agent hub.

Each register line is one version dated by its effective date.  Lines without
an agent id or with an unreadable date are skipped; exact repeat lines count
once; among lines of one agent and date the greatest (file_name, line_no) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamvault.functions.hashing import hash_diff, hash_key

MASTER_EVENT_TYPE = "MASTER_FILE"
MASTER_SOURCE = "AGENT_REGISTER"


def effective_date(c: str) -> F.Column:
    """``yyyy-MM-dd`` or ``dd/MM/yyyy`` as a DATE; anything else (or impossible) NULL."""
    s = F.trim(F.col(c))
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    dmy = F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def integer_text(c: str) -> F.Column:
    s = F.trim(F.col(c))
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("int"))


def register_versions(roster: DataFrame, record_source: str = MASTER_SOURCE) -> DataFrame:
    """Agent satellite versions from register lines (columns as in ``sat_agent``)."""
    lines = roster.dropDuplicates().select(
        F.col("agent_id"),
        F.col("full_name").alias("name"),
        F.when(F.length("region") > 0, F.col("region")).alias("region"),
        integer_text("experience_years").alias("experience_years"),
        F.lit(MASTER_EVENT_TYPE).alias("event_type"),
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")).alias("event_id"),
        effective_date("effective_date").alias("_d"),
        "file_name",
        "line_no",
    )
    valid = lines.where(F.col("agent_id").isNotNull() & (F.length("agent_id") > 0) & F.col("_d").isNotNull())
    attrs = ("name", "region", "experience_years", "event_type", "event_id")
    types = {"name": T.StringType(), "region": T.StringType(), "experience_years": T.IntegerType(),
             "event_type": T.StringType(), "event_id": T.StringType()}
    keyed = valid.select(
        hash_key("agent_id").alias("agent_hash_key"),
        "agent_id",
        F.timestamp_seconds(F.unix_date("_d").cast("bigint") * 86400).alias("load_date"),
        "file_name",
        "line_no",
        *attrs,
    )
    best = keyed.groupBy("agent_hash_key", "load_date").agg(
        F.max(F.struct("file_name", "line_no", "agent_id", *attrs)).alias("_w")
    )
    out = best.select("agent_hash_key", *[F.col(f"_w.{a}").alias(a) for a in attrs], "load_date", F.col("_w.agent_id").alias("agent_id"))
    return out.select(
        "agent_hash_key",
        *attrs,
        "load_date",
        hash_diff([(a, types[a]) for a in attrs]).alias("hash_diff"),
        F.lit(record_source).alias("record_source"),
        "agent_id",
    )
