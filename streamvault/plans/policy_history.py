"""Jobs on how policies changed over time, and on each customer's business across the feeds.

Each is a function of ``(spark, folder)``, as in :mod:`streamvault.plans.policy_jobs`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamvault.functions.hashing import hash_key
from streamvault.operators import reports
from streamvault.operators.history import as_of_day, latest_messages, periods
from streamvault.operators.lineage import key_messages, value_messages
from streamvault.plans.policy_jobs import context, flat_batch, sat_claim, typed_feeds


def customer_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current policies, premium, claims and highest risk score."""
    ctx = context(spark, folder, "portfolio")
    customers = latest_messages(flat_batch(ctx, folder, "customers"), ["customer_id"], [])
    return reports.customer_portfolio(
        customers.withColumn("customer_hash_key", hash_key("customer_id")),
        latest_messages(flat_batch(ctx, folder, "policies"), ["policy_id"], ["customer_id", "premium_amount"]),
        latest_messages(flat_batch(ctx, folder, "claims"), ["claim_id"], ["policy_id", "claim_amount"]),
        latest_messages(flat_batch(ctx, folder, "risk_assessment"), ["risk_id"], ["policy_id", "risk_score"]),
    )


def policy_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who held and who sold each policy, and when; the vault's link never expires and cannot tell."""
    ctx = context(spark, folder, "assignments")
    assigned = ["customer_id", "agent_id"]
    versions = latest_messages(flat_batch(ctx, folder, "policies"), ["policy_id", "event_timestamp"], assigned)
    dated = versions.withColumnRenamed("event_timestamp", "load_date").where("load_date is not null")
    return periods(dated, "policy_id", assigned)


def claim_policy_at_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim with its policy as it stood on the day of the loss."""
    ctx = context(spark, folder, "at_loss")
    claims = latest_messages(flat_batch(ctx, folder, "claims"), ["claim_id"], ["claim_date", "claim_amount", "policy_id"])
    ctx.store.append(claims, "reports", "current_claims")  # read twice below
    claims = ctx.store.read("reports", "current_claims")
    stood = as_of_day(claims, flat_batch(ctx, folder, "policies"), "policy_id", "claim_date", ["policy_type", "premium_amount", "status"])
    return claims.join(stood, ["policy_id", "claim_date"], "left").select(
        "claim_id", "claim_date", "claim_amount", "policy_id", F.col("version.event_timestamp").alias("version_time"),
        "version.policy_type", "version.premium_amount", "version.status",
    )


def claims_triangle(spark: SparkSession, folder: str, valuation_date: str = "2024-12-31") -> DataFrame:
    """Loss development: the claims and cost of each loss quarter as known at every later quarter's end."""
    return reports.claims_triangle(sat_claim(spark, folder), "claim_hash_key", valuation_date)


def gold_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every gold row traced to its messages, for audits and for replaying a suspicious value.

    Part ``values`` names the message behind each entity's attributes or measures, part
    ``keys`` the first one that brought the keys of each link row that a fact uses.
    """
    ctx = context(spark, folder, "lineage")
    tables: dict[str, list[str]] = {}
    for gold in (*ctx.model.dimensions, *ctx.model.facts):
        tables.setdefault(ctx.model.hub(gold.hub).topic, []).append(gold.table)
    typed = typed_feeds(ctx, folder, tables)

    def traced(names: list[str], part: str, topic: str, found: DataFrame) -> DataFrame:
        table = F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name")
        return found.select(table, F.lit(part).alias("part"), "business_key", F.lit(topic).alias("topic"), "partition", "offset", "arrived_at")

    parts = [traced(names, "values", topic, value_messages(typed[topic], ctx.model.topic(topic).business_key)) for topic, names in tables.items()]
    for fact in ctx.model.facts:
        if fact.link:
            link = ctx.model.link(fact.link)
            parts.append(traced([fact.table], "keys", link.topic, key_messages(typed[link.topic], link)))
    return reduce(DataFrame.unionByName, parts)
