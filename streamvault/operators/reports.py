"""Reports over the star schema: a fact joined to its dimensions, then grouped.

Money is summed exactly as DECIMAL with 2 places and returned as DOUBLE.
Grouped aggregates combine partially before the shuffle, so a hot group (for
example one fleet policy's many bookings) does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
MOST = 1e20


def money_sum(c: str | Column) -> Column:
    """Exact sum at 2 decimal places, as a double; NULL when every value is NULL.

    Values beyond any real amount (from 1e20, infinite ones included) are added as doubles:
    the total then shows them instead of failing or leaving them out.
    """
    col = (F.col(c) if isinstance(c, str) else c).cast("double")
    exact, huge = F.sum(F.when(F.abs(col) < MOST, col.cast(MONEY))).cast("double"), F.sum(F.when(F.abs(col) >= MOST, col))
    return F.when(huge.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + huge)


def claims_by_policy_type(fact_claims: DataFrame, dim_policy: DataFrame) -> DataFrame:
    joined = fact_claims.join(dim_policy.select("policy_hash_key", "policy_type"), "policy_hash_key", "left")
    return joined.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.countDistinct("claim_hash_key").alias("distinct_claims"),
        money_sum("claim_amount").alias("total_claim_amount"),
    )


def bookings_by_policy_type(fact_bookings: DataFrame, dim_policy: DataFrame) -> DataFrame:
    joined = fact_bookings.join(dim_policy.select("policy_hash_key", "policy_type"), "policy_hash_key", "left")
    return joined.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("booking_hash_key").alias("distinct_bookings"),
        money_sum("amount").alias("total_amount"),
    )


def premium_by_agent_region(fact_policies: DataFrame, dim_agent: DataFrame) -> DataFrame:
    joined = fact_policies.join(dim_agent.select("agent_hash_key", "region"), "agent_hash_key", "left")
    return joined.groupBy("region").agg(
        F.countDistinct("policy_hash_key").alias("policies"),
        money_sum("premium_amount").alias("total_premium"),
    )


def top_agents_by_premium(fact_policies: DataFrame, dim_agent: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` agents with the greatest premium total, ties by agent_id; a top-k report."""
    per_agent = (
        fact_policies.where(F.col("agent_hash_key").isNotNull())
        .groupBy("agent_hash_key")
        .agg(money_sum("premium_amount").alias("total_premium"), F.countDistinct("policy_hash_key").alias("policies"))
        .where(F.col("total_premium").isNotNull())
    )
    named = per_agent.join(dim_agent.select("agent_hash_key", "agent_id", "name"), "agent_hash_key", "inner")
    top = named.orderBy(F.col("total_premium").desc(), F.col("agent_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_premium").desc(), F.col("agent_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "agent_hash_key", "agent_id", "name", "total_premium", "policies"
    )


def loss_ratio_by_policy_type(dim_policy: DataFrame, fact_claims: DataFrame) -> DataFrame:
    """Claims against current premium per policy type of the policy dimension."""
    premium = dim_policy.groupBy("policy_type").agg(
        F.coalesce(money_sum("premium_amount"), F.lit(0.0)).alias("premium_total")
    )
    claimed = (
        fact_claims.where(F.col("policy_hash_key").isNotNull())
        .join(dim_policy.select("policy_hash_key", F.col("policy_type").alias("_pt")), "policy_hash_key", "inner")
        .groupBy("_pt")
        .agg(money_sum("claim_amount").alias("_ct"))
    )
    both = premium.join(claimed, premium["policy_type"].eqNullSafe(claimed["_pt"]), "left")
    claim_total = F.coalesce(F.col("_ct"), F.lit(0.0))
    ratio = F.when(F.col("premium_total") != 0, claim_total / F.col("premium_total"))
    return both.select("policy_type", claim_total.alias("claim_total"), "premium_total", ratio.alias("loss_ratio"))


def grain_violations(fact: DataFrame, fact_table: str, grain: str, dimension_keys: list[str]) -> DataFrame:
    """Entities with more than one fact row, and how many of those rows lack a dimension key."""
    any_null = F.lit(False)
    for k in dimension_keys:
        any_null = any_null | F.col(k).isNull()
    return (
        fact.groupBy(F.col(grain).alias("business_key"))
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(any_null).alias("null_dimension_rows"))
        .where(F.col("fact_rows") > 1)
        .select(F.lit(fact_table).alias("fact_table"), "business_key", "fact_rows", "null_dimension_rows")
    )


def segment_report(fact_orders: DataFrame, dim_customer: DataFrame, segment_column: str, amount_column: str) -> DataFrame:
    """Order count and value per customer segment (NULL for unknown customers)."""
    joined = fact_orders.join(dim_customer.select("customer_hash_key", segment_column), "customer_hash_key", "left")
    return joined.groupBy(F.col(segment_column).alias("segment")).agg(
        F.count(F.lit(1)).alias("n_orders"), money_sum(amount_column).alias("total_amount")
    )


def customer_portfolio(customers: DataFrame, policies: DataFrame, claims: DataFrame, risks: DataFrame) -> DataFrame:
    """Each customer's current policies and premium, their claims, and their highest risk score.

    The other three hold the current state of one entity a row.  Claims and risks are reduced
    to one row per policy first, so a policy's premium is added once.
    """
    claimed = claims.groupBy("policy_id").agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("claim_total"))
    scored = risks.groupBy("policy_id").agg(F.max("risk_score").alias("max_risk_score"))
    held = policies.join(claimed, "policy_id", "left").join(scored, "policy_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("premium_amount").alias("premium_total"),
        F.sum("claims").alias("claims"),
        F.sum("claim_total").alias("claim_total"),
        F.max("max_risk_score").alias("max_risk_score"),
    )
    zero = {"policies": 0, "premium_total": 0.0, "claims": 0, "claim_total": 0.0}
    return customers.join(held, "customer_id", "left").fillna(zero).select(
        "customer_hash_key", "customer_id", "policies", "premium_total", "claims", "claim_total", "max_risk_score"
    )


def _quarter(day: Column) -> Column:
    """Quarters since the year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def claims_triangle(versions: DataFrame, key: str, valuation_date: str) -> DataFrame:
    """What the claims of each loss quarter were known to cost at every later quarter's end.

    ``versions`` has a claim's ``claim_date`` and ``claim_amount`` as known from ``load_date`` on.
    Only changes from quarter to quarter are added up, so no claim is repeated for each quarter.
    """
    last = _quarter(F.lit(valuation_date).cast("date"))
    day = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("load_date").cast("timestamp_ntz"))
    known = versions.where("load_date is not null").withColumn("quarter", _quarter(day)).where(F.col("quarter") <= last)
    state = F.max(F.struct("load_date", "claim_date", F.coalesce(F.col("claim_amount").cast(MONEY), F.lit(0).cast(MONEY)).alias("amount"))).alias("s")
    claim = Window.partitionBy(key).orderBy("quarter")
    steps = known.groupBy(key, "quarter").agg(state).select(
        "quarter", F.lag("s.amount").over(claim).alias("before"), F.col("s.amount").alias("amount"),
        F.last("s.claim_date").over(claim.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("loss_date"))
    steps = steps.where(F.col("loss_date") <= F.lit(valuation_date).cast("date")).withColumn("loss", _quarter(F.col("loss_date")))
    changes = steps.groupBy("loss", F.greatest("quarter", "loss").alias("quarter")).agg(
        F.count_if(F.col("before").isNull()).alias("claims"), F.sum(F.col("amount") - F.coalesce("before", F.lit(0).cast(MONEY))).cast(MONEY).alias("change"))
    cells = changes.select("loss").distinct().withColumn("quarter", F.explode(F.sequence("loss", last)))
    so_far = Window.partitionBy("loss").orderBy("quarter")
    return cells.join(changes, ["loss", "quarter"], "left").select(
        F.make_date((F.col("loss") / 4).cast("int"), F.col("loss") % 4 * 3 + 1, F.lit(1)).alias("loss_quarter"), (F.col("quarter") - F.col("loss")).alias("development"),
        F.coalesce(F.sum("claims").over(so_far), F.lit(0)).alias("reported"), F.coalesce(F.sum("change").over(so_far).cast("double"), F.lit(0.0)).alias("incurred"))
