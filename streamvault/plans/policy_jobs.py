"""Jobs over the policy feeds, each a function of ``(spark, folder)``.

``folder`` holds the landed feeds (``feed_<topic>.parquet``), the declared
payload fields (``payload_fields.parquet``), the quality rules
(``quality_rules.parquet``) and the agent register (``agent_roster.parquet``).
Jobs that load tables write them to a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamvault.model import FieldSpec, TopicSpec, topics_from_fields
from streamvault.operators.flatten import flatten, flatten_with_rescue, spread
from streamvault.operators.history import late_versions
from streamvault.operators.master import register_versions
from streamvault.operators.profile import payload_profile as profile_op
from streamvault.operators.profile import declared_fields
from streamvault.operators.profile import schema_drift as drift_op
from streamvault.operators.quality import INTEGRITY_SCHEMA, RESULT_SCHEMA, Rule, evaluate_table, orphan_flags, rules_from_table
from streamvault.operators import reports
from streamvault.operators.vault import satellite_rows
from streamvault.functions.hashing import hash_key
from streamvault.plans.audit import AUDIT, CHANGES, CHECKS, LOADS, AuditLog
from streamvault.plans.gold import GOLD
from streamvault.plans.gold_refresh import refresh_gold
from streamvault.plans.policy_model import GOLD_ORDER, PAYMENTS, TOPIC_ORDER, vault_model
from streamvault.plans.loads import VAULT, LoadResult, counters_kept, run_concurrently, load_hub, load_link, load_satellite, load_topics, read_satellite, read_vault
from streamvault.plans.stages import (
    DEFAULT_LOAD_TIME,
    RULE_LAYER,
    StageContext,
    bronze_stage,
    flatten_stage,
    gold_checks,
    gold_stage,
    integrity_results,
    refresh,
    replace_counted,
    retype_topic,
    vault_stage,
)
from streamvault.session import new_work_dir, utc_timestamp
from streamvault.sources.feeds import read_feed, read_table, stream_feed
from streamvault.sources.tables import TableStore
from streamvault.streaming.layers import FLATTEN, flatten_writer
from streamvault.streaming.runner import run_streams

DEFAULT_CUT = "2024-07-01 00:00:00"
DEFAULT_DRIFT_SINCE = "2024-10-01 00:00:00"


# ---------------------------------------------------------------- context


def context(
    spark: SparkSession, folder: str, job: str, load_time: str = DEFAULT_LOAD_TIME, with_rules: bool = False, more_topics: Iterable[TopicSpec] = ()
) -> StageContext:
    """Model, rules and a fresh table store for one job run."""
    model = vault_model((*topics_from_fields(read_table(spark, folder, "payload_fields")), *more_topics))
    rules: tuple[Rule, ...] = ()
    if with_rules:
        rules = rules_from_table(read_table(spark, folder, "quality_rules"))
    store = TableStore(spark, new_work_dir(spark, job))
    return StageContext(spark, store, model, rules, load_time=load_time)


def flat_batch(ctx: StageContext, folder: str, topic: str) -> DataFrame:
    """One topic's feed typed as in its flatten table (batch)."""
    return flatten(spread(read_feed(ctx.spark, folder, topic), ctx.parse_partitions), ctx.model.topic(topic))


def all_feeds(spark: SparkSession, folder: str, topics: Iterable[str] = TOPIC_ORDER) -> DataFrame:
    frames = [read_feed(spark, folder, t) for t in topics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def typed_feeds(ctx: StageContext, folder: str, topics: Iterable[str], before: str | None = None, since: str | None = None) -> dict[str, DataFrame]:
    """The topics' typed rows (that arrived from ``since`` on and before ``before``), stored so that several loads share one parse."""
    needless = ("key", "raw_json", "topic")

    def store(topic: str) -> DataFrame:
        flat = flat_batch(ctx, folder, topic).drop(*needless)
        name = f"{topic}-{ctx.load_seq}"
        if since:
            flat = flat.where(F.col("kafka_timestamp") >= utc_timestamp(since))
        ctx.store.append(flat.where(F.col("kafka_timestamp") < utc_timestamp(before)) if before else flat, "typed", name)
        return ctx.store.read("typed", name)

    topics = list(topics)
    with ThreadPoolExecutor(max_workers=max(1, len(topics))) as pool:
        return dict(zip(topics, pool.map(store, topics)))


def load_vault(ctx: StageContext, folder: str, topics: Iterable[str], before: str | None = None, since: str | None = None) -> StageContext:
    """Load hub, satellites and links of each topic from its feed, concurrently; ``since`` and ``before`` bound the arrival times."""
    flats = typed_feeds(ctx, folder, topics, before, since)
    ctx.load_seq += 1
    results = load_topics(ctx.store, flats, ctx.model, utc_timestamp(ctx.load_time), ctx.load_seq)
    for r in results.values():
        if isinstance(r, BaseException):
            raise r
    return ctx


def rebuild_gold(ctx: StageContext, tables: Iterable[str]) -> StageContext:
    """Replace the named gold tables (dimensions concurrently, then facts
    concurrently), record the gold rules on them and one load-audit row each."""
    wanted = set(tables)
    audit = ctx.audit("rdv_to_gold")
    built = []
    for group in ([d.table for d in ctx.model.dimensions if d.table in wanted], [f.table for f in ctx.model.facts if f.table in wanted]):
        results = run_concurrently(ctx.spark, [(n, lambda n=n: replace_counted(ctx, n)) for n in group])
        for name in group:
            r = results[name]
            if isinstance(r, BaseException):
                raise r
            audit.load(GOLD, None, name.upper(), "SUCCESS", r.started_at, inserted=r.records_in, ended_at=r.ended_at)
            built.append(name)
    if ctx.rules:
        ctx.gold_checks = gold_checks(ctx, {n: ctx.store.read(GOLD, n) for n in built}).collect()
        audit.rule_results(ctx.gold_checks, GOLD)
    audit.flush(ctx.spark)
    return ctx


def gold_tables(spark: SparkSession, folder: str, tables: Iterable[str], job: str) -> StageContext:
    """Vault and gold built from the feeds for the given gold tables."""
    ctx = context(spark, folder, job, with_rules=True)
    needed = set(tables)
    needed.update(fd.dimension for f in ctx.model.facts if f.table in needed for fd in f.dimensions)
    sources = {ctx.model.hub(g.hub).topic for g in (*ctx.model.dimensions, *ctx.model.facts) if g.table in needed}
    load_vault(ctx, folder, [t for t in ctx.topics() if t in sources])
    return rebuild_gold(ctx, needed)


# ---------------------------------------------------------------- flatten layer


def flatten_topic(spark: SparkSession, folder: str, topic: str, rescue: bool = False) -> DataFrame:
    """Stream a feed from its earliest row into its flatten table under its own
    checkpoint, stop once drained, and return the table."""
    ctx = context(spark, folder, f"flatten_{topic}")
    spec = ctx.model.topic(topic)
    runs = run_streams(
        spark, {topic: lambda: flatten_writer(spark, ctx.store, stream_feed(spark, folder, topic), spec, rescue, ctx.parse_partitions)}
    )
    if runs[topic].status != "SUCCESS":
        raise RuntimeError(runs[topic].error_message)
    return ctx.store.read(FLATTEN, topic)


def flatten_claims(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_topic(spark, folder, "claims")


def flatten_agents(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_topic(spark, folder, "agents")


def flatten_customers(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_topic(spark, folder, "customers")


def flatten_policies(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_topic(spark, folder, "policies")


def flatten_booking_line(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_topic(spark, folder, "booking_line")


def flatten_risk_assessment(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_topic(spark, folder, "risk_assessment")


def rescue_records(spark: SparkSession, folder: str) -> DataFrame:
    """Claims flatten table that also keeps unusable payload text and undeclared fields."""
    return flatten_topic(spark, folder, "claims", rescue=True)


def rescue_batch(spark: SparkSession, folder: str, topic: str = "claims") -> DataFrame:
    """A topic's typed rows with rescue columns, as a batch query (no table written)."""
    ctx = context(spark, folder, "rescue")
    return flatten_with_rescue(spark, read_feed(spark, folder, topic), ctx.model.topic(topic))


def payload_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields present in every topic's payloads, by JSON type."""
    return profile_op(spark, all_feeds(spark, folder))


def schema_drift(spark: SparkSession, folder: str, since: str = DEFAULT_DRIFT_SINCE) -> DataFrame:
    """Fields added, removed or retyped in payloads since ``since`` against the declared schema."""
    ctx = context(spark, folder, "schema_drift")
    found = drift_op(spark, all_feeds(spark, folder), declared_fields(spark, ctx.model.topics), utc_timestamp(since))
    ctx.store.append(found, "reports", "schema_drift")  # judged once, and a failed write is an error
    found = ctx.store.read("reports", "schema_drift")
    log = ctx.audit("schema_drift")
    log.schema_changes(found)
    log.flush(spark)
    return found


def field_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """NULL rate of every declared field of every topic's flatten rows (one scan per topic)."""
    ctx = context(spark, folder, "null_rates")
    frames = []
    for t in ctx.topics():
        spec = ctx.model.topic(t)
        flat = flat_batch(ctx, folder, t)
        counts = flat.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f).isNull()).alias(f"_n{i}") for i, f in enumerate(spec.field_names)],
        )
        pairs = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f"_n{i}").alias("nulls")) for i, f in enumerate(spec.field_names)])
        long = counts.select(F.col("_rows").alias("rows"), F.inline(pairs))
        frames.append(long.select(F.lit(t).alias("topic"), "field_name", "rows", "nulls"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    rate = F.coalesce(F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double")), F.lit(0.0))
    return out.select("topic", "field_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"), rate.alias("null_rate"))


# ---------------------------------------------------------------- vault layer


def _audited(ctx: StageContext, *results: LoadResult, job: str = "flatten_to_rdv") -> None:
    log = AuditLog(ctx.store, job)
    for r in results:
        log.load(RULE_LAYER, r.topic, r.entity.upper(), r.status, r.started_at, r.records_in, r.records_inserted, r.records_updated, ended_at=r.ended_at)
    log.flush(ctx.spark)


def hub_job(spark: SparkSession, folder: str, topic: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load a topic's hub (created on first load, insert-only) and return it."""
    ctx = context(spark, folder, f"hub_{topic}", load_time)
    hub = ctx.model.hub_of_topic(topic)
    _audited(ctx, load_hub(ctx.store, flat_batch(ctx, folder, topic), hub, utc_timestamp(load_time), ctx.model.record_source))
    return ctx.store.read(VAULT, hub.table)


def satellite_job(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Load a topic's satellite (upsert on key and event time) and return it."""
    ctx = context(spark, folder, f"sat_{topic}")
    hub = ctx.model.hub_of_topic(topic)
    sat = ctx.model.satellites_of_topic(topic)[0]
    _audited(ctx, load_satellite(ctx.store, flat_batch(ctx, folder, topic), sat, hub.business_key, ctx.model.record_source, ctx.load_seq))
    return read_satellite(ctx.store, sat)


def link_job(spark: SparkSession, folder: str, topic: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load a topic's link (created on first load, insert-only) and return it."""
    ctx = context(spark, folder, f"link_{topic}", load_time)
    link = ctx.model.links_of_topic(topic)[0]
    _audited(ctx, load_link(ctx.store, flat_batch(ctx, folder, topic), link, utc_timestamp(load_time), ctx.model.record_source))
    return ctx.store.read(VAULT, link.table)


def _payload_text(field: str) -> str:
    return f"try(json_extract_string(try(decode(value)), '$.{field}'))"


def _hub_sql(topic: str, key: str, hash_col: str) -> str:
    """A hub computed directly in SQL (DuckDB dialect): distinct non-NULL keys."""
    return (
        f"SELECT md5(k) AS {hash_col}, k AS {key}, TIMESTAMP '2025-04-01 00:00:00' AS load_date, 'KAFKA' AS record_source "
        f"FROM (SELECT DISTINCT {_payload_text(key)} AS k FROM feed_{topic}) WHERE k IS NOT NULL"
    )


def _link_sql(topic: str, own: str, own_hash: str, fks: list[tuple[str, str]], link_hash: str) -> str:
    """A link computed directly in SQL (DuckDB dialect): distinct combinations, the
    smallest foreign hash keys (NULL first) winning a shared link hash."""
    fk_cols = ", ".join(f"{_payload_text(c)} AS f{i}" for i, (c, _) in enumerate(fks))
    parts = ", ".join(["o", *[f"f{i}" for i in range(len(fks))]])
    hashes = ", ".join(f"md5(f{i}) AS {h}" for i, (_, h) in enumerate(fks))
    order = ", ".join([*[f"{h} NULLS FIRST" for _, h in fks], own_hash])
    cols = ", ".join([link_hash, own_hash, *[h for _, h in fks]])
    return (
        f"WITH c AS (SELECT DISTINCT {_payload_text(own)} AS o, {fk_cols} FROM feed_{topic}), "
        f"h AS (SELECT md5(concat_ws('||', {parts})) AS {link_hash}, md5(o) AS {own_hash}, {hashes} FROM c WHERE o IS NOT NULL), "
        f"r AS (SELECT *, row_number() OVER (PARTITION BY {link_hash} ORDER BY {order}) AS rn FROM h) "
        f"SELECT {cols}, TIMESTAMP '2025-04-01 00:00:00' AS load_date, 'KAFKA' AS record_source FROM r WHERE rn = 1"
    )


# Hubs and links of the shipped model computed directly in SQL, for comparison in tests.
HUB_AGENT_SQL = _hub_sql("agents", "agent_id", "agent_hash_key")
HUB_CUSTOMER_SQL = _hub_sql("customers", "customer_id", "customer_hash_key")
HUB_POLICY_SQL = _hub_sql("policies", "policy_id", "policy_hash_key")
HUB_CLAIM_SQL = _hub_sql("claims", "claim_id", "claim_hash_key")
HUB_BOOKING_SQL = _hub_sql("booking_line", "booking_id", "booking_hash_key")
HUB_RISK_SQL = _hub_sql("risk_assessment", "risk_id", "risk_hash_key")
LINK_CLAIM_POLICY_SQL = _link_sql("claims", "claim_id", "claim_hash_key", [("policy_id", "policy_hash_key")], "claim_policy_link_hash_key")
LINK_BOOKING_POLICY_SQL = _link_sql(
    "booking_line", "booking_id", "booking_hash_key", [("policy_id", "policy_hash_key")], "booking_policy_link_hash_key"
)
LINK_RISK_POLICY_SQL = _link_sql("risk_assessment", "risk_id", "risk_hash_key", [("policy_id", "policy_hash_key")], "risk_policy_link_hash_key")
LINK_POLICY_CUSTOMER_AGENT_SQL = _link_sql(
    "policies", "policy_id", "policy_hash_key", [("customer_id", "customer_hash_key"), ("agent_id", "agent_hash_key")],
    "policy_customer_agent_link_hash_key",
)


def hub_agent(spark: SparkSession, folder: str) -> DataFrame:
    return hub_job(spark, folder, "agents")


def hub_customer(spark: SparkSession, folder: str) -> DataFrame:
    return hub_job(spark, folder, "customers")


def hub_policy(spark: SparkSession, folder: str) -> DataFrame:
    return hub_job(spark, folder, "policies")


def hub_claim(spark: SparkSession, folder: str) -> DataFrame:
    return hub_job(spark, folder, "claims")


def hub_booking(spark: SparkSession, folder: str) -> DataFrame:
    return hub_job(spark, folder, "booking_line")


def hub_risk(spark: SparkSession, folder: str) -> DataFrame:
    return hub_job(spark, folder, "risk_assessment")


def sat_agent(spark: SparkSession, folder: str) -> DataFrame:
    return satellite_job(spark, folder, "agents")


def sat_customer(spark: SparkSession, folder: str) -> DataFrame:
    return satellite_job(spark, folder, "customers")


def sat_policy(spark: SparkSession, folder: str) -> DataFrame:
    return satellite_job(spark, folder, "policies")


def sat_claim(spark: SparkSession, folder: str) -> DataFrame:
    return satellite_job(spark, folder, "claims")


def sat_booking(spark: SparkSession, folder: str) -> DataFrame:
    return satellite_job(spark, folder, "booking_line")


def sat_risk(spark: SparkSession, folder: str) -> DataFrame:
    return satellite_job(spark, folder, "risk_assessment")


def link_claim_policy(spark: SparkSession, folder: str) -> DataFrame:
    return link_job(spark, folder, "claims")


def link_booking_policy(spark: SparkSession, folder: str) -> DataFrame:
    return link_job(spark, folder, "booking_line")


def link_risk_policy(spark: SparkSession, folder: str) -> DataFrame:
    return link_job(spark, folder, "risk_assessment")


def link_policy_customer_agent(spark: SparkSession, folder: str) -> DataFrame:
    return link_job(spark, folder, "policies")


# ---------------------------------------------------------------- gold layer


def gold_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ctx = gold_tables(spark, folder, [table], table)
    return ctx.store.read(GOLD, table)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return gold_table(spark, folder, "dim_customer")


def dim_agent(spark: SparkSession, folder: str) -> DataFrame:
    return gold_table(spark, folder, "dim_agent")


def dim_policy(spark: SparkSession, folder: str) -> DataFrame:
    return gold_table(spark, folder, "dim_policy")


def fact_claims(spark: SparkSession, folder: str) -> DataFrame:
    return gold_table(spark, folder, "fact_claims")


def fact_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return gold_table(spark, folder, "fact_bookings")


def fact_policies(spark: SparkSession, folder: str) -> DataFrame:
    return gold_table(spark, folder, "fact_policies")


def fact_grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Entities with several fact rows, per fact, against the one-row-per-entity grain."""
    facts = ("fact_claims", "fact_bookings", "fact_policies")
    ctx = gold_tables(spark, folder, facts, "grain")
    out = None
    for name in facts:
        spec = ctx.model.fact(name)
        keys = [fd.link_hash_key for fd in spec.dimensions]
        part = reports.grain_violations(ctx.store.read(GOLD, name), name, spec.grain, keys)
        out = part if out is None else out.unionByName(part)
    return out


def claims_by_policy_type(spark: SparkSession, folder: str) -> DataFrame:
    ctx = gold_tables(spark, folder, ["fact_claims"], "claims_by_type")
    return reports.claims_by_policy_type(ctx.store.read(GOLD, "fact_claims"), ctx.store.read(GOLD, "dim_policy"))


def bookings_by_policy_type(spark: SparkSession, folder: str) -> DataFrame:
    ctx = gold_tables(spark, folder, ["fact_bookings"], "bookings_by_type")
    return reports.bookings_by_policy_type(ctx.store.read(GOLD, "fact_bookings"), ctx.store.read(GOLD, "dim_policy"))


def premium_by_agent_region(spark: SparkSession, folder: str) -> DataFrame:
    ctx = gold_tables(spark, folder, ["fact_policies"], "premium_by_region")
    return reports.premium_by_agent_region(ctx.store.read(GOLD, "fact_policies"), ctx.store.read(GOLD, "dim_agent"))


def top_agents_by_premium(spark: SparkSession, folder: str) -> DataFrame:
    ctx = gold_tables(spark, folder, ["fact_policies"], "top_agents")
    return reports.top_agents_by_premium(ctx.store.read(GOLD, "fact_policies"), ctx.store.read(GOLD, "dim_agent"))


def loss_ratio_by_policy_type(spark: SparkSession, folder: str) -> DataFrame:
    ctx = gold_tables(spark, folder, ["fact_claims"], "loss_ratio")
    return reports.loss_ratio_by_policy_type(ctx.store.read(GOLD, "dim_policy"), ctx.store.read(GOLD, "fact_claims"))


# ---------------------------------------------------------------- data quality


def dq_flatten_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten-layer rules on each topic's whole flatten rows, one result per rule."""
    ctx = stage_context(spark, folder, "dq_flatten")
    bronze_stage(ctx, feed_sources(spark, folder, ctx.topics()))
    flatten_stage(ctx)  # audits loads and rules under one run id and gives each topic's verdict
    return spark.createDataFrame(ctx.flatten_checks, RESULT_SCHEMA)


# The upper row-count rule with its default parameters, computed directly in SQL (DuckDB dialect).
ROW_COUNT_MAX_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, 'row_count_max' AS check_type, 'WARNING' AS severity, 100000.0::DOUBLE AS threshold, "
    f"count(*)::DOUBLE AS actual, count(*) <= 100000 AS passed FROM feed_{t}"
    for t in TOPIC_ORDER
)


def dq_row_count_max(spark: SparkSession, folder: str, threshold: float = 100000, severity: str = "WARNING") -> DataFrame:
    """Upper row-count rule on each topic's flatten rows."""
    ctx = context(spark, folder, "dq_count_max")
    out = None
    for i, t in enumerate(ctx.topics()):
        rule = Rule(i + 1, "row_count_max", threshold, severity, topic=t, layer="flatten", table_name=t)
        part = evaluate_table(flat_batch(ctx, folder, t), [rule], t).select("topic", "check_type", "severity", "threshold", "actual", "passed")
        out = part if out is None else out.unionByName(part)
    return out


def _full_vault(spark: SparkSession, folder: str, job: str) -> StageContext:
    ctx = context(spark, folder, job, with_rules=True)
    return load_vault(ctx, folder, ctx.topics())


def dq_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity rules after the whole vault is loaded, one result per rule."""
    ctx = _full_vault(spark, folder, "dq_integrity")
    found = integrity_results(ctx).collect()
    log = AuditLog(ctx.store, "flatten_to_rdv")
    log.rule_results(found, RULE_LAYER)
    log.flush(spark)
    return spark.createDataFrame(found, INTEGRITY_SCHEMA)


def dq_gold_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The gold rules on each of the six rebuilt gold tables."""
    ctx = _full_vault(spark, folder, "dq_gold")
    rebuild_gold(ctx, GOLD_ORDER)
    return spark.createDataFrame(ctx.gold_checks, RESULT_SCHEMA).select("rule_id", "table_name", "check_type", "severity", "threshold", "actual", "passed")


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link row whose foreign hash key is NULL or has no hub row, per integrity rule,
    with the foreign key text it was made from."""
    ctx = _full_vault(spark, folder, "orphans")
    out = None
    for rule in (r for r in ctx.rules if r.layer == "rdv"):
        link = ctx.model.link(rule.table_name)
        fk = next(f for f in link.foreign_keys if f.hash_key == rule.column_name)
        flagged = orphan_flags(ctx.store.read(VAULT, link.table), ctx.store.read(VAULT, rule.ref_table), rule.column_name, rule.ref_column)
        orphans = flagged.where("_orphan").select(
            F.col(link.hash_key).alias("link_hash_key"), F.col(rule.column_name).alias("foreign_hash_key")
        )
        # Only texts whose hash is an orphan are kept before deduplicating, so the
        # shuffle carries the orphans' keys, not every foreign key of the feed.
        orphan_hashes = orphans.select(F.col("foreign_hash_key").alias("_h")).where(F.col("_h").isNotNull())
        texts = (
            flat_batch(ctx, folder, link.topic)
            .where(F.col(link.own_key).isNotNull() & F.col(fk.column).isNotNull())
            .select(F.col(fk.column).alias("foreign_business_key"), hash_key(fk.column).alias("_h"))
            .join(orphan_hashes, "_h", "left_semi")
            .distinct()
        )
        named = orphans.join(texts, orphans["foreign_hash_key"] == texts["_h"], "left").drop("_h")
        part = named.select(
            F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
            F.lit(rule.table_name).alias("table_name"),
            F.lit(rule.column_name).alias("column_name"),
            "link_hash_key",
            "foreign_hash_key",
            "foreign_business_key",
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- incremental loads


def hub_incremental_load(
    spark: SparkSession, folder: str, cut: str = DEFAULT_CUT, t1: str = "2024-07-01 00:00:00", t2: str = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Policy hub and link loaded from an early slice, then from the whole feed."""
    ctx = context(spark, folder, "hub_incremental")
    hub = ctx.model.hub_of_topic("policies")
    link = ctx.model.links_of_topic("policies")[0]
    feed = read_feed(spark, folder, "policies")
    spec = ctx.model.topic("policies")
    for rows, when in ((feed.where(F.col("timestamp") < utc_timestamp(cut)), t1), (feed, t2)):
        flat = flatten(rows, spec)
        for r in (load_hub(ctx.store, flat, hub, utc_timestamp(when), ctx.model.record_source),
                  load_link(ctx.store, flat, link, utc_timestamp(when), ctx.model.record_source)):
            _audited(ctx, r)
    return ctx.store.read(VAULT, hub.table)


def sat_incremental_load(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Claim satellite loaded from an early slice, then from the whole feed; the
    second run's counts."""
    ctx = context(spark, folder, "sat_incremental")
    hub = ctx.model.hub_of_topic("claims")
    sat = ctx.model.satellites_of_topic("claims")[0]
    feed = read_feed(spark, folder, "claims")
    spec = ctx.model.topic("claims")
    load_satellite(ctx.store, flatten(feed.where(F.col("timestamp") < utc_timestamp(cut)), spec), sat, hub.business_key,
                   ctx.model.record_source, ctx.load_seq)
    second = load_satellite(ctx.store, flatten(feed, spec), sat, hub.business_key, ctx.model.record_source, ctx.load_seq + 1)
    _audited(ctx, second)
    return spark.createDataFrame(
        [(second.records_in, second.records_inserted, second.records_updated, second.records_skipped)],
        "records_in bigint, records_inserted bigint, records_updated bigint, records_skipped bigint",
    )


def late_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Policy versions that arrived after a newer version of the same policy."""
    ctx = gold_tables(spark, folder, ["dim_policy"], "late_events")
    hub = ctx.model.hub_of_topic("policies")
    sat = ctx.model.satellites_of_topic("policies")[0]
    versions = satellite_rows(flat_batch(ctx, folder, "policies"), sat, hub.business_key, ctx.model.record_source, keep_order=True)
    late = late_versions(versions.select(sat.hash_key, "load_date", F.col("kafka_timestamp").alias("arrived_at")), sat.hash_key)
    dim = ctx.store.read(GOLD, "dim_policy").select(hub.hash_key, hub.business_key, F.col("load_date").alias("current_load_date"))
    return late.join(dim, hub.hash_key, "inner").select(hub.hash_key, hub.business_key, "load_date", "arrived_at", "current_load_date")


def agent_master_load(spark: SparkSession, folder: str) -> DataFrame:
    """Agent register lines loaded in batch into the streamed agents' hub and satellite."""
    ctx = context(spark, folder, "agent_master")
    load_vault(ctx, folder, ["agents"])
    hub = ctx.model.hub_of_topic("agents")
    sat = ctx.model.satellites_of_topic("agents")[0]
    versions = register_versions(read_table(spark, folder, "agent_roster"))
    master = versions.select(F.col("agent_id"), *[c for c in versions.columns if c != "agent_id"])
    r_hub = load_hub(ctx.store, master, hub, utc_timestamp(ctx.load_time), "AGENT_REGISTER")
    r_sat = load_satellite(ctx.store, None, sat, hub.business_key, "AGENT_REGISTER", ctx.load_seq + 1,
                           candidates=versions.drop("agent_id"))
    lines = read_table(spark, folder, "agent_roster").count()
    log = AuditLog(ctx.store, "agent_register")
    log.load(RULE_LAYER, "agents", sat.table.upper(), r_sat.status, r_hub.started_at, lines, r_sat.records_inserted, r_sat.records_updated, ended_at=r_sat.ended_at)
    log.flush(spark)
    return versions.drop("agent_id")


# ---------------------------------------------------------------- stage jobs


def feed_sources(spark: SparkSession, folder: str, topics: Iterable[str] = TOPIC_ORDER) -> dict[str, Callable[[], DataFrame]]:
    return {t: (lambda t=t: stream_feed(spark, folder, t)) for t in topics}


def stage_context(spark: SparkSession, folder: str, job: str) -> StageContext:
    return context(spark, folder, job, with_rules=True)


# What a first landing run returns, computed directly in SQL (DuckDB dialect).
BRONZE_LANDING_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, 'bronze' AS layer, 'SUCCESS' AS status, count(*) AS records_in FROM feed_{t}" for t in TOPIC_ORDER
)


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    ctx = stage_context(spark, folder, "bronze")
    return bronze_stage(ctx, feed_sources(spark, folder, ctx.topics()))


def flatten_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    ctx = stage_context(spark, folder, "flatten_stage")
    bronze_stage(ctx, feed_sources(spark, folder, ctx.topics()))
    return flatten_stage(ctx)


def vault_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    ctx = stage_context(spark, folder, "vault_stage")
    bronze_stage(ctx, feed_sources(spark, folder, ctx.topics()))
    flatten_stage(ctx)
    return vault_stage(ctx)


def gold_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    ctx = stage_context(spark, folder, "gold_stage")
    bronze_stage(ctx, feed_sources(spark, folder, ctx.topics()))
    flatten_stage(ctx)
    vault_stage(ctx)
    return gold_stage(ctx)


def gold_incremental_refresh(spark: SparkSession, folder: str, cuts: tuple[str, ...] = (DEFAULT_CUT,)) -> DataFrame:
    """Gold built from what had arrived by the first of ``cuts``, then brought up to date after loading each later slice.

    Returns what the last refresh changed in each gold table.
    """
    ctx = context(spark, folder, "gold_refresh", load_time=cuts[0], with_rules=True)
    load_vault(ctx, folder, ctx.topics(), before=cuts[0])
    rebuild_gold(ctx, [g.table for g in (*ctx.model.dimensions, *ctx.model.facts)])
    for since, before in zip(cuts, (*cuts[1:], None)):
        last_seq, last_time = ctx.load_seq, ctx.load_time
        ctx.load_time = before or DEFAULT_LOAD_TIME
        load_vault(ctx, folder, ctx.topics(), before, since)
        report = refresh_gold(ctx, last_seq, last_time)
    return report


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Topics to gold as one refresh: the four stages in order."""
    ctx = stage_context(spark, folder, "refresh")
    return refresh(ctx, feed_sources(spark, folder, ctx.topics()))


def landing_counts(ctx: StageContext, sources: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Rows and non-empty micro-batches each topic stream ingests in one landing run."""
    bronze_stage(ctx, sources)
    rows = [(t, r.batches, r.records_in) for t, r in ctx.stream_runs.items()]
    return ctx.spark.createDataFrame(rows, "topic string, batches bigint, records_in bigint")


def microbatch_vault(ctx: StageContext, source: DataFrame, topic: str, start: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load a topic's vault straight from its stream, per micro-batch; returns the satellite."""
    from streamvault.streaming.layers import batch_time, vault_batch_loader

    results: list = []
    loader = vault_batch_loader(ctx.store, ctx.model, topic, batch_time(start), ctx.load_seq, results)
    name = f"vault_{topic}"
    with counters_kept(ctx.spark):
        runs = run_streams(
            ctx.spark,
            {name: lambda: source.writeStream.foreachBatch(loader).option("checkpointLocation", ctx.store.checkpoint(VAULT, topic))},
        )
    if runs[name].status != "SUCCESS":
        raise RuntimeError(runs[name].error_message)
    _audited(ctx, *results, job="microbatch_vault")
    return read_vault(ctx.store, ctx.model, ctx.model.satellites_of_topic(topic)[0].table)


# ---------------------------------------------------------------- changes of the model


def new_topic_onboarding(spark: SparkSession, folder: str, topic: TopicSpec = PAYMENTS) -> DataFrame:
    """Carry a topic that is new to the model through all stages, by its definition alone; returns its fact table."""
    ctx = context(spark, folder, f"onboard_{topic.name}", more_topics=[topic])
    reached = {ctx.model.hub(ctx.model.dimension(fd.dimension).hub).topic for fd in ctx.model.fact(topic.fact).dimensions}
    refresh(ctx, feed_sources(spark, folder, [t for t in ctx.topics() if t == topic.name or t in reached]))
    return ctx.store.read(GOLD, topic.fact)


def declare_field(ctx: StageContext, topic: str, field: FieldSpec) -> StageContext:
    """The same context with a further declared field of a topic."""
    topics = (replace(t, fields=(*t.fields, field)) if t.name == topic else t for t in ctx.model.topics)
    return replace(ctx, model=vault_model(tuple(topics), ctx.model.record_source))


def new_field_backfill(spark: SparkSession, folder: str, field: FieldSpec = FieldSpec("loyalty_tier", "string")) -> DataFrame:
    """Declare a field that producers of the customers topic began to send, and fill it into the history already loaded.

    The messages are typed again from the bronze layer and loaded into the same satellite,
    which updates the versions whose message had a value.  Returns the satellite.
    """
    ctx = context(spark, folder, "backfill")
    bronze_stage(ctx, feed_sources(spark, folder, ["customers"]))
    flatten_stage(ctx)
    vault_stage(ctx)
    ctx = declare_field(ctx, "customers", field)
    retype_topic(ctx, "customers")
    vault_stage(ctx)
    gold_stage(ctx)
    sat = ctx.model.satellites_of_topic("customers")[0]
    return read_satellite(ctx.store, sat).select(sat.hash_key, *sat.attributes, "load_date", "hash_diff", "record_source")


# ---------------------------------------------------------------- operations reports


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """After a full refresh, each audited load with its counts and whether they reconcile:
    rows in = inserted + updated + skipped for vault loads, rows written = rows in elsewhere."""
    ctx = stage_context(spark, folder, "reconcile")
    refresh(ctx, feed_sources(spark, folder, ctx.topics()))
    runs = ctx.store.read(AUDIT, LOADS)
    written = F.coalesce("records_inserted", F.lit(0)) + F.coalesce("records_updated", F.lit(0)) + F.coalesce("records_skipped", F.lit(0))
    balanced = F.coalesce("records_in", "records_inserted") == written
    return runs.select(
        "layer",
        "topic",
        "entity",
        "status",
        "records_in",
        "records_inserted",
        "records_updated",
        "records_skipped",
        ((F.col("status") == "SUCCESS") & F.coalesce(balanced, F.lit(False))).alias("reconciled"),
    )


def audit_pipeline_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The load-audit rows that one full refresh writes."""
    ctx = stage_context(spark, folder, "audited_loads")
    refresh(ctx, feed_sources(spark, folder, ctx.topics()))
    return ctx.store.read(AUDIT, LOADS).select("layer", "topic", "entity", "status", "records_in", "records_inserted", "records_updated", "records_skipped")


def audit_dq_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The quality-audit rows that one full refresh writes."""
    ctx = stage_context(spark, folder, "audited_checks")
    refresh(ctx, feed_sources(spark, folder, ctx.topics()))
    return ctx.store.read(AUDIT, CHECKS).select("layer", "topic", "table_name", "column_name", "check_type", "severity", "threshold", "actual", "passed")


def rescue_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """What typing would lose of every topic: raw text of unusable payloads, and undeclared fields."""
    kept = ["topic", "partition", "offset", "kafka_timestamp", "_corrupt_record", "_rescued_data"]
    topics = context(spark, folder, "rescue_topics").topics()
    return functools.reduce(DataFrame.unionByName, [flatten_topic(spark, folder, t, rescue=True).select(*kept) for t in topics])


def satellite_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """History depth of every satellite: entities, versions, the deepest entity's
    version count and versions without an event time."""
    ctx = _full_vault(spark, folder, "version_counts")
    out = None
    for sat in ctx.model.satellites:
        rows = read_vault(ctx.store, ctx.model, sat.table)
        per_key = rows.groupBy(sat.hash_key).agg(F.count(F.lit(1)).alias("_v"), F.count_if(F.col("load_date").isNull()).alias("_n"))
        part = per_key.agg(
            F.count(F.lit(1)).alias("entities"),
            F.sum("_v").cast("bigint").alias("versions"),
            F.max("_v").cast("bigint").alias("max_versions"),
            F.sum("_n").cast("bigint").alias("null_time_versions"),
        )
        part = part.select(F.lit(sat.table).alias("table_name"), "entities", "versions", "max_versions", "null_time_versions")
        out = part if out is None else out.unionByName(part)
    return out
