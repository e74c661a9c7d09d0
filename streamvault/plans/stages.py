"""The four stage jobs, topic -> bronze -> flatten -> vault -> gold, and a full refresh.

Each stage reads and writes tables of one :class:`TableStore` and appends its
audit rows under one run id.  Stages communicate only through tables, so each
can run as its own scheduled job (see :mod:`streamvault.plans.cli`).
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streamvault.model import VaultModel
from streamvault.operators.profile import declared_fields, schema_drift
from streamvault.operators.quality import INTEGRITY_SCHEMA, RESULT_SCHEMA, Rule, evaluate_counts, evaluate_table, integrity_check
from streamvault.plans.audit import AUDIT, AuditLog
from streamvault.plans.gold import GOLD, build_dimension, build_fact, buildable
from streamvault.plans.policy_model import TOPIC_ORDER
from streamvault.plans.loads import VAULT, LoadResult, counters_kept, is_small, run_concurrently, timed, topic_loads
from streamvault.session import utc_timestamp
from streamvault.sources.tables import TableStore
from streamvault.streaming.layers import BRONZE, COUNTS, FLATTEN, ROWS, bronze_writer, flatten_writer, stream_bronze
from streamvault.streaming.runner import run_streams

RULE_LAYER = "rdv"  # what rules and audit rows call the vault
DEFAULT_LOAD_TIME = "2025-04-01 00:00:00"


class StageFailed(RuntimeError):
    """A stage finished with at least one failed unit; its audit rows are written."""


@dataclass
class StageContext:
    spark: SparkSession
    store: TableStore
    model: VaultModel
    rules: tuple[Rule, ...]
    load_time: str = DEFAULT_LOAD_TIME
    load_seq: int = field(default_factory=lambda: time.time_ns() // 1000)
    stream_runs: dict = field(default_factory=dict)
    flatten_checks: list = field(default_factory=list)
    gold_checks: list = field(default_factory=list)
    parse_partitions: int | None = None

    def topics(self) -> list[str]:
        """Topic names, those that others refer to first."""
        names = [t.name for t in self.model.topics]
        return [t for t in TOPIC_ORDER if t in names] + sorted(t for t in names if t not in TOPIC_ORDER)

    def audit(self, pipeline: str) -> AuditLog:
        log = AuditLog(self.store, pipeline)
        log.ensure_tables(self.spark)
        return log


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def bronze_stage(ctx: StageContext, sources: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
    """Land every topic's envelopes unchanged into append-only bronze tables, concurrently.

    ``sources`` maps a topic to a function returning its streaming envelope
    DataFrame (a file stream or a broker topic).  Returns ``topic, layer, status,
    records_in`` with records_in summed over all micro-batches of this run.  A topic
    that fails has status FAILED and NULL rows; the others still drain their backlog.
    """
    audit = ctx.audit("bronze_landing")
    writers = {}
    for topic in ctx.topics():
        if topic in sources:
            make = sources[topic]
            writers[topic] = (lambda t=topic, m=make: bronze_writer(ctx.store, m(), t))
    runs = run_streams(ctx.spark, writers)
    ctx.stream_runs = runs
    rows = []
    for topic, r in runs.items():
        audit.load(BRONZE, topic, None, r.status, r.started_at, r.records_in, r.records_in, error=r.error_message, ended_at=r.ended_at)
        rows.append((topic, BRONZE, r.status, r.records_in))
    audit.flush(ctx.spark)
    return _frame(ctx.spark, rows, "topic string, layer string, status string, records_in bigint")


DQ_TOTALS = "dq_totals"
TOTALS_SCHEMA = "run_id string, topic string, column_name string, value bigint"


def _null_rate_columns(ctx: StageContext, topic: str) -> list[str]:
    return [r.column_name for r in ctx.rules if r.layer == "flatten" and r.topic == topic and r.check_type == "null_rate"]


def flatten_results_from_counts(ctx: StageContext, topics: list[str], runs: Mapping, run_id: str) -> list[tuple]:
    """Flatten-layer rule results from running totals instead of a rescan.

    Each run adds the rows and NULL counts its micro-batches observed to a small
    totals table.  The totals are used only when their row sum equals the flatten
    table's row count (read from file metadata); otherwise the table is scanned
    once and a correcting increment is stored, so the next run is cheap again.
    """
    spark = ctx.spark
    stored = ctx.store.read_or_none(AUDIT, DQ_TOTALS)
    prior: dict[tuple[str, str | None], int] = {}
    if stored is not None and topics:
        sums = stored.where(F.col("topic").isin(topics)).groupBy("topic", "column_name").agg(F.sum("value").alias("v"))
        prior = {(r["topic"], r["column_name"]): int(r["v"]) for r in sums.collect()}
    results: list[tuple] = []
    increments: list[tuple] = []
    for t in topics:
        rules = [r for r in ctx.rules if r.layer == "flatten" and r.topic == t]
        if not rules:
            continue
        columns = list(dict.fromkeys(_null_rate_columns(ctx, t)))
        seen = (runs[t].metrics or {}).get(COUNTS) if runs[t].metrics is not None else None
        flat = ctx.store.read(FLATTEN, t)
        rows = prior.get((t, None), 0) + (seen or {}).get(ROWS, 0)
        nulls = {c: prior.get((t, c), 0) + (seen or {}).get(c, 0) for c in columns}
        known = seen is not None or runs[t].records_in == 0
        if known and all((t, c) in prior or seen is not None for c in columns) and rows == flat.count():
            increments += [(run_id, t, None, (seen or {}).get(ROWS, 0))] + [(run_id, t, c, (seen or {}).get(c, 0)) for c in columns]
        else:
            exact = flat.agg(F.count(F.lit(1)).alias(ROWS), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
            increments += [(run_id, t, None, int(exact[ROWS]) - prior.get((t, None), 0))]
            increments += [(run_id, t, c, int(exact[c]) - prior.get((t, c), 0)) for c in columns]
            rows, nulls = int(exact[ROWS]), {c: int(exact[c]) for c in columns}
        results += evaluate_counts(rules, rules[0].table_name or t, rows, nulls)
    if increments:
        ctx.store.append(spark.createDataFrame(increments, TOTALS_SCHEMA), AUDIT, DQ_TOTALS)
    return results


def flatten_stage(
    ctx: StageContext,
    max_files_per_trigger: int | None = None,
    gate: bool = False,
    rescue: bool = False,
    partition_by_day: bool = False,
) -> DataFrame:
    """Type all bronze topics into flatten tables as streams, then drift and DQ checks.

    Returns ``topic, layer, status, records_in, dq_passed``.  Quality failures and
    drift never fail the run unless ``gate`` is set, in which case a failed
    CRITICAL rule fails the stage after its tables and audit rows are written.
    Drift is judged on the messages that this run took in, which are read back from
    the files it added; a topic's first run reports none.  With ``rescue`` every
    flatten table also keeps ``_corrupt_record`` and ``_rescued_data``; with
    ``partition_by_day`` flatten tables are partitioned by arrival day.
    """
    spark = ctx.spark
    audit = ctx.audit("bronze_to_flatten")
    topics = [t for t in ctx.topics() if ctx.store.exists(BRONZE, t)]
    typed = {t: ctx.store.files(FLATTEN, t) for t in topics if ctx.store.has_streamed(FLATTEN, t)}
    writers = {
        t: (lambda t=t: flatten_writer(spark, ctx.store, stream_bronze(ctx.store, t, max_files_per_trigger), ctx.model.topic(t), rescue,
                                       ctx.parse_partitions, partition_by_day, _null_rate_columns(ctx, t)))
        for t in topics
    }
    runs = run_streams(spark, writers)
    done = [t for t in topics if runs[t].status == "SUCCESS"]
    raw = flatten_results_from_counts(ctx, done, runs, audit.run_id)
    checks = [dict(zip(RESULT_SCHEMA.fieldNames(), c)) for c in raw]
    if raw:
        audit.rule_results(checks, FLATTEN)
    ctx.flatten_checks = raw
    for t in (t for t in done if t in typed):
        new = sorted(ctx.store.files(FLATTEN, t) - typed[t])
        if new:
            taken = spark.read.parquet(*new).select("topic", F.col("raw_json").alias("value"), F.col("kafka_timestamp").alias("timestamp"))
            audit.schema_changes(schema_drift(spark, taken, declared_fields(spark, [ctx.model.topic(t)])))
    out = []
    for t in topics:
        r = runs[t]
        dq_ok = None
        if t in done:
            dq_ok = all(c["passed"] for c in checks if c["topic"] == t and c["severity"] == "CRITICAL")
        audit.load(FLATTEN, t, None, r.status, r.started_at, r.records_in, r.records_in, error=r.error_message, ended_at=r.ended_at)
        out.append((t, FLATTEN, r.status, r.records_in, dq_ok))
    audit.flush(spark)
    df = _frame(spark, out, "topic string, layer string, status string, records_in bigint, dq_passed boolean")
    if any(r.status != "SUCCESS" for r in runs.values()):
        raise StageFailed("flatten stage failed")
    if gate and any(row[4] is False for row in out):
        raise StageFailed(f"critical flatten rules failed for {[row[0] for row in out if row[4] is False]}")
    return df


def retype_topic(ctx: StageContext, topic: str) -> None:
    """Type all landed messages of a topic again, by its fields as they are declared now.

    A stream with a checkpoint of its own writes a new version of the flatten table; readers
    move to it once it is complete, and later runs carry on from there.
    """
    draft = ctx.store.draft(FLATTEN, topic)
    counted = _null_rate_columns(ctx, topic)
    runs = run_streams(ctx.spark, {topic: lambda: flatten_writer(
        ctx.spark, draft, stream_bronze(ctx.store, topic), ctx.model.topic(topic), parse_partitions=ctx.parse_partitions, counted_columns=counted)})
    if runs[topic].status != "SUCCESS":
        raise StageFailed(f"typing {topic} again failed: {runs[topic].error_message}")
    draft.publish(FLATTEN, topic)


def integrity_results(ctx: StageContext, layer: str = VAULT, topics: list[str] | None = None) -> DataFrame:
    """Referential-integrity rules (of ``topics``, default all), evaluated after every
    topic is loaded.  A missing link or hub table is an error."""
    frames = []
    for rule in (r for r in ctx.rules if r.layer == "rdv" and (topics is None or r.topic in topics)):
        link = ctx.store.read(layer, rule.table_name)
        hub = ctx.store.read(layer, rule.ref_table)
        frames.append(integrity_check(link, hub, rule))
    if not frames:
        return ctx.spark.createDataFrame([], INTEGRITY_SCHEMA)
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    return df


VAULT_RESULT = "entity string, topic string, status string, records_in bigint, records_inserted bigint, records_updated bigint, records_skipped bigint"


def _incremental_vault(ctx: StageContext, topics: list[str], workers: int, max_files_per_trigger: int | None) -> tuple[list, dict, dict]:
    """Stream each flatten table from the vault's own checkpoint and load only rows
    not loaded before, one micro-batch at a time, with key-narrowed merges."""
    spark = ctx.spark
    totals: dict[str, LoadResult | BaseException] = {}
    owner: dict[str, str] = {}
    order: list[tuple[str, None]] = []
    lock = threading.Lock()

    def loader(topic: str):
        def load(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                tasks = topic_loads(ctx.store, batch, ctx.model, topic, utc_timestamp(ctx.load_time),
                                    ctx.load_seq + batch_id, narrow=is_small(batch))
                done = run_concurrently(spark, tasks, workers)
            finally:
                batch.unpersist()
            with lock:
                for name, r in done.items():
                    prev = totals.get(name)
                    if isinstance(r, BaseException) or isinstance(prev, BaseException):
                        totals[name] = r if isinstance(r, BaseException) else prev
                    elif prev is None:
                        totals[name] = r
                    else:
                        prev.records_in += r.records_in or 0
                        prev.records_inserted += r.records_inserted
                        prev.records_updated += r.records_updated
                        prev.started_at, prev.ended_at = prev.started_at or r.started_at, r.ended_at
            for name, r in done.items():
                if isinstance(r, BaseException):
                    raise r

        return load

    writers = {}
    for topic in topics:
        schema = ctx.store.read(FLATTEN, topic).schema
        for name, _ in topic_loads(ctx.store, None, ctx.model, topic, utc_timestamp(ctx.load_time), ctx.load_seq):
            owner[name] = topic
            order.append((name, None))
            totals.setdefault(name, LoadResult(name, topic, 0))

        def make(topic=topic, schema=schema):
            reader = spark.readStream.schema(schema)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            src = reader.parquet(ctx.store.path(FLATTEN, topic))
            seen = ctx.store.checkpoint(VAULT, topic, ctx.store.version(FLATTEN, topic))
            return src.writeStream.foreachBatch(loader(topic)).option("checkpointLocation", seen)

        writers[topic] = make
    # Streams run on cloned sessions that copy the conf at start, so counters are
    # kept for every micro-batch by setting it once here.
    with counters_kept(spark):
        runs = run_streams(spark, writers)
    for topic, r in runs.items():
        if r.status != "SUCCESS":
            for name, t in owner.items():
                if t == topic and not isinstance(totals.get(name), BaseException):
                    totals[name] = RuntimeError(r.error_message or "stream failed")
    return order, owner, totals


def vault_stage(ctx: StageContext, workers: int = 8, incremental: bool = False, gate: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every topic's hub, satellites and links from its flatten table, then
    run the integrity rules once.  Returns one row per vault table.

    By default each run reads the whole flatten table.  With ``incremental`` the
    flatten tables are read as streams under the vault's own checkpoints, so a
    run loads only rows added since the previous run (and counts only those), at
    most ``max_files_per_trigger`` files at a time.
    The loads write different tables, so they run as concurrent Spark jobs.
    """
    spark = ctx.spark
    audit = ctx.audit("flatten_to_rdv")
    start = _now()
    ctx.load_seq = max(ctx.load_seq + 1, time.time_ns() // 1000)  # this run's corrections outrank all stored ones
    loaded = [t for t in ctx.topics() if ctx.store.exists(FLATTEN, t)]
    if incremental:
        tasks, owner, results = _incremental_vault(ctx, loaded, workers, max_files_per_trigger)
    else:
        tasks, owner = [], {}
        for topic in loaded:
            flat = ctx.store.read(FLATTEN, topic)
            for name, fn in topic_loads(ctx.store, flat, ctx.model, topic, utc_timestamp(ctx.load_time), ctx.load_seq):
                tasks.append((name, fn))
                owner[name] = topic
        results = run_concurrently(spark, tasks, workers)
    rows: list[tuple] = []
    failed = False
    for name, _ in tasks:
        topic, r = owner[name], results[name]
        if isinstance(r, BaseException):
            failed = True
            audit.load(RULE_LAYER, topic, name.upper(), "FAILED", start, error=str(r))
            rows.append((name, topic, "FAILED", None, None, None, None))
            continue
        audit.load(RULE_LAYER, topic, r.entity.upper(), r.status, r.started_at or start, r.records_in, r.records_inserted, r.records_updated, ended_at=r.ended_at)
        rows.append((r.entity, topic, r.status, r.records_in, r.records_inserted, r.records_updated, r.records_skipped))
    critical_failures = []
    if not failed:
        checks = integrity_results(ctx, topics=loaded).collect()
        if checks:
            audit.rule_results(checks, RULE_LAYER)
        critical_failures = [c["rule_id"] for c in checks if c["severity"] == "CRITICAL" and not c["passed"]]
    audit.flush(spark)
    df = _frame(spark, rows, VAULT_RESULT)
    if failed:
        raise StageFailed("vault stage failed")
    if gate and critical_failures:
        raise StageFailed(f"critical integrity rules failed: {critical_failures}")
    return df


def gold_rules(ctx: StageContext) -> list[Rule]:
    return [r for r in ctx.rules if r.layer == "gold"]


def gold_checks(ctx: StageContext, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The shared gold rules applied to each gold table (a NULL rule table means all)."""
    frames = []
    for name, df in tables.items():
        rules = [r for r in gold_rules(ctx) if r.table_name in (None, name)]
        if rules:
            frames.append(evaluate_table(df, rules, name))
    out = frames[0] if frames else ctx.spark.createDataFrame([], RESULT_SCHEMA)
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@timed
def replace_counted(ctx: StageContext, name: str) -> LoadResult:
    """Rebuild one gold table in full, counting its rows during the write."""
    df = build_dimension(ctx.store, ctx.model, name) if name.startswith("dim_") else build_fact(ctx.store, ctx.model, name)
    obs = Observation(f"gold_{name}_{uuid.uuid4().hex[:12]}")
    ctx.store.replace(df.observe(obs, F.count(F.lit(1)).alias("rows")), GOLD, name)
    rows = int(obs.get.get("rows", 0) or 0)
    return LoadResult(name, None, rows, rows)


def gold_stage(ctx: StageContext, workers: int = 8, gate: bool = False, one_by_one: bool = False) -> DataFrame:
    """Replace the dimensions, then the facts, from the vault; then the gold rules.

    Dimensions are rebuilt concurrently, then facts concurrently (facts read the
    new dimensions); with ``one_by_one``, each after the other, up to the first that fails.  Returns ``table_name, records, dq_passed``.
    """
    spark = ctx.spark
    audit = ctx.audit("rdv_to_gold")
    dims = [d.table for d in ctx.model.dimensions if buildable(ctx.store, ctx.model, d.table)]
    facts = [f.table for f in ctx.model.facts if buildable(ctx.store, ctx.model, f.table)]
    counts: dict[str, int] = {}
    failed: BaseException | None = None
    for group in [[n] for n in (*dims, *facts)] if one_by_one else (dims, facts):
        start = _now()
        results = run_concurrently(spark, [(n, lambda n=n: replace_counted(ctx, n)) for n in group], workers)
        for name in group:
            r = results[name]
            if isinstance(r, BaseException):
                audit.load(GOLD, None, name.upper(), "FAILED", start, error=str(r))
                failed = failed or r
            else:
                counts[name] = r.records_in
                audit.load(GOLD, None, name.upper(), "SUCCESS", r.started_at, inserted=r.records_in, ended_at=r.ended_at)
        if failed is not None:
            break
    names = [*dims, *facts]
    results_rows = []
    if failed is None:
        checks = gold_checks(ctx, {n: ctx.store.read(GOLD, n) for n in names}).collect()
        if checks:
            audit.rule_results(checks, GOLD)
        for name in names:
            mine = [c for c in checks if c["table_name"] == name]
            results_rows.append((name, counts[name], all(c["passed"] for c in mine)))
    audit.flush(spark)
    if failed is not None:
        raise StageFailed(f"gold stage failed: {failed}") from failed
    if gate and any(c["severity"] == "CRITICAL" and not c["passed"] for c in checks):
        raise StageFailed("critical gold rules failed")
    return _frame(spark, results_rows, "table_name string, records bigint, dq_passed boolean")


def refresh(
    ctx: StageContext, sources: Mapping[str, Callable[[], DataFrame]], incremental: bool = False, gate: bool = False,
    max_files_per_trigger: int | None = None, rescue: bool = False, partition_by_day: bool = False,
) -> DataFrame:
    """Run bronze, flatten, vault and gold in order; a failed stage or topic stops the run
    (with ``gate``, so does a failed CRITICAL quality rule)."""
    bronze_stage(ctx, sources)
    failed = [t for t, r in ctx.stream_runs.items() if r.status != "SUCCESS"]
    if failed:
        raise StageFailed(f"bronze landing failed for {failed}")
    flatten_stage(ctx, max_files_per_trigger, gate, rescue, partition_by_day)
    vault_stage(ctx, incremental=incremental, gate=gate, max_files_per_trigger=max_files_per_trigger)
    return gold_stage(ctx, gate=gate)
