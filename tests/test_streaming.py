import datetime as dt
import glob
import shutil
import time
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from streamvault.operators.flatten import ENVELOPE_SCHEMA, flatten
from streamvault.plans import policy_jobs as jobs
from streamvault.plans.stages import bronze_stage, flatten_stage, gold_stage, vault_stage
from streamvault.sources.feeds import read_feed, stream_feed, stream_files, stream_kafka
from streamvault.sources.tables import TableStore
from streamvault.streaming.layers import bronze_writer
from streamvault.streaming.runner import run_streams
from tests import brute
from tests.helpers import at, claim_event, envelopes


def _write_parts(df, folder, parts):
    bounds = [dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)] + parts
    for i in range(len(parts)):
        lo, hi = bounds[i], bounds[i + 1]
        df.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))).coalesce(1).write.parquet(f"{folder}/part_{i}")


CUTS = [dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)]


def test_counts_cover_every_micro_batch(spark, sf001, scratch):
    feed = read_feed(spark, sf001, "claims")
    _write_parts(feed, f"{scratch}/src", CUTS)
    store = TableStore(spark, f"{scratch}/store")
    runs = run_streams(spark, {"claims": lambda: bronze_writer(store, stream_files(spark, f"{scratch}/src/part_*", max_files_per_trigger=1), "claims")})
    r = runs["claims"]
    assert r.status == "SUCCESS" and r.batches >= 3
    assert r.records_in == feed.count() == store.read("bronze", "claims").count()
    assert store.read("bronze", "claims").exceptAll(feed).count() == 0


def test_feed_streams_from_files_and_folders(spark, scratch):
    """A feed may be one file, a folder of files, or several of both; other topics stay out."""
    rows = [("k", claim_event(claim_id=f"made-up-{i}"), 0, i, at("2024-03-01 10:00:01")) for i in range(9)]
    envelopes(spark, rows[:4]).repartition(2).write.parquet(f"{scratch}/feed_claims.parquet")
    envelopes(spark, rows[4:6]).write.parquet(f"{scratch}/feed_claims-2.parquet")
    envelopes(spark, rows[6:8]).coalesce(1).write.parquet(f"{scratch}/one_file")
    shutil.copy(glob.glob(f"{scratch}/one_file/part-*")[0], f"{scratch}/feed_claims-3.parquet")
    envelopes(spark, rows[8:]).write.parquet(f"{scratch}/feed_claims_closed.parquet")
    store = TableStore(spark, f"{scratch}/store")
    run = run_streams(spark, {"claims": lambda: bronze_writer(store, stream_feed(spark, scratch, "claims"), "claims")})["claims"]
    assert (run.status, run.records_in) == ("SUCCESS", 8)
    assert sorted(r["offset"] for r in store.read("bronze", "claims").collect()) == list(range(8))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_feed(spark, f"{scratch}/missing", "claims")


def test_restart_resumes_without_duplicates(spark, sf001, scratch):
    ctx = jobs.stage_context(spark, sf001, "restart_test")
    feed = read_feed(spark, sf001, "booking_line")
    cut = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    feed.where(F.col("timestamp") < F.lit(cut)).write.parquet(f"{scratch}/part_0")
    src = lambda: stream_files(spark, f"{scratch}/part_*")
    first = bronze_stage(ctx, {"booking_line": src}).first()["records_in"]
    f1 = flatten_stage(ctx).first()["records_in"]
    feed.where(F.col("timestamp") >= F.lit(cut)).write.parquet(f"{scratch}/part_1")
    second = bronze_stage(ctx, {"booking_line": src}).first()["records_in"]
    f2 = flatten_stage(ctx).first()["records_in"]
    third = bronze_stage(ctx, {"booking_line": src}).first()["records_in"]
    f3 = flatten_stage(ctx).first()["records_in"]
    total = feed.count()
    assert first + second == total and third == 0 and (f1, f2, f3) == (first, second, 0)
    bronze = ctx.store.read("bronze", "booking_line")
    assert bronze.exceptAll(feed).count() == 0 and feed.exceptAll(bronze).count() == 0
    batch = flatten(feed, ctx.model.topic("booking_line"))
    streamed = ctx.store.read("flatten", "booking_line")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_refresh_laws(spark, sf0001):
    ctx = jobs.stage_context(spark, sf0001, "laws")
    sources = jobs.feed_sources(spark, sf0001, ctx.topics())
    gold1 = {r["table_name"]: r["records"] for r in jobs.refresh(ctx, sources).collect()}
    snap = {t: ctx.store.read("gold", t).collect() for t in gold1}
    again = {r["entity"]: r for r in vault_stage(ctx).collect()}
    assert all(r["records_inserted"] == 0 and r["records_updated"] == 0 for r in again.values())
    assert all(r["records_skipped"] == r["records_in"] for r in again.values())
    gold2 = {r["table_name"]: r["records"] for r in gold_stage(ctx).collect()}
    assert gold1 == gold2
    for t, rows in snap.items():
        assert sorted(map(repr, rows)) == sorted(map(repr, ctx.store.read("gold", t).collect()))
    runs = ctx.store.read("audit", "pipeline_runs")
    assert runs.where("layer = 'rdv'").select("run_id").distinct().count() == 2
    assert ctx.store.read("audit", "dq_checks").where("layer = 'rdv'").count() == 10


def test_one_claim_through_all_stages(spark, sf0001, scratch):
    ctx = jobs.stage_context(spark, sf0001, "golden")
    envelopes(spark, [("CLM-001", claim_event(), 0, 0, at("2024-03-01 10:00:01"))]).write.parquet(f"{scratch}/claims")
    for t in ctx.topics():
        if t != "claims":
            spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{scratch}/{t}")
    jobs.refresh(ctx, {t: (lambda t=t: stream_files(spark, f"{scratch}/{t}")) for t in ctx.topics()})
    hub = ctx.store.read("vault", "hub_claim").collect()
    sat = jobs.read_vault(ctx.store, ctx.model, "sat_claim").collect()
    link = ctx.store.read("vault", "link_claim_policy").collect()
    fact = ctx.store.read("gold", "fact_claims").collect()
    assert [r["claim_hash_key"] for r in hub] == [brute.md5("claim/é7")]
    assert [r["hash_diff"] for r in sat] == [brute.concat_hash(["312.75", "2024-01-31", "HELD", "false", "CLAIM_OPENED", "made-up-71"])]
    assert [(r["claim_policy_link_hash_key"], r["policy_hash_key"]) for r in link] == [(brute.concat_hash(["claim/é7", "policy/3"]), brute.md5("policy/3"))]
    assert len(fact) == 1 and fact[0]["policy_hash_key"] is None
    assert sat[0]["load_date"] == fact[0]["load_date"] == dt.datetime(2024, 2, 5, 8, 9, 10)


def test_streams_end_when_they_end(spark, scratch):
    """A stream that is waited for last still has its own, earlier end."""
    envelopes(spark, [("k", "{}", 0, 0, at("2024-03-01 10:00:01"))]).write.parquet(f"{scratch}/in")

    def writer(name, seconds):
        return lambda: stream_files(spark, f"{scratch}/in").writeStream.foreachBatch(lambda batch, i: time.sleep(seconds)).option("checkpointLocation", f"{scratch}/{name}")

    runs = run_streams(spark, {"slow": writer("slow", 4), "fast": writer("fast", 0)})
    assert all(r.status == "SUCCESS" and r.started_at < r.ended_at for r in runs.values())
    assert (runs["slow"].ended_at - runs["fast"].ended_at).total_seconds() > 2


def test_broker_source_options():
    """What the broker source is asked for; a stand-in takes the place of a session with the connector."""
    asked, session = {}, MagicMock()
    reader = session.readStream.format.return_value
    reader.option.side_effect = lambda key, value: asked.update({key: value}) or reader
    rows = stream_kafka(session, "b1:9093,b2:9093", "claims", {"kafka.security.protocol": "SASL_SSL"}, max_offsets_per_trigger=500, min_partitions=24)
    session.readStream.format.assert_called_once_with("kafka")
    assert asked == {"kafka.bootstrap.servers": "b1:9093,b2:9093", "subscribe": "claims", "startingOffsets": "earliest",
                     "maxOffsetsPerTrigger": "500", "minPartitions": "24", "kafka.security.protocol": "SASL_SSL"}
    assert rows is reader.load.return_value.select.return_value
    reader.load.return_value.select.assert_called_once_with(*ENVELOPE_SCHEMA.fieldNames())


def test_incremental_vault_equals_full_vault(spark, sf0001, scratch):
    full = jobs.stage_context(spark, sf0001, "vault_full")
    inc = jobs.stage_context(spark, sf0001, "vault_inc")
    inc.load_seq = full.load_seq
    feeds = jobs.feed_sources(spark, sf0001, full.topics())
    for ctx in (full, inc):
        bronze_stage(ctx, feeds)
        flatten_stage(ctx)
    vault_stage(full)
    first = {r["entity"]: r for r in vault_stage(inc, incremental=True).collect()}
    second = {r["entity"]: r for r in vault_stage(inc, incremental=True).collect()}
    assert all(r["records_in"] == 0 and r["records_inserted"] == 0 for r in second.values())
    for entity, r in first.items():
        assert r["records_in"] == full.store.read("flatten", r["topic"]).count()
        a = jobs.read_vault(full.store, full.model, entity)
        b = jobs.read_vault(inc.store, inc.model, entity)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, entity


def test_quality_gate_is_opt_in(spark, sf001):
    from streamvault.plans.stages import StageFailed

    ctx = jobs.stage_context(spark, sf001, "gate")
    bronze_stage(ctx, jobs.feed_sources(spark, sf001, ctx.topics()))
    # The customers feed has messages without a customer id, which fails a CRITICAL rule.
    with pytest.raises(StageFailed):
        flatten_stage(ctx, gate=True)
    assert ctx.store.read("audit", "dq_checks").where("layer = 'flatten'").count() == 12
    assert ctx.store.read("flatten", "customers").count() > 0
    again = {r["topic"]: r["dq_passed"] for r in flatten_stage(ctx).collect()}
    assert again["customers"] is False


def test_incremental_vault_over_day_partitioned_flatten(spark, sf0001):
    full = jobs.stage_context(spark, sf0001, "vault_full_days")
    inc = jobs.stage_context(spark, sf0001, "vault_inc_days")
    inc.load_seq = full.load_seq
    feeds = jobs.feed_sources(spark, sf0001, full.topics())
    bronze_stage(full, feeds)
    flatten_stage(full)
    bronze_stage(inc, feeds)
    flatten_stage(inc, partition_by_day=True)
    vault_stage(full)
    vault_stage(inc, incremental=True)
    for entity in ("hub_claim", "sat_claim", "link_policy_customer_agent", "sat_booking"):
        a = jobs.read_vault(full.store, full.model, entity)
        b = jobs.read_vault(inc.store, inc.model, entity)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, entity


def test_failed_topic_is_recorded_and_the_others_drain(spark, sf0001, scratch):
    from streamvault.plans.stages import StageFailed

    ctx = jobs.stage_context(spark, sf0001, "bronze_fail")
    sources = {
        "claims": lambda: stream_files(spark, f"{sf0001}", "feed_claims.parquet"),
        "policies": lambda: stream_files(spark, f"{scratch}/does-not-exist"),
    }
    landed = {r["topic"]: (r["status"], r["records_in"]) for r in bronze_stage(ctx, sources).collect()}
    assert landed == {"claims": ("SUCCESS", spark.read.parquet(f"{sf0001}/feed_claims.parquet").count()), "policies": ("FAILED", None)}
    runs = {r["topic"]: r for r in ctx.store.read("audit", "pipeline_runs").collect()}
    assert runs["policies"]["status"] == "FAILED" and runs["policies"]["records_in"] is None
    assert 0 < len(runs["policies"]["error"]) <= 2000
    with pytest.raises(StageFailed):
        jobs.refresh(ctx, sources)


def test_flatten_rules_from_running_totals_match_a_full_scan(spark, sf001, scratch):
    from streamvault.operators.quality import evaluate_table

    ctx = jobs.stage_context(spark, sf001, "dq_totals")
    feed = read_feed(spark, sf001, "claims")
    cut = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    feed.where(F.col("timestamp") < F.lit(cut)).write.parquet(f"{scratch}/part_0")
    src = {"claims": lambda: stream_files(spark, f"{scratch}/part_*")}

    def expected():
        rules = [r for r in ctx.rules if r.layer == "flatten" and r.topic == "claims"]
        return sorted(tuple(r) for r in evaluate_table(ctx.store.read("flatten", "claims"), rules, "claims").collect())

    def recorded(run_id):
        rows = ctx.store.read("audit", "dq_checks").where(F.col("run_id") == run_id).collect()
        return sorted((r["check_type"], r["column_name"], float(r["actual"]), r["passed"]) for r in rows)

    for part in (1, 2, 3):
        if part == 2:
            feed.where(F.col("timestamp") >= F.lit(cut)).write.parquet(f"{scratch}/part_1")
        bronze_stage(ctx, src)
        flatten_stage(ctx)
        run_id = ctx.store.read("audit", "pipeline_runs").where("layer = 'flatten'").orderBy(F.col("ended_at").desc()).first()["run_id"]
        want = sorted((c[3], c[4], round(c[7], 6), c[8]) for c in expected())
        assert recorded(run_id) == want
    totals = ctx.store.read("audit", "dq_totals").where("topic = 'claims' AND column_name IS NULL")
    assert totals.agg(F.sum("value")).first()[0] == feed.count()


def test_inconsistent_totals_fall_back_to_a_scan_and_heal(spark, sf0001):
    import streamvault.plans.stages as stages

    ctx = jobs.stage_context(spark, sf0001, "dq_heal")
    bronze_stage(ctx, jobs.feed_sources(spark, sf0001, ctx.topics()))
    first = {r["topic"]: r["dq_passed"] for r in flatten_stage(ctx).collect()}
    bogus = spark.createDataFrame([("bogus", "claims", None, 5)], stages.TOTALS_SCHEMA)
    ctx.store.append(bogus, "audit", stages.DQ_TOTALS)
    second = {r["topic"]: r["dq_passed"] for r in flatten_stage(ctx).collect()}
    assert first == second
    totals = ctx.store.read("audit", stages.DQ_TOTALS).where("topic = 'claims' AND column_name IS NULL")
    assert totals.agg(F.sum("value")).first()[0] == ctx.store.read("flatten", "claims").count()
