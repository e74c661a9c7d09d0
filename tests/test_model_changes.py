"""New topics, new fields and replaced tables, against plain Python and the laws they promise."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamvault.plans import policy_jobs as jobs
from streamvault.operators.vault import without_superseded
from streamvault.plans.maintenance import compact_tables
from streamvault.plans.policy_model import PAYMENTS
from streamvault.plans.stages import bronze_stage, flatten_stage, retype_topic, vault_stage
from streamvault.sources.feeds import read_feed, stream_files
from streamvault.sources.tables import TableStore
from tests import brute


def same(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_topic_added_by_definition(spark, sf001):
    fields = [(f.name, f.type) for f in PAYMENTS.fields]
    rows = brute.flatten(pd.read_parquet(f"{sf001}/feed_payments.parquet"), fields)
    latest = {}
    for (key, time), (_, values) in brute.satellite(rows, "payment_id", ("amount", "currency", "payment_date", "status", "event_type", "event_id"), dict(fields)).items():
        if key not in latest or (time is not None, str(time)) > (latest[key][0] is not None, str(latest[key][0])):
            latest[key] = time, values[0]
    policies = {r["policy_hash_key"] for r in jobs.dim_policy(spark, sf001).collect()}
    want = []
    links = {}
    for own, foreign in {(r["payment_id"], r["policy_id"]) for r in rows if r["payment_id"] is not None}:
        links.setdefault(own, []).append(foreign and brute.md5(foreign))
    for own, foreign in links.items():
        time, amount = latest[brute.md5(own)]
        want += [(brute.md5(own), own, amount, f if f in policies else None, time) for f in foreign]
    got = jobs.new_topic_onboarding(spark, sf001)
    assert got.columns == ["payment_hash_key", "payment_id", "amount", "policy_hash_key", "load_date"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_new_field_is_filled_into_history(spark, sf0001):
    filled, before = jobs.new_field_backfill(spark, sf0001), jobs.sat_customer(spark, sf0001)
    assert filled.columns == [*before.columns[:7], "loyalty_tier", *before.columns[7:]]
    assert same(filled.drop("loyalty_tier", "hash_diff"), before.drop("hash_diff"))
    assert same(filled.where("loyalty_tier is null").drop("loyalty_tier"), before.join(filled.where("loyalty_tier is null"), ["customer_hash_key", "hash_diff"], "left_semi").select(before.columns))
    assert filled.where("loyalty_tier is not null").count() > 0


def test_second_and_third_load_of_a_new_field(spark, sf0001, scratch):
    ctx = jobs.context(spark, sf0001, "backfill_laws")
    cut = F.col("timestamp") < F.lit("2024-09-01").cast("timestamp")
    feed = read_feed(spark, sf0001, "customers")
    feed.where(cut).write.parquet(f"{scratch}/part_0")
    source = {"customers": lambda: stream_files(spark, f"{scratch}/part_*")}
    bronze_stage(ctx, source)
    flatten_stage(ctx)
    vault_stage(ctx, incremental=True)
    ctx = jobs.declare_field(ctx, "customers", jobs.FieldSpec("loyalty_tier", "string"))
    retype_topic(ctx, "customers")
    second = {r["entity"]: r for r in vault_stage(ctx, incremental=True).collect()}["sat_customer"]
    sat = jobs.read_vault(ctx.store, ctx.model, "sat_customer")
    assert (second["records_inserted"], second["records_updated"]) == (0, sat.where("loyalty_tier is not null").count())
    third = {r["entity"]: r for r in vault_stage(ctx).collect()}["sat_customer"]
    assert (third["records_inserted"], third["records_updated"]) == (0, 0)
    feed.where(~cut).write.parquet(f"{scratch}/part_1")  # streams carry on with the table's new version
    bronze_stage(ctx, source)
    assert flatten_stage(ctx).first()["records_in"] == feed.where(~cut).count()
    assert ctx.store.read("flatten", "customers").count() == feed.count()


def test_drift_of_new_messages_only(spark, sf0001, scratch):
    """A third run without new messages records nothing, and a topic's first run never does."""
    ctx = jobs.context(spark, sf0001, "drift_runs")
    feed = read_feed(spark, sf0001, "customers")
    late = F.col("timestamp") >= F.lit("2024-07-01").cast("timestamp")
    counts = []
    for rows in (~late, late, None):
        if rows is not None:
            feed.where(rows).write.parquet(f"{scratch}/part_{len(counts)}")
        bronze_stage(ctx, {"customers": lambda: stream_files(spark, f"{scratch}/part_*")})
        flatten_stage(ctx)
        counts.append(ctx.store.read("audit", "schema_changes").count())
    changes = {(r["change_type"], r["field_name"]) for r in ctx.store.read("audit", "schema_changes").collect()}
    assert changes == {("FIELD_ADDED", "loyalty_tier"), ("FIELD_REMOVED", "phone")} and counts == [0, 2, 2]


def test_replaced_table_is_always_whole(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(5), "gold", "numbers")
    reading = store.read("gold", "numbers")
    draft = store.draft("gold", "numbers")
    spark.range(9).write.parquet(draft.path("gold", "numbers"))
    assert store.read("gold", "numbers").count() == 5 and draft.read("gold", "numbers").count() == 9
    draft.publish("gold", "numbers")
    assert store.read("gold", "numbers").count() == 9 and reading.count() == 5
    with pytest.raises(Exception, match="exists"):
        draft.publish("gold", "numbers")


def test_compaction_leaves_rows_in_their_order(spark, scratch):
    """Files are joined as they are; their rows are not dealt out anew."""
    store = TableStore(spark, scratch)
    for part in range(6):
        store.append(spark.range(part * 50_000, (part + 1) * 50_000, 1, 1), "bronze", "numbers")
    assert store.compact("bronze", "numbers", 150_000)
    for file in store.files("bronze", "numbers"):
        ids = [r["id"] for r in spark.read.parquet(file).collect()]
        assert all(b == a + 1 or b % 50_000 == 0 for a, b in zip(ids, ids[1:]))


def test_only_replaced_versions_go(spark):
    """Made-up versions: one replaced, one stored twice, one without a time replaced."""
    rows = [("a", 1, "old", 1), ("a", 1, "new", 2), ("a", 2, "x", 1), ("b", 1, "y", 1), ("b", 1, "y", 1), ("c", None, "old", 1), ("c", None, "new", 3)]
    stored = spark.createDataFrame(rows, "k string, load_date int, v string, _load_seq bigint")
    left = sorted(map(tuple, without_superseded(stored, "k").collect()), key=str)
    assert left == sorted([("a", 1, "new", 2), ("a", 2, "x", 1), ("b", 1, "y", 1), ("c", None, "new", 3)], key=str)


@pytest.mark.parametrize("target", [1 << 30, 20_000])
def test_compaction_is_unnoticed(spark, sf0001, scratch, target):
    """Readers and streams go on as before, and no two small files remain."""
    ctx = jobs.context(spark, sf0001, "compaction")
    feed = read_feed(spark, sf0001, "claims")
    source = {"claims": lambda: stream_files(spark, f"{scratch}/part_*")}
    times = ["2000-01-01", "2023-08-01", "2024-02-01", "2024-08-01", "2030-01-01"]

    def run(part):
        arrived = (F.col("timestamp") >= F.lit(times[part]).cast("timestamp")) & (F.col("timestamp") < F.lit(times[part + 1]).cast("timestamp"))
        feed.where(arrived).write.parquet(f"{scratch}/part_{part}")
        bronze_stage(ctx, source)
        flatten_stage(ctx)
        return vault_stage(ctx, incremental=True)

    for part in range(3):
        run(part)
    tables = [("bronze", "claims"), ("flatten", "claims"), ("vault", "hub_claim"), ("vault", "link_claim_policy"), ("vault", "sat_claim")]

    def contents():
        return [jobs.read_vault(ctx.store, ctx.model, t) if layer == "vault" else ctx.store.read(layer, t) for layer, t in tables]

    before = [(df, df.count()) for df in contents()]
    found = compact_tables(ctx, target).collect()
    assert len(found) == 5 and all(r["files_after"] <= r["files_before"] for r in found)
    for (old, n), new in zip(before, contents()):
        assert old.count() == n == new.count() and same(old, new)
    for layer, t in tables:
        sizes = sorted(os.path.getsize(f.removeprefix("file:")) for f in ctx.store.files(layer, t))
        assert len(sizes) == 1 or sum(sizes[:2]) >= target
        sat = ctx.store.read("vault", "sat_claim")
        assert sat.count() == sat.select("claim_hash_key", "load_date").distinct().count()
    files = [ctx.store.files(*t) for t in tables]
    compact_tables(ctx, target)
    assert [ctx.store.files(*t) for t in tables] == files
    run(3)
    assert same(ctx.store.read("bronze", "claims"), feed) and ctx.store.read("flatten", "claims").count() == feed.count()
    assert same(jobs.read_vault(ctx.store, ctx.model, "sat_claim"), jobs.sat_claim(spark, sf0001))
