"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

import pytest

from streamvault.operators.vault import hub_rows, link_rows, satellite_rows
from streamvault.plans import policy_jobs as jobs
from streamvault.plans.keyed_tables import order_line_link, user_event_satellite
from streamvault.session import utc_timestamp

BANNED = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def built(spark, sf001):
    ctx = jobs.gold_tables(spark, sf001, ["fact_claims", "fact_policies", "fact_bookings"], "plan_test")
    return ctx


def test_no_python_or_cartesian(spark, sf001, built):
    frames = [
        jobs.payload_profile(spark, sf001),
        jobs.schema_drift(spark, sf001),
        jobs.rescue_batch(spark, sf001),
        order_line_link(spark, sf001),
        user_event_satellite(spark, sf001),
    ]
    from streamvault.operators import reports
    from streamvault.plans.gold import build_dimension, build_fact

    frames += [build_dimension(built.store, built.model, "dim_policy"), build_fact(built.store, built.model, "fact_policies")]
    frames.append(reports.loss_ratio_by_policy_type(built.store.read("gold", "dim_policy"), built.store.read("gold", "fact_claims")))
    for df in frames:
        plan = _plan(df)
        assert not any(b in plan for b in BANNED), plan


def test_each_payload_parsed_once_and_scans_pruned(spark, sf001):
    ctx = jobs.context(spark, sf001, "plan_parse")
    flat = jobs.flat_batch(ctx, sf001, "claims")
    hub = ctx.model.hub_of_topic("claims")
    sat = ctx.model.satellites_of_topic("claims")[0]
    link = ctx.model.links_of_topic("claims")[0]
    for df in (hub_rows(flat, hub, utc_timestamp("2025-04-01"), "KAFKA"),
               satellite_rows(flat, sat, hub.business_key, "KAFKA"),
               link_rows(flat, link, utc_timestamp("2025-04-01"), "KAFKA")):
        plan = _plan(df)
        assert plan.count("from_json(") == 1, plan
        assert "key:binary" not in plan


def test_links_are_shuffled_once(spark, sf001):
    ctx = jobs.context(spark, sf001, "plan_link")
    link = ctx.model.links_of_topic("claims")[0]
    assert _plan(link_rows(jobs.flat_batch(ctx, sf001, "claims"), link, utc_timestamp("2025-04-01"), "KAFKA")).count("Exchange hashpartitioning") == 1


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    feed = jobs.read_feed(spark, sf001, "policies")
    plan = _plan(feed.where(F.col("timestamp") < utc_timestamp("2024-07-01")).select("value"))
    assert "PushedFilters: [IsNotNull(timestamp), LessThan(timestamp" in plan


def test_feed_is_parsed_once_for_all_its_vault_tables(spark, sf0001):
    ctx = jobs.context(spark, sf0001, "one_parse")
    flats = jobs.typed_feeds(ctx, sf0001, ["claims", "policies"], before="2024-07-01")
    for topic, flat in flats.items():
        assert "from_json" not in _plan(flat) and "from_json" in _plan(jobs.flat_batch(ctx, sf0001, topic))
        assert {*ctx.model.topic(topic).field_names, "kafka_timestamp", "partition", "offset"} == set(flat.columns)
