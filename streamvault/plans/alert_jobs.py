"""Jobs that watch the feeds while they arrive.  Each is a function of ``(spark, folder)``, as in :mod:`streamvault.plans.policy_jobs`."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from streamvault.plans.policy_jobs import context, feed_sources
from streamvault.plans.stages import StageContext
from streamvault.streaming.alerts import ALERTS, Judge, alert_writer, claim_bursts, late_messages
from streamvault.streaming.runner import run_streams


def watch(ctx: StageContext, sources: Mapping[str, Callable[[], DataFrame]], name: str, judges: Mapping[str, Judge]) -> DataFrame:
    """Drain the topics' streams, each judged on its own, and return all alerts so far."""
    writers = {t: (lambda t=t: alert_writer(ctx.store, sources[t](), ctx.model.topic(t), f"{name}-{t}", judges[t])) for t in judges}
    failed = {t: r.error_message for t, r in run_streams(ctx.spark, writers).items() if r.status != "SUCCESS"}
    if failed:
        raise RuntimeError(f"watching failed for {failed}")
    found = [ctx.store.read(ALERTS, f"{name}-{t}").drop("batch") for t in judges if ctx.store.exists(ALERTS, f"{name}-{t}")]
    return functools.reduce(DataFrame.unionByName, found)


def late_message_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every message, in any topic, that arrived after a newer one with the same business key."""
    ctx = context(spark, folder, "late_alerts")
    return watch(ctx, feed_sources(spark, folder, ctx.topics()), "late", {t: late_messages(ctx.model.topic(t).business_key) for t in ctx.topics()})


def claim_burst_alerts(spark: SparkSession, folder: str, window_days: int = 30, min_claims: int = 3) -> DataFrame:
    """New claims whose policy had unusually many claims reported within a few weeks: a first screen for fraud."""
    ctx = context(spark, folder, "claim_bursts")
    return watch(ctx, feed_sources(spark, folder, ["claims"]), "burst", {"claims": claim_bursts(window_days, min_claims)})
