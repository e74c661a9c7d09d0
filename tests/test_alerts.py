"""Alerts and the loss triangle against plain Python, whole and cut into micro-batches."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamvault.plans import alert_jobs, policy_history
from streamvault.plans import policy_jobs as jobs
from streamvault.sources.feeds import read_feed, stream_files
from streamvault.streaming.alerts import claim_bursts, late_messages
from tests import brute


def arrivals(folder, topic):
    pf = pd.read_parquet(f"{folder}/payload_fields.parquet")
    fields = [(r.field_name, r.field_type) for r in pf[pf.topic == topic].sort_values("position").itertuples()]
    rows = brute.flatten(pd.read_parquet(f"{folder}/feed_{topic}.parquet"), fields)
    once = {(r["kafka_timestamp"], r["partition"], r["offset"]): r for r in rows}
    return [once[k] for k in sorted(once)]


def late(folder, topic, key):
    newest, found = {}, set()
    for r in arrivals(folder, topic):
        k, t = r[key], r["event_timestamp"]
        if k is not None and t is not None:
            if k in newest and t < newest[k]:
                found.add((topic, r["partition"], r["offset"], k, t, r["kafka_timestamp"], newest[k]))
            newest[k] = max(t, newest.get(k, t))
    return found


def bursts(folder, days, least):
    seen, by_policy, found = set(), {}, set()
    for r in arrivals(folder, "claims"):
        if r["claim_id"] is not None and r["policy_id"] is not None and r["claim_id"] not in seen:
            seen.add(r["claim_id"])
            times = by_policy.setdefault(r["policy_id"], [])
            times.append(r["kafka_timestamp"])
            recent = sum(times[-1] - t < dt.timedelta(days=days) for t in times)
            if recent >= least:
                found.add((r["claim_id"], r["policy_id"], r["claim_amount"], r["kafka_timestamp"], recent))
    return found


def test_alerts_of_whole_feeds(spark, sf001):
    keys = {t.name: t.business_key for t in jobs.context(spark, sf001, "keys").model.topics}
    got = [tuple(r) for r in alert_jobs.late_message_alerts(spark, sf001).collect()]
    want = set().union(*(late(sf001, t, k) for t, k in keys.items()))
    assert len(got) == len(set(got)) and set(got) == want and want
    got = [tuple(r) for r in alert_jobs.claim_burst_alerts(spark, sf001, 60, 2).collect()]
    assert len(got) == len(set(got)) and set(got) == bursts(sf001, 60, 2) != set()


@pytest.mark.parametrize("restart", [False, True])
def test_alerts_do_not_depend_on_micro_batches(spark, sf0001, scratch, restart):
    ctx, feed = jobs.context(spark, sf0001, "watched"), read_feed(spark, sf0001, "claims")
    judges = {"late": late_messages("claim_id"), "burst": claim_bursts(90, 2)}
    times = ["2000-01-01", "2023-08-01", "2024-03-01", "2024-09-01", "2030-01-01"]
    for part, (start, end) in enumerate(zip(times, times[1:])):
        inside = (F.col("timestamp") >= F.lit(start).cast("timestamp")) & (F.col("timestamp") < F.lit(end).cast("timestamp"))
        feed.where(inside).coalesce(1).write.parquet(f"{scratch}/part_{part}")
        if restart or part == 3:
            found = {n: alert_jobs.watch(ctx, {"claims": lambda: stream_files(spark, f"{scratch}/part_*", max_files_per_trigger=1)}, n, {"claims": j}) for n, j in judges.items()}
    got = {n: sorted(map(tuple, df.collect()), key=repr) for n, df in found.items()}
    assert got == {"late": sorted(late(sf0001, "claims", "claim_id"), key=repr), "burst": sorted(bursts(sf0001, 90, 2), key=repr)}


def test_claims_triangle(spark, sf001):
    def quarter(d):
        return d.year * 4 + (d.month - 1) // 3

    history = {}
    for r in jobs.sat_claim(spark, sf001).collect():
        if r["load_date"] is not None and quarter(r["load_date"]) <= quarter(dt.date(2024, 12, 31)):
            history.setdefault(r["claim_hash_key"], []).append((r["load_date"], r["claim_date"], r["claim_amount"]))
    want = {}
    for versions in history.values():
        versions.sort(key=lambda v: v[0])
        if versions[-1][1] is None or versions[-1][1] > dt.date(2024, 12, 31):
            continue
        loss = quarter(versions[-1][1])
        for q in range(loss, quarter(dt.date(2024, 12, 31)) + 1):
            cell = want.setdefault((dt.date(loss // 4, loss % 4 * 3 + 1, 1), q - loss), [0, Decimal(0)])
            known = [v for v in versions if quarter(v[0]) <= q]
            if known:
                cell[0] += 1
                cell[1] += Decimal(repr(known[-1][2] or 0.0)).quantize(Decimal("0.01"))
    got = {(r["loss_quarter"], r["development"]): (r["reported"], r["incurred"]) for r in policy_history.claims_triangle(spark, sf001).collect()}
    assert got == {k: (n, float(total)) for k, (n, total) in want.items()}
