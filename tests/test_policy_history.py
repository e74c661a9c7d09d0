"""Policy history jobs against plain-Python restatements over the same messages."""

import datetime as dt
import math
import random

import pandas as pd
import pytest

from streamvault.operators.history import periods
from streamvault.plans import policy_history as jobs
from streamvault.plans.policy_jobs import gold_tables
from tests import brute


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _versions(folder, topic, key):
    """The last message to arrive for each (key, event time)."""
    fields = pd.read_parquet(f"{folder}/payload_fields.parquet")
    fields = [(r.field_name, r.field_type) for r in fields[fields.topic == topic].sort_values("position").itertuples()]
    found = {}
    for row in sorted(brute.flatten(pd.read_parquet(f"{folder}/feed_{topic}.parquet"), fields), key=lambda r: (r["kafka_timestamp"], r["partition"], r["offset"])):
        if row[key] is not None:
            found.setdefault(row[key], {})[row["event_timestamp"]] = row
    return found


def _current(folder, topic, key):
    return {k: v[max(v, key=lambda t: t or dt.datetime.min)] for k, v in _versions(folder, topic, key).items()}


def test_customer_portfolio(spark, folder):
    want = {c: [0, 0.0, 0, 0.0, None] for c in _current(folder, "customers", "customer_id")}
    policies = _current(folder, "policies", "policy_id")
    for p in policies.values():
        if p["customer_id"] in want:
            row = want[p["customer_id"]]
            row[0] += 1
            row[1] += p["premium_amount"] or 0
    for topic, key in (("claims", "claim_id"), ("risk_assessment", "risk_id")):
        for r in _current(folder, topic, key).values():
            row = want.get(policies.get(r["policy_id"], {}).get("customer_id"))
            if row and topic == "claims":
                row[2] += 1
                row[3] += r["claim_amount"] or 0
            elif row and r["risk_score"] is not None:
                row[4] = max(r["risk_score"], row[4] if row[4] is not None else -math.inf)
    got = {r["customer_id"]: r for r in jobs.customer_portfolio(spark, folder).collect()}
    assert got.keys() == want.keys()
    for c, w in want.items():
        assert got[c]["customer_hash_key"] == brute.md5(c)
        assert list(got[c])[2:] == [w[0], pytest.approx(w[1]), w[2], pytest.approx(w[3]), w[4]]


def _periods(versions):
    for key, by_time in versions.items():
        runs = []
        for t in sorted(t for t in by_time if t is not None):
            pair = (by_time[t]["customer_id"], by_time[t]["agent_id"])
            if not runs or runs[-1][0] != pair:
                runs.append((pair, t))
        for i, (pair, t) in enumerate(runs):
            yield (key, *pair, t, runs[i + 1][1] if i + 1 < len(runs) else None)


def test_policy_assignment_history(spark, folder):
    got = [tuple(r) for r in jobs.policy_assignment_history(spark, folder).collect()]
    want = list(_periods(_versions(folder, "policies", "policy_id")))
    assert len(got) == len(want) and set(got) == set(want)


def test_periods_of_a_key_that_spans_partitions(spark):
    draw, start = random.Random(3), dt.datetime(2024, 1, 1)
    history = {k: {start + dt.timedelta(hours=i): {"customer_id": draw.choice(["a", "b", None]), "agent_id": None} for i in range(n)} for k, n in (("hot", 500), ("x", 3))}
    rows = [(k, t, v["customer_id"], v["agent_id"]) for k, h in history.items() for t, v in h.items()]
    versions = spark.createDataFrame(rows, "policy_id string, load_date timestamp, customer_id string, agent_id string")
    got = {tuple(r) for r in periods(versions, "policy_id", ["customer_id", "agent_id"], partitions=12).collect()}
    assert got == set(_periods(history))


def test_claim_policy_at_loss(spark, folder):
    policies = _versions(folder, "policies", "policy_id")
    want = {}
    for claim, c in _current(folder, "claims", "claim_id").items():
        found = (None,) * 4
        if c["claim_date"] is not None:
            end = dt.datetime.combine(c["claim_date"], dt.time()) + dt.timedelta(days=1)
            times = [t for t in policies.get(c["policy_id"], {}) if t is not None and t < end]
            if times:
                p = policies[c["policy_id"]][max(times)]
                found = (max(times), p["policy_type"], p["premium_amount"], p["status"])
        want[claim] = (c["claim_date"], c["claim_amount"], c["policy_id"], *found)
    rows = jobs.claim_policy_at_loss(spark, folder).collect()
    assert len(rows) == len(want) and {r[0]: tuple(r)[1:] for r in rows} == want
    assert any(w[3] for w in want.values())


def _messages(folder, topic):
    fields = pd.read_parquet(f"{folder}/payload_fields.parquet")
    fields = [(r.field_name, r.field_type) for r in fields[fields.topic == topic].sort_values("position").itertuples()]
    return sorted(brute.flatten(pd.read_parquet(f"{folder}/feed_{topic}.parquet"), fields), key=lambda r: (r["kafka_timestamp"], r["partition"], r["offset"]))


def test_gold_lineage(spark, folder):
    want = set()
    for topic, tables, own, others in (
        ("customers", ["dim_customer"], "customer_id", None),
        ("agents", ["dim_agent"], "agent_id", None),
        ("policies", ["dim_policy", "fact_policies"], "policy_id", ["customer_id", "agent_id"]),
        ("claims", ["fact_claims"], "claim_id", ["policy_id"]),
        ("booking_line", ["fact_bookings"], "booking_id", ["policy_id"]),
    ):
        for key, row in _current(folder, topic, own).items():
            want |= {(table, "values", key, topic, row["partition"], row["offset"]) for table in tables}
        first = {}
        for row in _messages(folder, topic) if others else ():
            if row[own] is not None:
                first.setdefault((row[own], *[row[c] for c in others]), row)
        kept = {}
        for keys, row in first.items():
            rank = [(k is not None, brute.md5(k) or "") for k in keys[1:]]
            link = brute.concat_hash(keys)
            kept[link] = min(kept.get(link, (rank, row)), (rank, row), key=lambda r: r[0])
        want |= {(tables[-1], "keys", row[own], topic, row["partition"], row["offset"]) for _, row in kept.values()}
    got = jobs.gold_lineage(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r)[:6] for r in got} == want


def test_gold_lineage_has_a_row_for_each_gold_row(spark, odd):
    traced = {(r["table_name"], r["part"]): r["count"] for r in jobs.gold_lineage(spark, odd).groupBy("table_name", "part").count().collect()}
    ctx = gold_tables(spark, odd, ["fact_policies", "dim_policy"], "lineage_test")
    for table, part in (("dim_policy", "values"), ("dim_customer", "values"), ("dim_agent", "values"), ("fact_policies", "keys")):
        assert traced[table, part] == ctx.store.read("gold", table).count()
