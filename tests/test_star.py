from collections import Counter

import pandas as pd
import pytest

from streamvault.operators.reports import money_sum
from streamvault.plans import policy_jobs as jobs
from tests import brute


def _rows(folder, topic):
    pf = pd.read_parquet(f"{folder}/payload_fields.parquet")
    pf = pf[pf.topic == topic].sort_values("position")
    fields = list(zip(pf.field_name, pf.field_type))
    return brute.flatten(pd.read_parquet(f"{folder}/feed_{topic}.parquet"), fields), dict(fields)


def _brute_dim(folder, topic, bk, attrs, dim_attrs):
    rows, types = _rows(folder, topic)
    sat = brute.satellite(rows, bk, attrs, types)
    hub = brute.hub(rows, bk)
    out = {}
    for k, (t, vals) in brute.latest(sat).items():
        if k in hub:
            named = dict(zip(attrs, vals))
            out[k] = (hub[k], *[named[a] for a in dim_attrs], t)
    return out


@pytest.fixture(scope="module")
def policy_gold(spark, sf001):
    ctx = jobs.gold_tables(spark, sf001, ["fact_policies", "fact_claims"], "star_test")
    return ctx


def test_dim_policy_matches_brute_force(spark, sf001, policy_gold):
    attrs = ("policy_type", "premium_amount", "start_date", "end_date", "status", "event_type", "event_id")
    want = _brute_dim(sf001, "policies", "policy_id", attrs, attrs[:5])
    got = {r[0]: tuple(r[1:]) for r in policy_gold.store.read("gold", "dim_policy").collect()}
    assert got == want


def test_dim_customer_matches_brute_force(spark, sf001, policy_gold):
    attrs = ("name", "email", "phone", "address", "event_type", "event_id")
    want = _brute_dim(sf001, "customers", "customer_id", attrs, attrs[:4])
    got = {r[0]: tuple(r[1:]) for r in policy_gold.store.read("gold", "dim_customer").collect()}
    assert got == want


def test_fact_policies_joins_each_link_row_once(spark, sf001, policy_gold):
    rows, types = _rows(sf001, "policies")
    link = brute.link(rows, "policy_id", ["customer_id", "agent_id"])
    dim_c = {r[0] for r in policy_gold.store.read("gold", "dim_customer").select("customer_hash_key").collect()}
    dim_a = {r[0] for r in policy_gold.store.read("gold", "dim_agent").select("agent_hash_key").collect()}
    attrs = ("policy_type", "premium_amount", "start_date", "end_date", "status", "event_type", "event_id")
    latest = brute.latest(brute.satellite(rows, "policy_id", attrs, types))
    hub = brute.hub(rows, "policy_id")
    edges = {}
    for own, c, a in link.values():
        edges.setdefault(own, []).append((c, a))
    want = Counter()
    for k, (t, vals) in latest.items():
        for c, a in edges.get(k, [(None, None)]):
            want[(k, hub[k], vals[1], c if c in dim_c else None, a if a in dim_a else None, t)] += 1
    got = Counter(tuple(r) for r in policy_gold.store.read("gold", "fact_policies").collect())
    assert got == want
    multi = [k for k, v in edges.items() if len(v) > 1]
    assert multi, "the feed has policies that changed customer or agent"


def test_fact_claims_orphans_get_null_policy_key(spark, policy_gold):
    fact = policy_gold.store.read("gold", "fact_claims")
    dim = {r[0] for r in policy_gold.store.read("gold", "dim_policy").select("policy_hash_key").collect()}
    keys = [r[0] for r in fact.select("policy_hash_key").collect()]
    assert any(k is None for k in keys)
    assert all(k is None or k in dim for k in keys)


def test_reports_against_pandas(spark, policy_gold):
    from streamvault.operators import reports

    fact = policy_gold.store.read("gold", "fact_claims").toPandas()
    dim = policy_gold.store.read("gold", "dim_policy").toPandas()
    got = {r["policy_type"]: (r["claims"], r["distinct_claims"], r["total_claim_amount"])
           for r in reports.claims_by_policy_type(policy_gold.store.read("gold", "fact_claims"),
                                                   policy_gold.store.read("gold", "dim_policy")).collect()}
    m = fact.merge(dim[["policy_hash_key", "policy_type"]], on="policy_hash_key", how="left")
    from decimal import Decimal, ROUND_HALF_UP

    want = {}
    for pt, g in m.groupby(m.policy_type.where(m.policy_type.notna(), None), dropna=False):
        vals = [Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in g.claim_amount if pd.notna(v)]
        key = None if (isinstance(pt, float) and pd.isna(pt)) else pt
        want[key] = (len(g), g.claim_hash_key.nunique(), float(sum(vals)) if vals else None)
    assert got == want
    top = reports.top_agents_by_premium(policy_gold.store.read("gold", "fact_policies"), policy_gold.store.read("gold", "dim_agent")).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    totals = [r["total_premium"] for r in top]
    assert totals == sorted(totals, reverse=True)


def test_huge_amounts_show_in_totals(spark):
    rows = [("a", 0.1), ("a", 0.2), ("a", None), ("b", 1e37), ("b", 5.0), ("c", float("inf")), ("c", 1.0), ("d", None)]
    totals = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(money_sum("v").alias("t")).collect()
    assert {r["k"]: r["t"] for r in totals} == {"a": 0.3, "b": 1e37, "c": float("inf"), "d": None}
