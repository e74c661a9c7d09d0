"""Job-level checks against pandas restatements of what each job returns."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from streamvault.plans import policy_jobs as jobs
from tests import brute


def _money(values):
    vals = [Decimal(repr(float(v))).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in values if pd.notna(v)]
    return float(sum(vals)) if vals else None


def _key(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.fixture(scope="module")
def gold(spark, sf001):
    ctx = jobs.gold_tables(spark, sf001, ["fact_claims", "fact_policies", "fact_bookings"], "jobs_test")
    return {t: ctx.store.read("gold", t).toPandas() for t in
            ("dim_policy", "dim_agent", "dim_customer", "fact_claims", "fact_policies", "fact_bookings")}


def test_loss_ratio(spark, sf001, gold):
    got = {r["policy_type"]: (r["claim_total"], r["premium_total"], r["loss_ratio"]) for r in jobs.loss_ratio_by_policy_type(spark, sf001).collect()}
    dim, fc = gold["dim_policy"], gold["fact_claims"]
    want = {}
    for pt, g in dim.groupby(dim.policy_type, dropna=False):
        pt = _key(pt)
        prem = _money(g.premium_amount) or 0.0
        claims = fc[fc.policy_hash_key.isin(set(g.policy_hash_key))]
        ct = _money(claims.claim_amount) or 0.0
        want[pt] = (ct, prem, ct / prem if prem != 0 else None)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert (got[k][2] is None) == (want[k][2] is None)
        if want[k][2] is not None:
            assert abs(got[k][2] - want[k][2]) < 1e-12


def test_premium_by_agent_region(spark, sf001, gold):
    got = {r["region"]: (r["policies"], r["total_premium"]) for r in jobs.premium_by_agent_region(spark, sf001).collect()}
    m = gold["fact_policies"].merge(gold["dim_agent"][["agent_hash_key", "region"]], on="agent_hash_key", how="left")
    want = {}
    for region, g in m.groupby(m.region, dropna=False):
        want[_key(region)] = (g.policy_hash_key.nunique(), _money(g.premium_amount))
    assert got == want


def test_bookings_by_policy_type(spark, sf001, gold):
    got = {r["policy_type"]: (r["bookings"], r["distinct_bookings"], r["total_amount"]) for r in jobs.bookings_by_policy_type(spark, sf001).collect()}
    m = gold["fact_bookings"].merge(gold["dim_policy"][["policy_hash_key", "policy_type"]], on="policy_hash_key", how="left")
    want = {}
    for pt, g in m.groupby(m.policy_type, dropna=False):
        want[_key(pt)] = (len(g), g.booking_hash_key.nunique(), _money(g.amount))
    assert got == want


def test_top_agents(spark, sf001, gold):
    got = [(r["rank"], r["agent_id"], r["total_premium"], r["policies"]) for r in jobs.top_agents_by_premium(spark, sf001).orderBy("rank").collect()]
    fp = gold["fact_policies"][gold["fact_policies"].agent_hash_key.notna()]
    rows = []
    for hk, g in fp.groupby("agent_hash_key"):
        total = _money(g.premium_amount)
        ids = gold["dim_agent"][gold["dim_agent"].agent_hash_key == hk].agent_id.tolist()
        if total is not None and ids:
            rows.append((total, ids[0], g.policy_hash_key.nunique()))
    rows.sort(key=lambda r: (-r[0], r[1]))
    assert got == [(i + 1, aid, tot, n) for i, (tot, aid, n) in enumerate(rows[:10])]


def test_fact_grain_check(spark, sf001, gold):
    got = {(r["fact_table"], r["business_key"]): (r["fact_rows"], r["null_dimension_rows"]) for r in jobs.fact_grain_check(spark, sf001).collect()}
    want = {}
    for name, grain, keys in (("fact_claims", "claim_id", ["policy_hash_key"]), ("fact_bookings", "booking_id", ["policy_hash_key"]),
                              ("fact_policies", "policy_id", ["customer_hash_key", "agent_hash_key"])):
        f = gold[name]
        for bk, g in f.groupby(grain):
            if len(g) > 1:
                want[(name, bk)] = (len(g), int(g[keys].isna().any(axis=1).sum()))
    assert got == want


def test_orphans_agree_with_integrity_checks(spark, sf001):
    orphans = jobs.orphan_links(spark, sf001).toPandas()
    checks = {r["rule_id"]: r for r in jobs.dq_integrity_checks(spark, sf001).collect()}
    counts = orphans.groupby("rule_id").size().to_dict()
    for rid, r in checks.items():
        assert counts.get(rid, 0) == r["orphans"]
        assert r["actual"] == (r["orphans"] / r["link_rows"] if r["link_rows"] else 0.0)
    with_text = orphans[orphans.foreign_hash_key.notna()]
    assert (with_text.foreign_business_key.map(brute.md5) == with_text.foreign_hash_key).all()
    assert orphans[orphans.foreign_hash_key.isna()].foreign_business_key.isna().all()


def test_field_null_rates_and_flatten_rules(spark, sf001):
    rates = {(r["topic"], r["field_name"]): r for r in jobs.field_null_rates(spark, sf001).collect()}
    pf = pd.read_parquet(f"{sf001}/payload_fields.parquet")
    for topic, g in pf.groupby("topic"):
        fields = list(zip(g.sort_values("position").field_name, g.sort_values("position").field_type))
        rows = brute.flatten(pd.read_parquet(f"{sf001}/feed_{topic}.parquet"), fields)
        for f, _ in fields:
            nulls = sum(1 for r in rows if r[f] is None)
            r = rates[(topic, f)]
            assert (r["rows"], r["nulls"]) == (len(rows), nulls)
            assert r["null_rate"] == (nulls / len(rows) if rows else 0.0)
    checks = {r["rule_id"]: r for r in jobs.dq_flatten_checks(spark, sf001).collect()}
    rules = pd.read_parquet(f"{sf001}/quality_rules.parquet")
    for rule in rules[rules.layer == "flatten"].itertuples():
        got = checks[rule.rule_id]
        if rule.check_type == "null_rate":
            assert got["actual"] == rates[(rule.topic, rule.column_name)]["null_rate"]
            assert got["passed"] == (got["actual"] <= rule.threshold)
        else:
            assert got["actual"] == float(rates[(rule.topic, pf[pf.topic == rule.topic].field_name.iloc[0])]["rows"])
    maxes = {r["topic"]: r for r in jobs.dq_row_count_max(spark, sf001, threshold=1000).collect()}
    assert all(r["passed"] == (r["actual"] <= 1000) for r in maxes.values())
    assert not maxes["booking_line"]["passed"]


def test_hub_incremental_load(spark, sf001):
    hub = {r["policy_id"]: r["load_date"] for r in jobs.hub_incremental_load(spark, sf001).collect()}
    feed = pd.read_parquet(f"{sf001}/feed_policies.parquet")
    pf = pd.read_parquet(f"{sf001}/payload_fields.parquet")
    fields = [(r.field_name, r.field_type) for r in pf[pf.topic == "policies"].sort_values("position").itertuples()]
    rows = brute.flatten(feed, fields)
    early = {r["policy_id"] for r in rows if r["policy_id"] is not None and r["kafka_timestamp"] < dt.datetime(2024, 7, 1)}
    everyone = {r["policy_id"] for r in rows if r["policy_id"] is not None}
    assert set(hub) == everyone
    assert all(hub[k] == (dt.datetime(2024, 7, 1) if k in early else dt.datetime(2025, 4, 1)) for k in hub)


def test_agent_master_load(spark, sf001):
    got = {(r["agent_hash_key"], r["load_date"]): r for r in jobs.agent_master_load(spark, sf001).collect()}
    roster = pd.read_parquet(f"{sf001}/agent_roster.parquet").drop_duplicates()
    want = {}
    for r in roster.itertuples():
        if not r.agent_id:
            continue
        d = None
        for fmt in ("%Y-%m-%d", "%d/%m/%Y"):
            try:
                d = dt.datetime.strptime(r.effective_date or "", fmt)
                break
            except ValueError:
                pass
        if d is None:
            continue
        k = (brute.md5(r.agent_id), d)
        if k not in want or (r.file_name, r.line_no) > (want[k].file_name, want[k].line_no):
            want[k] = r
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        exp = w.experience_years.strip() if w.experience_years is not None else ""
        assert g["name"] == w.full_name and g["region"] == (w.region or None)
        assert g["experience_years"] == (int(exp) if exp.lstrip("+-").isdigit() else None)
        assert g["event_id"] == f"{w.file_name}:{w.line_no}" and g["record_source"] == "AGENT_REGISTER"
        parts = [g["name"], g["region"], None if g["experience_years"] is None else str(g["experience_years"]), "MASTER_FILE", g["event_id"]]
        assert g["hash_diff"] == brute.concat_hash(parts)


def test_load_reconciliation(spark, sf0001):
    rows = jobs.load_reconciliation(spark, sf0001).collect()
    vault = [r for r in rows if r["layer"] == "rdv"]
    assert len(vault) == 16 and all(r["reconciled"] for r in rows)


def test_satellite_version_counts(spark, sf001):
    got = {r["table_name"]: r for r in jobs.satellite_version_counts(spark, sf001).collect()}
    pf = pd.read_parquet(f"{sf001}/payload_fields.parquet")
    fields = [(r.field_name, r.field_type) for r in pf[pf.topic == "claims"].sort_values("position").itertuples()]
    rows = brute.flatten(pd.read_parquet(f"{sf001}/feed_claims.parquet"), fields)
    attrs = ("claim_amount", "claim_date", "claim_status", "fraud_flag", "event_type", "event_id")
    sat = brute.satellite(rows, "claim_id", attrs, dict(fields))
    per_key = {}
    for k, t in sat:
        per_key[k] = per_key.get(k, 0) + 1
    r = got["sat_claim"]
    assert (r["entities"], r["versions"], r["max_versions"]) == (len(per_key), len(sat), max(per_key.values()))
    assert r["null_time_versions"] == sum(1 for k, t in sat if t is None)


def test_gold_jobs_record_checks_and_audit(spark, sf0001):
    ctx = jobs.gold_tables(spark, sf0001, ["fact_bookings"], "gold_audit")
    runs = {r["entity"]: r for r in ctx.store.read("audit", "pipeline_runs").where("layer = 'gold'").collect()}
    assert set(runs) == {"DIM_POLICY", "FACT_BOOKINGS"}
    assert all(r["seconds"] > 0.01 and r["started_at"] < r["ended_at"] for r in runs.values())
    assert runs["FACT_BOOKINGS"]["records_inserted"] == ctx.store.read("gold", "fact_bookings").count()
    dq = ctx.store.read("audit", "dq_checks").where("layer = 'gold'").collect()
    assert {r["table_name"] for r in dq} == {"dim_policy", "fact_bookings"}
    assert all(r["check_type"] == "row_count_min" and r["threshold"] == "1.0" for r in dq)


def _topic_rows(folder, topic):
    pf = pd.read_parquet(f"{folder}/payload_fields.parquet")
    fields = [(r.field_name, r.field_type) for r in pf[pf.topic == topic].sort_values("position").itertuples()]
    return brute.flatten(pd.read_parquet(f"{folder}/feed_{topic}.parquet"), fields), dict(fields)


def test_sat_incremental_load_counts(spark, sf001):
    got = jobs.sat_incremental_load(spark, sf001).first()
    rows, types = _topic_rows(sf001, "claims")
    attrs = ("claim_amount", "claim_date", "claim_status", "fraud_flag", "event_type", "event_id")
    early = brute.satellite([r for r in rows if r["kafka_timestamp"] < dt.datetime(2024, 7, 1)], "claim_id", attrs, types)
    full = brute.satellite(rows, "claim_id", attrs, types)
    inserted = sum(1 for k in full if k not in early)
    updated = sum(1 for k, v in full.items() if k in early and early[k][0] != v[0])
    assert (got["records_in"], got["records_inserted"], got["records_updated"]) == (len(rows), inserted, updated)
    assert got["records_skipped"] == max(0, len(rows) - inserted - updated)


def test_integrity_checks_match_brute_force(spark, sf001):
    got = {r["rule_id"]: (r["link_rows"], r["orphans"]) for r in jobs.dq_integrity_checks(spark, sf001).collect()}
    hubs = {t: set(brute.hub(_topic_rows(sf001, t)[0], bk)) for t, bk in
            (("policies", "policy_id"), ("customers", "customer_id"), ("agents", "agent_id"))}
    links = {
        "link_claim_policy": brute.link(_topic_rows(sf001, "claims")[0], "claim_id", ["policy_id"]),
        "link_booking_policy": brute.link(_topic_rows(sf001, "booking_line")[0], "booking_id", ["policy_id"]),
        "link_risk_policy": brute.link(_topic_rows(sf001, "risk_assessment")[0], "risk_id", ["policy_id"]),
        "link_policy_customer_agent": brute.link(_topic_rows(sf001, "policies")[0], "policy_id", ["customer_id", "agent_id"]),
    }
    rules = pd.read_parquet(f"{sf001}/quality_rules.parquet")
    for rule in rules[rules.layer == "rdv"].itertuples():
        link = links[rule.table_name]
        pos = 1 if rule.column_name in ("policy_hash_key", "customer_hash_key") else 2
        hub = hubs[{"hub_policy": "policies", "hub_customer": "customers", "hub_agent": "agents"}[rule.ref_table]]
        orphans = sum(1 for v in link.values() if v[pos] is None or v[pos] not in hub)
        assert got[rule.rule_id] == (len(link), orphans)


def test_audited_loads_and_rules_of_a_refresh(spark, sf0001):
    ctx = jobs.stage_context(spark, sf0001, "audited")
    jobs.refresh(ctx, jobs.feed_sources(spark, sf0001, ctx.topics()))
    loads = ctx.store.read("audit", "pipeline_runs").collect()
    assert len(loads) == 34 and {r["status"] for r in loads} == {"SUCCESS"}
    for r in loads:
        assert r["records_in"] is None or r["records_in"] == r["records_inserted"] + (r["records_updated"] or 0) + r["records_skipped"]
    rules = ctx.store.read("audit", "dq_checks").collect()
    n_rules = pd.read_parquet(f"{sf0001}/quality_rules.parquet").layer.value_counts()
    assert len(rules) == n_rules["flatten"] + n_rules["rdv"] + 6 * n_rules["gold"]
    assert {r["run_id"] for r in rules} <= {r["run_id"] for r in loads}


def test_failed_rebuild_leaves_the_old_table(spark, scratch):
    from streamvault.sources.tables import TableStore

    store = TableStore(spark, scratch)
    store.replace(spark.range(5), "gold", "numbers")
    with pytest.raises(Exception, match="too far"):
        store.replace(spark.range(100).selectExpr("if(id > 90, raise_error('too far'), id) as id"), "gold", "numbers")
    assert store.read("gold", "numbers").count() == 5
    store.replace(spark.range(7), "gold", "numbers")
    assert store.read("gold", "numbers").count() == 7


def test_schema_drift_is_recorded(spark, sf0001):
    found = jobs.schema_drift(spark, sf0001).collect()
    assert ("customers", "FIELD_ADDED", "loyalty_tier") in {(r["topic"], r["change_type"], r["field_name"]) for r in found}


def test_rescue_all_topics(spark, sf0001):
    found = jobs.rescue_all_topics(spark, sf0001)
    rows = sum(len(pd.read_parquet(f"{sf0001}/feed_{t}.parquet", columns=["topic"])) for t in jobs.TOPIC_ORDER)
    kept = {r["topic"] for r in found.where("_rescued_data is not null").select("topic").distinct().collect()}
    assert found.count() == rows and {"customers", "booking_line"} <= kept
