import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamvault.functions.hashing import hash_diff, link_hash_key
from streamvault.model import HubSpec, LinkSpec, ForeignKey, SatelliteSpec, VaultModel, topics_from_fields
from streamvault.operators.flatten import flatten
from streamvault.operators.vault import hub_rows, link_rows, satellite_rows
from streamvault.plans.policy_model import vault_model
from streamvault.plans.loads import load_hub, load_link, load_satellite, load_topic, read_satellite
from streamvault.session import utc_timestamp
from streamvault.sources.feeds import read_feed, read_table
from streamvault.sources.tables import TableStore
from tests import brute
from tests.helpers import CLAIMS, at, envelopes

TOPICS = ["agents", "customers", "policies", "claims", "booking_line", "risk_assessment"]
LOAD = "2025-04-01 00:00:00"


def _model(spark, folder):
    return vault_model(topics_from_fields(read_table(spark, folder, "payload_fields")))


def _brute_rows(folder, topic):
    pf = pd.read_parquet(f"{folder}/payload_fields.parquet")
    pf = pf[pf.topic == topic].sort_values("position")
    fields = list(zip(pf.field_name, pf.field_type))
    return brute.flatten(pd.read_parquet(f"{folder}/feed_{topic}.parquet"), fields), dict(fields)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("topic", TOPICS)
def test_hub_link_satellite_match_brute_force(spark, request, folder_name, topic):
    folder = request.getfixturevalue(folder_name)
    model = _model(spark, folder)
    flat = flatten(read_feed(spark, folder, topic), model.topic(topic))
    rows, types = _brute_rows(folder, topic)
    hub = model.hub_of_topic(topic)
    got_hub = {r[0]: r[1] for r in hub_rows(flat, hub, utc_timestamp(LOAD), "KAFKA").select(hub.hash_key, hub.business_key).collect()}
    assert got_hub == brute.hub(rows, hub.business_key)
    sat = model.satellites_of_topic(topic)[0]
    got_sat = {
        (r[sat.hash_key], r["load_date"]): (r["hash_diff"], tuple(r[a] for a in sat.attributes))
        for r in satellite_rows(flat, sat, hub.business_key, "KAFKA").collect()
    }
    want_sat = brute.satellite(rows, hub.business_key, sat.attributes, types)
    assert got_sat == want_sat
    for link in model.links_of_topic(topic):
        cols = [link.own_hash_key, *[fk.hash_key for fk in link.foreign_keys]]
        got = {r[link.hash_key]: tuple(r[c] for c in cols) for r in link_rows(flat, link, utc_timestamp(LOAD), "KAFKA").collect()}
        assert got == brute.link(rows, link.own_key, [fk.column for fk in link.foreign_keys])


def test_golden_hashes(spark):
    df = spark.createDataFrame([("CLM-001", "POL-999", 4200.0, dt.date(2024, 3, 1), "OPEN", False, "CLAIM_CREATED", "EVT-1")],
                               "c string, p string, a double, d date, s string, f boolean, t string, e string")
    r = df.select(
        F.md5("c").alias("ck"), F.md5("p").alias("pk"), link_hash_key(["c", "p"]).alias("lk"),
        hash_diff([(c, df.schema[c].dataType) for c in ("a", "d", "s", "f", "t", "e")]).alias("hd"),
    ).first()
    assert r["ck"] == "b71508ae2a508bd1d71cb314b38d4ec5"
    assert r["pk"] == "562d82c914ca45a5114ae6da94de3e0a"
    assert r["lk"] == "08ec2002111ec9b0fd29e443cc1dec05"
    assert r["hd"] == "828f77fd5c3e03109432629973dd970b"


def test_text_forms_of_hash_diff(spark):
    df = spark.createDataFrame([(12345678.9, 0.0001, dt.datetime(2024, 3, 1, 10, 0, 0, 130100))], "a double, b double, t timestamp")
    out = df.select(F.concat_ws("|", *[__import__("streamvault.functions.hashing", fromlist=["text_form"]).text_form(c, df.schema[c].dataType) for c in df.columns])).first()[0]
    assert out == "1.23456789E7|1.0E-4|2024-03-01 10:00:00.1301"


def test_null_parts_collide_by_default_and_not_with_token(spark):
    df = spark.createDataFrame([("a", None, "b"), (None, "a", "b")], "x string, y string, z string")
    plain = {r[0] for r in df.select(link_hash_key(["x", "y", "z"])).collect()}
    token = {r[0] for r in df.select(link_hash_key(["x", "y", "z"], null_token="\u0000")).collect()}
    assert len(plain) == 1 and len(token) == 2


# Claim messages below are made up for the test.
def _claim(cid, ts, amount, event="EVT-1", etype="CLAIM_CREATED", policy="POL-1"):
    parts = [f'"claim_id":"{cid}"' if cid else '"claim_id":null', f'"policy_id":"{policy}"', f'"claim_amount":{amount}',
             f'"event_id":"{event}"', f'"event_type":"{etype}"']
    if ts:
        parts.append(f'"event_timestamp":"{ts}"')
    return "{" + ",".join(parts) + "}"


SAT = SatelliteSpec("sat_claim", "claims", "hub_claim", "claim_hash_key",
                    ("claim_amount", "claim_date", "claim_status", "fraud_flag", "event_type", "event_id"))
HUB = HubSpec("hub_claim", "claims", "claim_id", "claim_hash_key")
LINK = LinkSpec("link_claim_policy", "claims", "hub_claim", "claim_policy_link_hash_key", "claim_id", "claim_hash_key",
                (ForeignKey("policy_id", "policy_hash_key", "hub_policy"),))


def test_satellite_same_key_and_time_keeps_later_message(spark):
    env = envelopes(spark, [
        ("C1", _claim("C1", "2024-01-01T00:00:00", 1.0), 0, 1, at("2024-01-01 00:00:01")),
        ("C1", _claim("C1", "2024-01-01T00:00:00", 2.0), 0, 2, at("2024-01-03 00:00:00")),
        ("C1", _claim("C1", None, 3.0), 0, 3, at("2024-01-04 00:00:00")),
        ("C1", _claim("C1", None, 4.0), 0, 4, at("2024-01-05 00:00:00")),
        ("C0", _claim(None, "2024-01-01T00:00:00", 9.0), 0, 5, at("2024-01-05 00:00:00")),
    ])
    sat = satellite_rows(flatten(env, CLAIMS), SAT, "claim_id", "KAFKA").collect()
    by_time = {r["load_date"]: r["claim_amount"] for r in sat}
    assert by_time == {dt.datetime(2024, 1, 1): 2.0, None: 4.0}


def _store(spark, scratch):
    return TableStore(spark, scratch)


def test_hub_and_link_are_insert_only_and_keep_first_load_time(spark, scratch):
    store = _store(spark, scratch)
    early = envelopes(spark, [("C1", _claim("C1", "2024-01-01T00:00:00", 1.0), 0, 1, at("2024-01-01 00:00:01"))])
    later = envelopes(spark, [
        ("C1", _claim("C1", "2024-01-01T00:00:00", 1.0), 0, 1, at("2024-01-01 00:00:01")),
        ("C2", _claim("C2", "2024-02-01T00:00:00", 1.0, policy="POL-2"), 0, 2, at("2024-02-01 00:00:01")),
        ("C1", _claim("C1", "2024-02-01T00:00:00", 1.0, policy="POL-3"), 0, 3, at("2024-02-01 00:00:02")),
    ])
    r1 = load_hub(store, flatten(early, CLAIMS), HUB, utc_timestamp("2024-01-02"), "KAFKA")
    r2 = load_hub(store, flatten(later, CLAIMS), HUB, utc_timestamp("2024-03-01"), "KAFKA")
    r3 = load_hub(store, flatten(later, CLAIMS), HUB, utc_timestamp("2024-04-01"), "KAFKA")
    assert (r1.records_inserted, r2.records_inserted, r3.records_inserted) == (1, 1, 0)
    assert r3.records_skipped == 3
    hub = {r["claim_id"]: r["load_date"] for r in store.read("vault", "hub_claim").collect()}
    assert hub == {"C1": dt.datetime(2024, 1, 2), "C2": dt.datetime(2024, 3, 1)}
    load_link(store, flatten(early, CLAIMS), LINK, utc_timestamp("2024-01-02"), "KAFKA")
    r = load_link(store, flatten(later, CLAIMS), LINK, utc_timestamp("2024-03-01"), "KAFKA")
    assert r.records_inserted == 2 and store.read("vault", "link_claim_policy").count() == 3


def test_satellite_upsert_counts(spark, scratch):
    store = _store(spark, scratch)
    first = envelopes(spark, [
        ("C1", _claim("C1", "2024-01-01T00:00:00", 1.0), 0, 1, at("2024-01-01 00:00:01")),
        ("C1", _claim("C1", None, 5.0), 0, 2, at("2024-01-01 00:00:02")),
    ])
    second = envelopes(spark, [
        ("C1", _claim("C1", "2024-01-01T00:00:00", 1.0), 0, 1, at("2024-01-01 00:00:01")),
        ("C1", _claim("C1", None, 5.0), 0, 2, at("2024-01-01 00:00:02")),
        ("C1", _claim("C1", "2024-01-01T00:00:00", 1.5), 0, 3, at("2024-01-02 00:00:00")),
        ("C1", _claim("C1", "2024-01-05T00:00:00", 1.5, etype="CLAIM_DELETED"), 0, 4, at("2024-01-05 00:00:01")),
        ("CX", _claim(None, "2024-01-05T00:00:00", 1.5), 0, 5, at("2024-01-05 00:00:01")),
    ])
    r1 = load_satellite(store, flatten(first, CLAIMS), SAT, "claim_id", "KAFKA", 1)
    r2 = load_satellite(store, flatten(second, CLAIMS), SAT, "claim_id", "KAFKA", 2)
    r3 = load_satellite(store, flatten(second, CLAIMS), SAT, "claim_id", "KAFKA", 3)
    assert (r1.records_inserted, r1.records_updated) == (2, 0)
    assert (r2.records_in, r2.records_inserted, r2.records_updated, r2.records_skipped) == (5, 1, 1, 3)
    assert (r3.records_inserted, r3.records_updated, r3.records_skipped) == (0, 0, 5)
    sat = {r["load_date"]: (r["claim_amount"], r["event_type"]) for r in read_satellite(store, SAT).collect()}
    assert sat == {dt.datetime(2024, 1, 1): (1.5, "CLAIM_CREATED"), None: (5.0, "CLAIM_CREATED"),
                   dt.datetime(2024, 1, 5): (1.5, "CLAIM_DELETED")}


@pytest.mark.parametrize("narrow", [False, True])
def test_sliced_loads_in_arrival_order_equal_one_load(spark, sf001, scratch, narrow):
    model = _model(spark, sf001)
    feed = read_feed(spark, sf001, "claims")
    spec = model.topic("claims")
    once = TableStore(spark, scratch + "/once")
    load_topic(once, flatten(feed, spec), model, "claims", utc_timestamp(LOAD), 1)
    sliced = TableStore(spark, scratch + "/sliced")
    cut = utc_timestamp("2024-03-01")
    for i, part in enumerate([feed.where(F.col("timestamp") < cut), feed.where(F.col("timestamp") >= cut)]):
        load_topic(sliced, flatten(part, spec), model, "claims", utc_timestamp(LOAD), 10 + i, narrow=narrow)
    sat = model.satellite("sat_claim")
    a, b = read_satellite(once, sat), read_satellite(sliced, sat)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for t in ("hub_claim", "link_claim_policy"):
        assert once.read("vault", t).drop("load_date").exceptAll(sliced.read("vault", t).drop("load_date")).count() == 0
    again = load_topic(once, flatten(feed, spec), model, "claims", utc_timestamp(LOAD), 2)
    assert all(r.records_inserted == 0 and r.records_updated == 0 for r in again)


def test_model_rejects_satellite_without_hub(spark, sf001):
    model = _model(spark, sf001)
    broken = VaultModel(model.topics, tuple(h for h in model.hubs if h.table != "hub_claim"), model.satellites, ())
    with pytest.raises(ValueError):
        broken.validate()


def test_link_collisions_keep_smallest_foreign_keys_null_first(spark):
    link = LinkSpec("l", "policies", "hub_policy", "lk", "p", "ph",
                    (ForeignKey("c", "ch", "hub_customer"), ForeignKey("a", "ah", "hub_agent")))
    df = spark.createDataFrame([("P", "X", None), ("P", None, "X"), ("P||X", None, None), ("Q", "C", "A")], "p string, c string, a string")
    got = {r["lk"]: (r["ph"], r["ch"], r["ah"]) for r in link_rows(df, link, utc_timestamp(LOAD), "KAFKA").collect()}
    rows = [{"p": p, "c": c, "a": a} for p, c, a in [("P", "X", None), ("P", None, "X"), ("P||X", None, None), ("Q", "C", "A")]]
    assert got == brute.link(rows, "p", ["c", "a"])
    assert got[brute.md5("P||X")] == (brute.md5("P||X"), None, None)
