import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamvault.model import FieldSpec, TopicSpec, topics_from_fields
from streamvault.operators.flatten import LINEAGE_COLUMNS, flatten, flatten_with_rescue
from streamvault.sources.feeds import read_feed, read_table
from tests import brute
from tests.helpers import CLAIMS, at, claim_event, envelopes

TOPICS = ["agents", "customers", "policies", "claims", "booking_line", "risk_assessment"]


def _fields(folder, topic):
    pf = pd.read_parquet(f"{folder}/payload_fields.parquet")
    pf = pf[pf.topic == topic].sort_values("position")
    return list(zip(pf.field_name, pf.field_type))


def _topic(spark, folder, topic):
    return {t.name: t for t in topics_from_fields(read_table(spark, folder, "payload_fields"))}[topic]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    return v


@pytest.mark.parametrize("topic", TOPICS)
def test_flatten_matches_brute_force(spark, sf001, topic):
    spec = _topic(spark, sf001, topic)
    got = flatten(read_feed(spark, sf001, topic), spec).collect()
    fields = _fields(sf001, topic)
    want = brute.flatten(pd.read_parquet(f"{sf001}/feed_{topic}.parquet"), fields)
    cols = [*LINEAGE_COLUMNS, *[f for f, _ in fields]]
    g = sorted((tuple(_norm(r[c]) for c in cols) for r in got), key=repr)
    w = sorted((tuple(_norm(r[c]) for c in cols) for r in want), key=repr)
    assert len(g) == len(w)
    assert g == w


@pytest.mark.parametrize("topic", ["customers", "claims", "booking_line"])
def test_flatten_odd_tables(spark, odd, topic):
    spec = _topic(spark, odd, topic)
    got = flatten(read_feed(spark, odd, topic), spec).collect()
    fields = _fields(odd, topic)
    want = brute.flatten(pd.read_parquet(f"{odd}/feed_{topic}.parquet"), fields)
    cols = [*LINEAGE_COLUMNS, *[f for f, _ in fields]]
    assert sorted((tuple(_norm(r[c]) for c in cols) for r in got), key=repr) == sorted(
        (tuple(_norm(r[c]) for c in cols) for r in want), key=repr
    )


# The payloads below are made up for the test, the broken ones too.

def _edge_rows(spark):
    t = at("2024-03-01 10:00:01")
    return envelopes(
        spark,
        [
            ("CLM-001", claim_event(claim_id="CLM-001", claim_amount=4200.0, claim_date="2023-11-18", event_timestamp="2023-11-20T16:45:30"), 0, 1, t),
            ("CLM-002", "{bad", 0, 2, t),
            ("CLM-003", '[{"claim_id":"CLM-003"}]', 0, 3, t),
            ("CLM-004", "", 0, 4, t),
            ("CLM-005", None, 0, 5, t),
            ("CLM-006", '{"claim_id":"CLM-006","claim_amount":"3.5","claim_status":"OPEN"}', 0, 6, t),
            ("CLM-007", '{"claim_id":"CLM-007","adjuster_notes":"long text","n":{"a":1}}', 0, 7, t),
            ("CLM-008", '{"claim_id":"CLM-X","claim_id":"CLM-008"}', 0, 8, t),
            ("CLM-009", '{"claim_id":"Ren\\u00e9e","claim_status":"Renée"}', 0, 9, t),
            (b"CLM-\xff10", b'{"claim_id":"Ren\xe9e"}', 0, 10, t),
            ("CLM-011", '{"claim_id":"CLM-011","event_timestamp":"2024-03-01 11:00:00.5+01:00","claim_date":"2024-02-30"}', 0, 11, t),
            ("CLM-012", '{"claim_id":"CLM-012","event_timestamp":"01/03/2024 10:00","claim_date":"01.03.2024","claim_amount":"NaN"}', 0, 12, t),
            ("CLM-013", '{"claim_id":"CLM-013","event_timestamp":"2024-03-01T10:00:00Z","claim_amount":1.2345678E7,"fraud_flag":"true"}', 0, 13, t),
            ("CLM-014", '{"claim_id":null,"policy_id":" pol-1 "}', 0, 14, t),
        ],
    )


def test_flatten_edge_cases(spark):
    out = {r["offset"]: r for r in flatten_with_rescue(spark, _edge_rows(spark), CLAIMS).collect()}
    good = out[1]
    assert good["claim_id"] == "CLM-001" and good["claim_amount"] == 4200.0
    assert good["claim_date"] == dt.date(2023, 11, 18)
    assert good["event_timestamp"] == dt.datetime(2023, 11, 20, 16, 45, 30)
    assert good["_corrupt_record"] is None and good["_rescued_data"] is None
    for off in (2, 3):
        assert all(out[off][f] is None for f in CLAIMS.field_names)
        assert out[off]["_corrupt_record"] == out[off]["raw_json"]
    for off in (4, 5):
        assert all(out[off][f] is None for f in CLAIMS.field_names)
        assert out[off]["_corrupt_record"] is None
    assert out[6]["claim_amount"] is None and out[6]["claim_status"] == "OPEN"
    assert out[6]["_corrupt_record"] is not None
    assert out[7]["_rescued_data"] == {"adjuster_notes": "long text", "n": '{"a":1}'}
    assert out[7]["_corrupt_record"] is None
    assert out[8]["claim_id"] == "CLM-008"
    assert out[9]["claim_id"] == "Renée" == out[9]["claim_status"]
    assert out[10]["key"] == "CLM-�10" and out[10]["claim_id"] == "Ren�e"
    assert out[11]["event_timestamp"] == dt.datetime(2024, 3, 1, 10, 0, 0, 500000)
    assert out[11]["claim_date"] is None
    assert out[12]["event_timestamp"] is None and out[12]["claim_date"] is None and out[12]["claim_amount"] is None
    assert out[13]["claim_amount"] == 12345678.0 and out[13]["fraud_flag"] is None
    assert out[13]["event_timestamp"] == dt.datetime(2024, 3, 1, 10, 0)
    assert out[14]["claim_id"] is None and out[14]["policy_id"] == " pol-1 "


def test_rescue_minus_extras_is_flatten(spark, sf001):
    spec = _topic(spark, sf001, "claims")
    feed = read_feed(spark, sf001, "claims")
    plain = flatten(feed, spec)
    rescued = flatten_with_rescue(spark, feed, spec).drop("_corrupt_record", "_rescued_data")
    assert plain.exceptAll(rescued).count() == 0 and rescued.exceptAll(plain).count() == 0
    notes = flatten_with_rescue(spark, feed, spec).where(F.col("_rescued_data").isNotNull())
    keys = {k for r in notes.select(F.map_keys("_rescued_data").alias("k")).collect() for k in r["k"]}
    assert keys <= {"adjuster_notes"}


def test_field_named_like_lineage_is_rejected(spark):
    bad = TopicSpec("t", (FieldSpec("offset", "string", "business_key"),))
    with pytest.raises(ValueError):
        flatten(_edge_rows(spark), bad)


def test_flatten_keeps_every_row(spark, sf001):
    spec = _topic(spark, sf001, "booking_line")
    feed = read_feed(spark, sf001, "booking_line")
    assert flatten(feed, spec).count() == feed.count()


def test_spread_keeps_rows_and_splits_small_inputs(spark, sf001):
    from streamvault.operators.flatten import spread

    feed = read_feed(spark, sf001, "claims")
    wide = spread(feed, 8)
    assert wide.rdd.getNumPartitions() >= 8
    assert wide.exceptAll(feed).count() == 0 and feed.exceptAll(wide).count() == 0
    assert spread(feed, None) is feed


def test_time_forms(spark):
    """A ``T`` or one space between date and time, and nothing else."""
    read = ["2024-01-02 03:04:05", "2024-01-02T03:04:05", "2024-01-02T03:04:05.000Z", "2024-01-02 04:04:05+01:00"]
    unread = ["2024-01-0203:04:05", "2024-01-02 T03:04:05", "2024-01-02T 03:04:05", "2024-01-02", "02/01/2024 03:04", "2024-13-02 03:04:05", "soon", ""]
    rows = [("k", claim_event(event_timestamp=t), 0, i, at("2024-03-01 10:00:01")) for i, t in enumerate(read + unread)]
    found = [r[0] for r in flatten(envelopes(spark, rows), CLAIMS).orderBy("offset").select("event_timestamp").collect()]
    assert found == [dt.datetime(2024, 1, 2, 3, 4, 5)] * len(read) + [None] * len(unread)
