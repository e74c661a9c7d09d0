import datetime as dt
import json
from collections import defaultdict

import pandas as pd
import pytest

from streamvault.operators.profile import schema_drift
from streamvault.plans import policy_jobs as jobs
from streamvault.session import utc_timestamp
from tests.helpers import at, envelopes

TOPICS = ["agents", "customers", "policies", "claims", "booking_line", "risk_assessment"]


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def _brute_profile(folder, since=None):
    out = defaultdict(lambda: [0, None, None])
    for t in TOPICS:
        feed = pd.read_parquet(f"{folder}/feed_{t}.parquet")
        for r in feed.itertuples(index=False):
            ts = r.timestamp.tz_convert(None).to_pydatetime()
            if since is not None and ts < since:
                continue
            if r.value is None or len(r.value) == 0:
                continue
            try:
                obj = json.loads(bytes(r.value).decode("utf-8", "replace"))
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            for k, v in obj.items():
                cell = out[(r.topic, k, _kind(v))]
                cell[0] += 1
                cell[1] = ts if cell[1] is None else min(cell[1], ts)
                cell[2] = ts if cell[2] is None else max(cell[2], ts)
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_payload_profile_matches_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in jobs.payload_profile(spark, folder).collect()}
    assert got == _brute_profile(folder)


def test_schema_drift_on_feeds(spark, sf001):
    got = {(r["topic"], r["field_name"]): (r["change_type"], r["old_type"], r["new_type"]) for r in jobs.schema_drift(spark, sf001).collect()}
    assert got[("customers", "phone")] == ("FIELD_REMOVED", "string", None)
    assert got[("customers", "loyalty_tier")] == ("FIELD_ADDED", None, "string")
    assert got[("risk_assessment", "risk_score")] == ("TYPE_CHANGED", "number", "string")
    prof = _brute_profile(sf001, dt.datetime(2024, 10, 1))
    declared = pd.read_parquet(f"{sf001}/payload_fields.parquet")
    cls = {"string": "string", "date": "string", "timestamp": "string", "int": "number", "double": "number", "boolean": "boolean"}
    want = {}
    topics = {k[0] for k in prof}
    for t in topics:
        seen = defaultdict(dict)
        for (tt, f, kind), (n, _, _) in prof.items():
            if tt == t:
                seen[f][kind] = n
        dec = {r.field_name: cls[r.field_type] for r in declared[declared.topic == t].itertuples()}
        for f, kinds in seen.items():
            nn = {k: n for k, n in kinds.items() if k != "null"}
            obs = min(nn, key=lambda k: (-nn[k], k)) if nn else None
            if f not in dec and obs is not None:
                want[(t, f)] = ("FIELD_ADDED", None, obs)
            elif f in dec and obs is not None and obs != dec[f]:
                want[(t, f)] = ("TYPE_CHANGED", dec[f], obs)
        for f, c in dec.items():
            if f not in seen:
                want[(t, f)] = ("FIELD_REMOVED", c, None)
    assert got == want


def test_drift_ignores_null_only_and_quiet_topics(spark):
    fields = spark.createDataFrame([("claims", "a", "string"), ("claims", "b", "int"), ("agents", "x", "string")],
                                   "topic string, field_name string, field_type string")
    # Payloads made up for the test.
    env = envelopes(spark, [
        ("k", '{"a":"x","b":null,"c":null}', 0, 1, at("2024-11-01 00:00:00")),
        ("k", '{"a":1,"a":"y"}', 0, 2, at("2024-11-02 00:00:00")),
        ("k", '{"zz":1}', 0, 3, at("2023-01-01 00:00:00")),
    ])
    out = {(r["field_name"], r["change_type"]) for r in schema_drift(spark, env, fields, utc_timestamp("2024-10-01")).collect()}
    assert out == set()
