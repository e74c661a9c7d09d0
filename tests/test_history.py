import datetime as dt
import random


from streamvault.operators.history import late_versions
from streamvault.plans import policy_jobs as jobs


def _brute(rows):
    out = set()
    by_key = {}
    for k, t, a in rows:
        by_key.setdefault(k, []).append((t, a))
    for k, vs in by_key.items():
        for t, a in vs:
            if t is None:
                continue
            if any(t2 is not None and t2 > t and a2 < a for t2, a2 in vs):
                out.add((k, t, a))
    return out


def test_late_versions_on_a_hot_entity(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    # One made-up entity with a long history and a few small ones.
    for i in range(600):
        t = base + dt.timedelta(hours=i)
        rows.append(("hot", t, t + dt.timedelta(hours=rng.choice([0, 0, 1, 30, 200]))))
    for k in ("a", "b", "c"):
        for i in range(5):
            t = base + dt.timedelta(days=i)
            rows.append((k, t, t + dt.timedelta(days=rng.choice([0, 3]))))
    rows.append(("a", None, base))
    df = spark.createDataFrame(rows, "k string, load_date timestamp, arrived_at timestamp")
    got = {tuple(r) for r in late_versions(df, "k", partitions=16).collect()}
    assert got == _brute(rows)
    assert len(got) > 0


def test_late_event_history_laws(spark, sf001):
    late = jobs.late_event_history(spark, sf001).collect()
    assert late
    assert all(r["load_date"] < r["current_load_date"] for r in late)
