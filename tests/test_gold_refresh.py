"""Gold refreshed by changes against gold rebuilt in full from the same messages."""

from collections import Counter

import pytest

from streamvault.plans import policy_jobs as jobs
from streamvault.plans.audit import AUDIT, CHECKS, LOADS
from streamvault.plans.gold import GOLD
from streamvault.plans.gold_refresh import refresh_gold

TABLES = ["dim_customer", "dim_agent", "dim_policy", "fact_claims", "fact_policies", "fact_bookings"]


def _rows(ctx):
    return {t: Counter(tuple(r) for r in ctx.store.read(GOLD, t).collect()) for t in TABLES}


@pytest.fixture()
def contexts(monkeypatch):
    """The contexts that jobs make, in order."""
    made, make = [], jobs.context
    monkeypatch.setattr(jobs, "context", lambda *a, **k: made.append(make(*a, **k)) or made[-1])
    return made


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_refresh_ends_in_the_full_rebuild(spark, request, contexts, folder):
    folder = request.getfixturevalue(folder)
    report = {r["table_name"]: tuple(r)[1:] for r in jobs.gold_incremental_refresh(spark, folder).collect()}
    ctx = contexts[-1]
    whole = _rows(jobs.gold_tables(spark, folder, TABLES, "whole"))
    assert _rows(ctx) == whole
    first = jobs.context(spark, folder, "first")
    jobs.rebuild_gold(jobs.load_vault(first, folder, first.topics(), before=jobs.DEFAULT_CUT), TABLES)
    for table, old in _rows(first).items():
        assert report[table] == (whole[table].total(), (old - whole[table]).total(), (whole[table] - old).total())
    assert ctx.store.read(AUDIT, LOADS).where("status = 'SUCCESS'").count() == 2 * len(TABLES)
    assert ctx.store.read(AUDIT, CHECKS).count() == 2 * len(TABLES)
    again = refresh_gold(ctx, ctx.load_seq, ctx.load_time).collect()  # nothing was loaded in between
    assert all((r["removed"], r["added"]) == (0, 0) for r in again) and _rows(ctx) == whole


def test_more_slices_end_in_the_same_tables(spark, sf0001, contexts):
    jobs.gold_incremental_refresh(spark, sf0001, ("2023-09-01 00:00:00", "2024-03-01 00:00:00", "2024-10-01 00:00:00"))
    sliced = _rows(contexts[-1])
    assert sliced == _rows(jobs.gold_tables(spark, sf0001, TABLES, "whole"))
