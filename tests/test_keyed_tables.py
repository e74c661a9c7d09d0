import duckdb
import pytest

from streamvault.plans.keyed_tables import (
    ORDER_LINE_LINK_SQL,
    USER_EVENT_SATELLITE_SQL,
    order_line_link,
    user_event_satellite,
)


def _duck(folder, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _same(spark_rows, duck_rows):
    norm = lambda rows: sorted((tuple(str(v) if v is not None else None for v in r) for r in rows), key=repr)
    return norm(spark_rows) == norm(duck_rows)


def test_order_line_link_matches_sql(spark, sf001):
    got = [tuple(r) for r in order_line_link(spark, sf001).collect()]
    want = _duck(sf001, ORDER_LINE_LINK_SQL, ["lineitem"])
    assert len(got) == len(want)
    assert _same([r[:4] + r[5:] for r in got], [r[:4] + r[5:] for r in want])


def test_user_event_satellite_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        got = [tuple(r) for r in user_event_satellite(spark, folder).collect()]
        want = _duck(folder, USER_EVENT_SATELLITE_SQL, ["events"])
        assert _same(got, want)


FEEDS = ["feed_agents", "feed_customers", "feed_policies", "feed_claims", "feed_booking_line", "feed_risk_assessment"]


def test_bronze_landing_matches_sql(spark, sf001):
    from streamvault.plans import policy_jobs as jobs

    got = [tuple(r) for r in jobs.bronze_landing(spark, sf001).collect()]
    assert _same(got, _duck(sf001, jobs.BRONZE_LANDING_SQL, FEEDS))


def test_row_count_max_matches_sql(spark, sf001):
    from streamvault.plans import policy_jobs as jobs

    got = [tuple(r) for r in jobs.dq_row_count_max(spark, sf001).collect()]
    assert _same(got, _duck(sf001, jobs.ROW_COUNT_MAX_SQL, FEEDS))


VAULT_SQL = {
    "hub_agent": ("HUB_AGENT_SQL", "feed_agents"),
    "hub_customer": ("HUB_CUSTOMER_SQL", "feed_customers"),
    "hub_policy": ("HUB_POLICY_SQL", "feed_policies"),
    "hub_claim": ("HUB_CLAIM_SQL", "feed_claims"),
    "hub_booking": ("HUB_BOOKING_SQL", "feed_booking_line"),
    "hub_risk": ("HUB_RISK_SQL", "feed_risk_assessment"),
    "link_claim_policy": ("LINK_CLAIM_POLICY_SQL", "feed_claims"),
    "link_booking_policy": ("LINK_BOOKING_POLICY_SQL", "feed_booking_line"),
    "link_risk_policy": ("LINK_RISK_POLICY_SQL", "feed_risk_assessment"),
    "link_policy_customer_agent": ("LINK_POLICY_CUSTOMER_AGENT_SQL", "feed_policies"),
}


@pytest.mark.parametrize("name", sorted(VAULT_SQL))
def test_vault_tables_match_sql(spark, sf001, name):
    from streamvault.plans import policy_jobs as jobs

    const, feed = VAULT_SQL[name]
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    assert _same(got, _duck(sf001, getattr(jobs, const), [feed]))


def test_order_lines_are_grouped_after_they_are_dealt_out(spark, scratch):
    """Grouping in the tasks that read would need memory for all keys of a file's split."""
    spark.range(50).selectExpr("id % 9 l_orderkey", "id % 7 l_partkey", "id % 2 l_suppkey").write.parquet(f"{scratch}/lineitem.parquet")
    links = order_line_link(spark, scratch)
    assert "Aggregate" not in links._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    assert links.count() == len({(i % 9, i % 7, i % 2) for i in range(50)})
