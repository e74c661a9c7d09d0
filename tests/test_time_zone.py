"""Results must not depend on the session time zone."""

from streamvault.plans import policy_jobs as jobs
from streamvault.plans.keyed_tables import user_event_satellite


def _collect(spark, folder):
    sat = sorted(tuple(r) for r in jobs.sat_booking(spark, folder).select("booking_hash_key", "hash_diff", "load_date").collect())
    flat = sorted(str(r) for r in jobs.flat_batch(jobs.context(spark, folder, "tz"), folder, "claims").collect())
    users = sorted(tuple(r) for r in user_event_satellite(spark, folder).select("hash_diff", "load_date").collect())
    master = sorted(tuple(r) for r in jobs.register_versions(jobs.read_table(spark, folder, "agent_roster")).select("hash_diff", "load_date").collect())
    return sat, flat, users, master


def test_results_ignore_session_time_zone(spark, sf0001):
    utc = _collect(spark, sf0001)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _collect(spark, sf0001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
