"""Jobs over feeds that are stored as folders of several files."""

import os

import pytest

from streamvault.plans import alert_jobs, policy_jobs
from streamvault.plans.policy_model import TOPIC_ORDER

ROWS_OF = {  # jobs that return a row for every message of these topics
    "flatten_agents": ["agents"],
    "flatten_booking_line": ["booking_line"],
    "flatten_claims": ["claims"],
    "flatten_customers": ["customers"],
    "flatten_policies": ["policies"],
    "flatten_risk_assessment": ["risk_assessment"],
    "rescue_all_topics": TOPIC_ORDER,
    "rescue_records": ["claims"],
}
JOBS = [
    *ROWS_OF,
    "dq_flatten_checks",
    "audit_pipeline_runs",
    "claim_burst_alerts",
    "end_to_end_refresh",
    "flatten_stage_job",
    "gold_stage_job",
    "late_message_alerts",
    "new_field_backfill",
    "load_reconciliation",
    "new_topic_onboarding",
    "vault_stage_job",
]


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    top = tmp_path_factory.mktemp("folders")
    for name in os.listdir(sf0001):
        if name.startswith("feed_"):
            spark.read.parquet(f"{sf0001}/{name}").repartition(3).write.parquet(f"{top}/{name}")
        else:
            os.symlink(f"{sf0001}/{name}", top / name)
    return str(top)


@pytest.mark.parametrize("job", JOBS)
def test_job_reads_every_file(spark, folders, job):
    found = getattr(policy_jobs, job, None) or getattr(alert_jobs, job)
    rows = found(spark, folders).collect()
    assert rows
    if job in ROWS_OF:
        assert len(rows) == sum(policy_jobs.read_feed(spark, folders, t).count() for t in ROWS_OF[job])
    if job in ("audit_pipeline_runs", "flatten_stage_job", "vault_stage_job"):
        assert {r["status"] for r in rows} == {"SUCCESS"}
