"""Audit tables: what each load read and wrote, how each quality rule came out, and schema changes.

Every row carries the id and the name of the job run that wrote it, so the loads, rule
results and schema changes of one run can be read together.  A run gathers its rows and
appends them once per table.  A failed audit write is reported and does not fail the load.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from streamvault.sources.tables import TableStore

AUDIT = "audit"
LOADS, CHECKS, CHANGES = "pipeline_runs", "dq_checks", "schema_changes"
RUN = "run_id string, job string"
SCHEMAS = {
    # The counts reconcile (in = inserted + updated + skipped); the times are those of the load itself.
    LOADS: f"{RUN}, layer string, topic string, entity string, status string, records_in bigint, records_inserted bigint, "
    "records_updated bigint, records_skipped bigint, error string, started_at timestamp, ended_at timestamp, seconds double",
    # Limits and values are text, so that rules of any kind share the table.
    CHECKS: f"{RUN}, layer string, topic string, table_name string, column_name string, check_type string, severity string, "
    "threshold string, actual string, passed boolean, checked_at timestamp",
    CHANGES: f"{RUN}, topic string, change_type string, field_name string, old_type string, new_type string, detected_at timestamp",
}
ERROR_LENGTH = 2_000
log = logging.getLogger("streamvault.audit")


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class AuditLog:
    store: TableStore
    job: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    loads: list[tuple] = field(default_factory=list)
    checks: list[tuple] = field(default_factory=list)
    changes: list[DataFrame] = field(default_factory=list)

    def load(self, layer: str, topic: str | None, entity: str | None, status: str, started_at: dt.datetime, records_in: int | None = None,
             inserted: int | None = None, updated: int | None = None, error: str | None = None, ended_at: dt.datetime | None = None) -> None:
        """Note one load.  Rows read but neither inserted nor updated count as skipped."""
        ended_at = ended_at or utc_now()
        skipped = None if records_in is None else max(0, records_in - (inserted or 0) - (updated or 0))
        self.loads.append((self.run_id, self.job, layer, topic, entity, status, records_in, inserted, updated, skipped,
                           error[:ERROR_LENGTH] if error else None, started_at, ended_at, (ended_at - started_at).total_seconds()))

    def rule_results(self, results: Iterable[Row | Mapping], layer: str) -> None:
        """Note evaluated rules, one row each, with actual values to 6 places."""
        for result in results:
            r = result.asDict() if isinstance(result, Row) else result
            self.checks.append((self.run_id, self.job, layer, r.get("topic"), r["table_name"], r.get("column_name"), r.get("check_type", "referential_integrity"),
                                r["severity"], repr(float(r["threshold"])), repr(round(float(r["actual"]), 6)), r["passed"], utc_now()))

    def schema_changes(self, findings: DataFrame) -> None:
        run = F.lit(self.run_id).alias("run_id"), F.lit(self.job).alias("job")
        self.changes.append(findings.select(*run, "topic", "change_type", "field_name", "old_type", "new_type", F.current_timestamp().alias("detected_at")))

    def flush(self, spark: SparkSession) -> None:
        """Append the noted rows, one append per table, side by side; errors are logged, never raised."""
        writes = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ((LOADS, self.loads), (CHECKS, self.checks)) if rows}
        for found in self.changes:
            writes[CHANGES] = writes[CHANGES].unionByName(found) if CHANGES in writes else found
        self.loads, self.checks, self.changes = [], [], []
        self._append(writes)

    def ensure_tables(self, spark: SparkSession) -> None:
        """Create the audit tables that are missing."""
        self._append({name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items() if not self.store.exists(AUDIT, name)})

    def _append(self, tables: Mapping[str, DataFrame]) -> None:
        if not tables:
            return
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for name, write in [(n, pool.submit(self.store.append, df, AUDIT, n)) for n, df in tables.items()]:
                try:
                    write.result()
                except Exception as exc:
                    log.warning("writing %s failed: %s", name, exc)
