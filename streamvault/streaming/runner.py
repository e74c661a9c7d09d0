"""Run streaming queries to completion and count what every micro-batch ingested.

Queries run with ``trigger(availableNow=True)``: each drains its backlog in one
or more micro-batches and stops, and the next run resumes from its checkpoint.
A listener sums ``numInputRows`` over *all* micro-batches of a run (a query's
own progress history is capped).  A stream that fails leaves the others running.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


@dataclass
class StreamRun:
    name: str
    status: str = "SUCCESS"
    records_in: int | None = 0
    batches: int = 0
    error_message: str | None = None
    metrics: dict = field(default_factory=dict)
    started_at: dt.datetime | None = None
    ended_at: dt.datetime | None = None


class BatchCounter(StreamingQueryListener):
    """Sums input rows and non-empty micro-batches per streaming run."""

    def __init__(self) -> None:
        self._lock = threading.Condition()
        self.rows: dict[str, int] = {}
        self.batches: dict[str, int] = {}
        self.metrics: dict[str, dict[str, dict[str, int]]] = {}
        self.done: dict[str, dt.datetime] = {}

    def onQueryStarted(self, event) -> None:
        return None

    def onQueryProgress(self, event) -> None:
        p = event.progress
        run = str(p.runId)
        n = int(p.numInputRows or 0)
        observed = getattr(p, "observedMetrics", None) or {}
        with self._lock:
            self.rows[run] = self.rows.get(run, 0) + n
            if n > 0:
                self.batches[run] = self.batches.get(run, 0) + 1
            sums = self.metrics.setdefault(run, {})
            for name, row in observed.items():
                values = row.asDict() if hasattr(row, "asDict") else dict(row)
                into = sums.setdefault(name, {})
                for k, v in values.items():
                    into[k] = into.get(k, 0) + int(v or 0)

    def onQueryIdle(self, event) -> None:
        return None

    def onQueryTerminated(self, event) -> None:
        with self._lock:
            self.done[str(event.runId)] = dt.datetime.now(dt.timezone.utc)
            self._lock.notify_all()

    def wait(self, run_id: str, timeout: float = 600.0) -> bool:
        deadline = time.monotonic() + timeout
        with self._lock:
            while run_id not in self.done:
                left = deadline - time.monotonic()
                if left <= 0:
                    return False
                self._lock.wait(left)
            return True


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, Callable[[], DataStreamWriter]],
    timeout: float | None = None,
) -> dict[str, StreamRun]:
    """Start every writer at once (each with an available-now trigger), wait for all
    and return per-stream counts.  A stream counts as failed, and resumes from its
    checkpoint next time, also if it outlasts ``timeout`` seconds or its counts stay incomplete."""
    counter = BatchCounter()
    spark.streams.addListener(counter)
    queries: dict[str, StreamingQuery] = {}
    started: dict[str, dt.datetime] = {}
    results: dict[str, StreamRun] = {}
    try:
        for name, make in writers.items():
            started[name] = dt.datetime.now(dt.timezone.utc)
            try:
                queries[name] = make().trigger(availableNow=True).queryName(f"{name}_{int(time.time() * 1000)}").start()
            except Exception as exc:
                results[name] = StreamRun(name, "FAILED", None, 0, str(exc)[:2000])
        for name, query in queries.items():
            error = None
            try:
                query.awaitTermination(timeout) if timeout else query.awaitTermination()
                if query.isActive:
                    query.stop()
                    error = f"stopped after {timeout} s without draining its backlog"
            except Exception as exc:
                error = str(exc)
            waited_until, run_id = dt.datetime.now(dt.timezone.utc), str(query.runId)
            if error is None and not counter.wait(run_id):
                error = "drained, but its row counts did not arrive"
            if error is None:
                results[name] = StreamRun(name, "SUCCESS", counter.rows.get(run_id, 0), counter.batches.get(run_id, 0), metrics=counter.metrics.get(run_id, {}))
            else:
                results[name] = StreamRun(name, "FAILED", None, 0, error[:2000])
            results[name].ended_at = counter.done.get(run_id, waited_until)
        for name, result in results.items():
            result.started_at = started[name]
    finally:
        spark.streams.removeListener(counter)
    return results
