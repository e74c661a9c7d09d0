"""Session helpers: recommended settings, timestamps as exact instants, work folders."""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for.  UTC keeps rendered times stable; AQE
# re-plans joins on measured sizes and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextlib.contextmanager
def conf_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a SQL conf while a plan is being built."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def parse_utc(text: str | _dt.datetime) -> _dt.datetime:
    """Read ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]`` as a UTC instant."""
    if isinstance(text, _dt.datetime):
        value = text
    else:
        value = _dt.datetime.fromisoformat(str(text).replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def utc_micros(text: str | _dt.datetime) -> int:
    value = parse_utc(text)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    delta = value - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp(text: str | _dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(utc_micros(text)))


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    Only a single-machine (``local``) session without the setting gets a fresh
    scratch folder of its own; on a cluster the setting is required, since a
    machine-local folder would not be seen by other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        import tempfile

        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`work_root` for one run of ``job``."""
    return f"{work_root(spark)}/streamvault/{job}-{uuid.uuid4().hex[:12]}"
