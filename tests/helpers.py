import datetime as dt
import json

from pyspark.sql import functions as F

from streamvault.model import FieldSpec, TopicSpec
from streamvault.operators.flatten import ENVELOPE_SCHEMA

UTC = dt.timezone.utc


def envelopes(spark, rows, topic="claims"):
    """Envelope rows from (key, value, partition, offset, arrival) tuples; str values are UTF-8 encoded."""
    data = []
    for key, value, partition, offset, arrival in rows:
        k = key.encode("utf-8") if isinstance(key, str) else key
        v = value.encode("utf-8") if isinstance(value, str) else value
        data.append((k, v, topic, partition, offset, arrival, 0))
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


CLAIMS = TopicSpec(
    "claims",
    (
        FieldSpec("claim_id", "string", "business_key"),
        FieldSpec("policy_id", "string", "foreign_key"),
        FieldSpec("claim_amount", "double"),
        FieldSpec("claim_date", "date"),
        FieldSpec("claim_status", "string"),
        FieldSpec("fraud_flag", "boolean"),
        FieldSpec("event_id", "string", "event"),
        FieldSpec("event_timestamp", "timestamp", "event"),
        FieldSpec("event_type", "string", "event"),
    ),
)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def col_set(df, c):
    return {r[0] for r in df.select(F.col(c)).collect()}


def claim_event(**changes):
    """A claim payload made up for the tests."""
    event = {"event_type": "CLAIM_OPENED", "event_id": "made-up-71", "event_timestamp": "2024-02-05T08:09:10", "claim_id": "claim/é7", "policy_id": "policy/3"}
    return json.dumps(event | {"claim_amount": 312.75, "claim_date": "2024-01-31", "claim_status": "HELD", "fraud_flag": False} | changes)
