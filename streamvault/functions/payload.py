"""Typed parsing of JSON payloads with Spark's own JSON reader.

Rules: a NULL, empty, malformed or non-object payload gives every field NULL;
a field whose JSON value does not fit its declared type is NULL alone
(numbers sent as text, ``NaN`` text, dates not ``yyyy-MM-dd`` or impossible,
unreadable times); absent and null fields are NULL.  Times accept ``T`` or a
space, an optional fraction and an optional zone offset, and are read as UTC
when they carry no offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "[yyyy-MM-dd HH:mm:ss][yyyy-MM-dd'T'HH:mm:ss][.SSSSSSSSS][XXX]",
    "enableDateTimeParsingFallback": "false",
    "timeZone": "UTC",
    "allowNonNumericNumbers": "false",
}

CORRUPT_COLUMN = "_corrupt_record"


def utf8_text(c: str | Column) -> Column:
    """Binary (or text) as UTF-8 text; invalid byte sequences become U+FFFD."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def parse_payload(raw: Column, schema: T.StructType, keep_corrupt: bool = False) -> Column:
    """Parse ``raw`` into a struct of ``schema``.

    With ``keep_corrupt`` the struct gains ``_corrupt_record``: the raw text when
    the payload is non-empty but not an object, or any declared field is mistyped.
    """
    options = dict(JSON_OPTIONS)
    if keep_corrupt:
        schema = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
        options["columnNameOfCorruptRecord"] = CORRUPT_COLUMN
    return F.from_json(raw, schema, options)
