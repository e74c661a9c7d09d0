"""Surrogate keys and fingerprints as built-in column expressions.

A hash key is the lower-case hex MD5 of a business key's UTF-8 text, with no
trimming or case folding; a NULL key stays NULL.  Link keys and ``hash_diff``
join their parts with ``||`` and skip NULL parts, so ``(a, NULL, b)`` and
``(NULL, a, b)`` hash alike unless a ``null_token`` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEP = "||"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_form(c: str | Column, dtype: T.DataType) -> Column:
    """Text of a value as hashed.

    Doubles use the shortest form with a fraction (``4200.0``; exponent form from
    1e7 up and below 1e-3), dates ``yyyy-MM-dd``, booleans ``true``/``false`` and
    instants ``yyyy-MM-dd HH:mm:ss[.ffffff]`` in UTC with trailing zeros of the
    fraction dropped, whatever the session time zone.
    """
    col = _col(c)
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.TimestampType):
        wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))
        return wall.cast("string")
    return col.cast("string")


def hash_key(c: str | Column) -> Column:
    """MD5 hash key of one business key; NULL stays NULL."""
    return F.md5(_col(c).cast("string"))


def _parts(cols: Sequence[Column], null_token: str | None) -> list[Column]:
    if null_token is None:
        return list(cols)
    return [F.coalesce(c, F.lit(null_token)) for c in cols]


def link_hash_key(keys: Sequence[str | Column], null_token: str | None = None) -> Column:
    """MD5 of the own key then the foreign keys, joined by ``||``."""
    cols = [_col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(SEP, *_parts(cols, null_token)))


def hash_diff(
    columns: Sequence[tuple[str | Column, T.DataType]], null_token: str | None = None
) -> Column:
    """MD5 fingerprint of attribute values in declared order."""
    cols = [text_form(c, t) for c, t in columns]
    return F.md5(F.concat_ws(SEP, *_parts(cols, null_token)))
