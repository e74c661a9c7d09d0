"""Plain-Python restatements of the typing, hashing and vault rules, used as oracles.

They work row by row on pandas frames read straight from parquet, sharing no
code with the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import pandas as pd

TS_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")
DATE_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")


def text(b):
    if b is None:
        return None
    return bytes(b).decode("utf-8", "replace")


def payload(raw):
    if raw is None or raw == "":
        return None
    try:
        obj = json.loads(raw, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def typed(value, ftype):
    if value is None:
        return None
    if ftype == "string":
        return value if isinstance(value, str) else None
    if ftype == "double":
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return float(value)
    if ftype == "int":
        if isinstance(value, bool) or not isinstance(value, int) or not (-(2**31) <= value < 2**31):
            return None
        return value
    if ftype == "boolean":
        return value if isinstance(value, bool) else None
    if ftype == "date":
        if not isinstance(value, str) or not DATE_RE.match(value):
            return None
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return None
    if ftype == "timestamp":
        if not isinstance(value, str):
            return None
        m = TS_RE.match(value)
        if not m:
            return None
        y, mo, d, h, mi, s, frac, zone = m.groups()
        micros = int((frac or ".0")[1:].ljust(6, "0")[:6])
        try:
            t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
        except ValueError:
            return None
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return t
    raise ValueError(ftype)


def flatten(feed: pd.DataFrame, fields: list[tuple[str, str]]) -> list[dict]:
    out = []
    for r in feed.itertuples(index=False):
        raw = text(r.value)
        obj = payload(raw)
        row = {
            "key": text(r.key),
            "raw_json": raw,
            "topic": r.topic,
            "partition": int(r.partition),
            "offset": int(r.offset),
            "kafka_timestamp": r.timestamp.tz_convert(None).to_pydatetime(),
        }
        for name, ftype in fields:
            row[name] = typed(obj.get(name), ftype) if obj is not None else None
        out.append(row)
    return out


def java_double(x: float) -> str:
    """Java's ``Double.toString`` (shortest digits, exponent form outside [1e-3, 1e7))."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    a = abs(x)
    if 1e-3 <= a < 1e7:
        s = repr(x)
        if "e" in s or "E" in s:
            s = format(x, "f")
        return s if "." in s else s + ".0"
    mant, e = _shortest_sci(a)
    return ("-" if x < 0 else "") + mant + "E" + str(e)


def _shortest_sci(a: float) -> tuple[str, int]:
    r = repr(a)
    if "e" in r:
        m, e = r.split("e")
        e = int(e)
    else:
        m, e = r, 0
    if "." in m:
        ip, fp = m.split(".")
    else:
        ip, fp = m, ""
    digits = (ip + fp).lstrip("0")
    lead_zeros = len(ip + fp) - len((ip + fp).lstrip("0"))
    exp = e + len(ip) - 1 - lead_zeros
    digits = digits.rstrip("0") or "0"
    mant = digits[0] + "." + (digits[1:] or "0")
    return mant, exp


def text_form(v, ftype):
    if v is None:
        return None
    if ftype == "double":
        return java_double(v)
    if ftype == "boolean":
        return "true" if v else "false"
    if ftype == "date":
        return v.isoformat()
    if ftype == "timestamp":
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    return str(v)


def md5(s):
    return None if s is None else hashlib.md5(s.encode("utf-8")).hexdigest()


def concat_hash(parts):
    return md5("||".join(p for p in parts if p is not None))


def hub(rows, bk):
    keys = {r[bk] for r in rows if r[bk] is not None}
    return {md5(k): k for k in keys}


def link(rows, own, fks):
    best = {}
    for r in rows:
        if r[own] is None:
            continue
        h = concat_hash([r[own], *[r[f] for f in fks]])
        cand = (tuple((0, "") if md5(r[f]) is None else (1, md5(r[f])) for f in fks), md5(r[own]))
        if h not in best or cand < best[h]:
            best[h] = cand
    return {h: (c[1], *[None if x[0] == 0 else x[1] for x in c[0]]) for h, c in best.items()}


def satellite(rows, bk, attrs, types, order=("kafka_timestamp", "partition", "offset")):
    best = {}
    for r in rows:
        if r[bk] is None:
            continue
        diff = concat_hash([text_form(r[a], types[a]) for a in attrs])
        k = (md5(r[bk]), r["event_timestamp"])
        rank = tuple(r[o] for o in order) + (diff,)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, diff, tuple(r[a] for a in attrs))
    return {k: (v[1], v[2]) for k, v in best.items()}


def latest(sat: dict) -> dict:
    """key -> (load_date, attrs) with NULL time oldest."""
    out = {}
    for (k, t), (diff, attrs) in sat.items():
        cur = out.get(k)
        rank = (t is not None, t or dt.datetime.min)
        if cur is None or rank > cur[0]:
            out[k] = (rank, t, attrs)
    return {k: (v[1], v[2]) for k, v in out.items()}
