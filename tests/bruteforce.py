"""Plain-Python statements of the ingestion rules, used as test oracles.

They load a whole (small) table into memory, which is fine for the test
data and is exactly what the Spark code must never do.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq

EPOCH = dt.date(1970, 1, 1)


class _DupKeys(dict):
    """Object kept as (key, value) pairs so key order and repeats survive."""


def _pairs(items):
    d = _DupKeys(items)
    d.pairs = items
    return d


def loads(text):
    return json.loads(text, object_pairs_hook=_pairs)


def keys_in_order(obj):
    if not isinstance(obj, dict):
        return None
    seen = []
    for k, _ in obj.pairs:
        if k not in seen:
            seen.append(k)
    return seen


def utc_date(ms):
    return EPOCH + dt.timedelta(days=ms // 86_400_000)


def read_rows(root, name="log_records"):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def elements(rows):
    """Distinct (file_name, pos) rows grouped by file."""
    files = defaultdict(dict)
    for r in rows:
        files[r["file_name"]].setdefault(r["pos"], r)
    return files


def parse(text):
    try:
        return True, loads(text)
    except ValueError:
        return False, None


def geo(rec, field):
    for spelling in ("geolocation", "geoLocation"):
        g = rec.get(spelling)
        if isinstance(g, dict):
            v = g.get(field)
            return "" if v is None else str(v)
    return ""


def tolerant_records(rows):
    """(file_name, pos, record dict, date) of records tolerant ingestion keeps."""
    out, times = [], defaultdict(list)
    for r in rows:
        if r["server_ms"] is not None:
            times[r["file_name"]].append(r["server_ms"])
    for fname, els in elements(rows).items():
        parsed = {pos: parse(r["record"]) for pos, r in els.items()}
        if not all(ok for ok, _ in parsed.values()):
            continue
        if fname not in times:
            continue
        date = utc_date(max(times[fname]))
        if date.year <= 2014:
            continue
        for pos, (ok, v) in parsed.items():
            if isinstance(v, dict):
                out.append((fname, pos, v, date))
    return out


def usage_facts(rows):
    out = []
    for fname, pos, rec, date in tolerant_records(rows):
        ev = rec.get("events")
        if not isinstance(ev, dict) or "usage" not in ev:
            continue
        usage = ev["usage"]
        for action in keys_in_order(usage) or []:
            cid = rec.get("uuid")
            base = (cid, geo(rec, "continent"), geo(rec, "country"), date)
            if action == "fileOpen":
                for lang in keys_in_order(usage["fileOpen"]) or []:
                    out.append((cid, action, lang) + base[1:])
            else:
                out.append((cid, action, "") + base[1:])
    return out


def summary_facts(rows):
    out = []
    for fname, pos, rec, date in tolerant_records(rows):
        ev = rec.get("events")
        if not isinstance(ev, dict) or "PLATFORM" not in ev:
            continue
        plat = ev["PLATFORM"]
        os_keys = keys_in_order(plat.get("os")) if isinstance(plat, dict) else None
        if not os_keys:
            continue
        theme = ""
        th = ev.get("THEMES")
        if isinstance(th, dict):
            tk = keys_in_order(th.get("editorTheme"))
            if tk:
                theme = tk[0]
        out.append((rec.get("uuid"), os_keys[0], theme, geo(rec, "continent"), geo(rec, "country"), date))
    return out
