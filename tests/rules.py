"""Plain-Python statements of the article rules, used to check the Spark jobs.

They run on small tables read with pyarrow, one value at a time.
"""

from __future__ import annotations

import json

import pyarrow.parquet as pq

WS = " \t\n\r"


class _Obj(dict):
    duplicate = False


def _pairs(pairs):
    d = _Obj()
    for k, v in pairs:
        if k in d:
            d.duplicate = True
        d[k] = v
    return d


def _no_constants(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_no_constants)


def decode(value: str):
    """(ok, document): the first JSON value of the trimmed text; trailing text ignored."""
    text = value.strip(WS)
    try:
        doc, _ = _DECODER.raw_decode(text)
    except (ValueError, RecursionError):
        return False, None
    return True, doc


def _has_nested_duplicate(doc, top=True):
    if isinstance(doc, _Obj):
        if doc.duplicate and not top:
            return True
        return any(_has_nested_duplicate(v, False) for v in doc.values())
    if isinstance(doc, list):
        return any(_has_nested_duplicate(v, False) for v in doc)
    return False


def article_reason(value: str):
    ok, doc = decode(value)
    if not ok:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_object"
    if doc.duplicate:
        return "duplicate_key"
    if any(k not in doc for k in ("id", "title", "text")):
        return "missing_field"
    if any(not isinstance(doc[k], str) for k in ("id", "title", "text")):
        return "wrong_type"
    if doc["id"] == "":
        return "empty_id"
    return None


def article(value: str):
    return decode(value)[1]


def json_text(v) -> str:
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def title_text(value: str):
    """(reason, title) as the headline job reads a line."""
    ok, doc = decode(value)
    if not ok:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    if doc.duplicate:
        return "duplicate_key", None
    if "title" not in doc:
        return "missing_title", None
    return None, json_text(doc["title"])


def read(folder: str, name: str):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_lines(folder: str):
    seen = {}
    for r in read(folder, "wire_lines"):
        seen.setdefault(r["line_id"], r)
    return list(seen.values())


def arrival_key(r):
    return (r["arrived_at"], r["line_id"])


def latest_matches(lines, keywords):
    """id -> (title, text, line) of the last valid line whose text holds every keyword."""
    out = {}
    for r in sorted(lines, key=arrival_key):
        if article_reason(r["value"]) is not None:
            continue
        doc = article(r["value"])
        if all(k in doc["text"] for k in keywords):
            out[doc["id"]] = (doc["title"], doc["text"], r["line_id"])
    return out
