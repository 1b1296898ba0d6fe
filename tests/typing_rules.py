"""A plain-Python statement of the landing rules, for brute-force checks."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

INT_RANGES = {
    "number": 2**31,
    "bike_stands": 2**31,
    "available_bike_stands": 2**31,
    "available_bikes": 2**31,
    "last_update": 2**63,
}
STRINGS = ["contract_name", "name", "address", "status", "collection_timestamp"]
ORDER = ["number", "contract_name", "name", "address", "bike_stands", "available_bike_stands",
         "available_bikes", "status", "last_update", "collection_timestamp", "position"]


def _reject_constant(token):
    raise ValueError(token)


def loads(text):
    """Strict JSON: no NaN/Infinity literals, no duplicate keys."""
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=pairs)


def parse(text):
    try:
        return loads(text)
    except (ValueError, TypeError):
        return None


def _is_int(v, bound):
    return isinstance(v, int) and not isinstance(v, bool) and -bound <= v < bound


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def typed(obj):
    """The declared fields of a parsed value (all None unless an object)."""
    if not isinstance(obj, dict):
        return {f: None for f in ORDER}
    out = {}
    for f in ORDER:
        v = obj.get(f)
        if f in INT_RANGES:
            out[f] = v if _is_int(v, INT_RANGES[f]) else None
        elif f in STRINGS:
            out[f] = v if isinstance(v, str) else None
        else:
            if isinstance(v, dict):
                out[f] = {k: (float(v[k]) if _is_number(v.get(k)) else None) for k in ("lat", "lng")}
            else:
                out[f] = None
    return out


def valid_stamp(s) -> bool:
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{8}_[0-9]{6}", s):
        return False
    try:
        datetime.strptime(s, "%Y%m%d_%H%M%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return False
    return True


def line_reason(text):
    obj = parse(text) if text is not None else None
    if not isinstance(obj, dict):
        return "malformed"
    for f in ORDER:
        if f not in obj or obj[f] is None:
            continue
        v = obj[f]
        if f in INT_RANGES and not _is_int(v, INT_RANGES[f]):
            return "type_mismatch"
        if f in STRINGS and not isinstance(v, str):
            return "type_mismatch"
        if f == "position":
            if not isinstance(v, dict):
                return "type_mismatch"
            if any(v.get(k) is not None and not _is_number(v.get(k)) for k in ("lat", "lng")):
                return "type_mismatch"
    if not valid_stamp(obj.get("collection_timestamp")):
        return "bad_stamp"
    return None


def payload_reason(body):
    if body is None:
        return "null"
    obj = parse(body)
    if obj is None and body.strip() != "null":
        return "invalid_json"
    if not isinstance(obj, list):
        return "not_array"
    return None
