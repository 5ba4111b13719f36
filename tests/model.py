"""Record-by-record models, used to check the Spark jobs exactly.

They replay records one at a time as a single-threaded consumer would, which
is the definition the distributed jobs must reproduce.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    d = ts - EPOCH
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def millis_ts(ms: int) -> dt.datetime:
    return (EPOCH + dt.timedelta(milliseconds=ms)).replace(tzinfo=None)


def distinct(rows, key=lambda r: (r["topic"], r["part_no"], r["seq"])):
    out = {}
    for r in rows:
        out.setdefault(key(r), r)
    return list(out.values())


def by_partition(rows):
    parts = defaultdict(list)
    for r in rows:
        parts[r["part_no"]].append(r)
    for p in parts:
        parts[p].sort(key=lambda r: r["seq"])
    return parts


def replay_state(rows, interval_ms: int):
    """Replay a changelog; returns ticks, snapshot rows, misses and late records."""
    ticks, snaps, misses, late = [], [], [], []
    for p, recs in by_partition(distinct(rows)).items():
        state, stream_ms, prev_tick_ts, max_us = {}, None, None, None
        for r in recs:
            us = micros(r["ts"])
            if max_us is not None and us < max_us:
                late.append((p, r["seq"], max_us - us))
            max_us = us if max_us is None else max(max_us, us)
            if r["key"] is None:
                continue
            misses.append((p, r["seq"], state.get(r["key"]) is None))
            if r["value"] is None:
                state.pop(r["key"], None)
            else:
                state[r["key"]] = r["value"]
            ms = us // 1000
            prev = stream_ms
            stream_ms = ms if prev is None else max(prev, ms)
            if prev is None or stream_ms // interval_ms > prev // interval_ms:
                tts = millis_ts(stream_ms)
                ticks.append((p, r["seq"], tts, prev_tick_ts))
                prev_tick_ts = tts
                for k, v in state.items():
                    snaps.append((p, r["seq"], tts, k, v))
    return ticks, snaps, misses, late


# ------------------------------------------------------------------ router

_WS = " \t\n\r"


class _O(list):
    pass


class _N(str):
    pass


def _no_constant(x):
    raise ValueError(x)


_DEC = json.JSONDecoder(object_pairs_hook=_O, parse_int=_N, parse_float=_N, parse_constant=_no_constant)


def _compact(s: str) -> str:
    out, in_str, esc = [], False, False
    for ch in s:
        if in_str:
            out.append(ch)
            if esc:
                esc = False
            elif ch == "\\":
                esc = True
            elif ch == '"':
                in_str = False
        elif ch == '"':
            in_str = True
            out.append(ch)
        elif ch not in _WS:
            out.append(ch)
    return "".join(out)


def classify(value: bytes | None):
    """(status, root_type, compact, fields dict) of one raw payload."""
    if value is None:
        return "blank", None, None, {}
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "corrupt", None, None, {}
    s = text.lstrip(_WS)
    if not s:
        return "blank", None, None, {}
    try:
        root, end = _DEC.raw_decode(s)
    except (ValueError, RecursionError):
        return "corrupt", None, None, {}
    scalar = root is None or isinstance(root, (bool, _N))
    if scalar and end < len(s) and (s[end].isalnum() or s[end] in "_$.+-"):
        return "corrupt", None, None, {}
    kind = ("object" if isinstance(root, _O) else "array" if isinstance(root, list) else
            "number" if isinstance(root, _N) else "string" if isinstance(root, str) else
            "null" if root is None else "boolean")
    fields = {}
    if kind == "object":
        for k, v in root:
            fields[k] = v
    return "ok", kind, _compact(s[:end]), fields


def field_text(fields: dict, name: str):
    if name not in fields:
        return None
    v = fields[name]
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, list):
        return ""
    # An unpaired surrogate escape has no UTF-8 form; it reads as '?'.
    return str(v).encode("utf-8", "replace").decode("utf-8")


def route_record(value: bytes | None, rules):
    """(status, route, destination, reason, field) under ordered rules.

    ``rules`` is a list of (route, appl_id, sub_app_id or None, destination).
    """
    status, kind, _, fields = classify(value)
    if status == "corrupt":
        return "corrupt", None, None, None, None
    if value is None:
        return "invalid", None, None, "null_value", None
    if status == "blank":
        return "invalid", None, None, "blank_value", None
    if kind != "object":
        return "invalid", None, None, "not_object", None
    appl, sub = field_text(fields, "applId"), field_text(fields, "subAppId")
    for route, a, s, dest in rules:
        if appl is None:
            return "invalid", None, None, "missing_field", "applId"
        if appl.lower() != a.lower():
            continue
        if s is not None:
            if sub is None:
                return "invalid", None, None, "missing_field", "subAppId"
            if sub.lower() != s.lower():
                continue
        return "routed", route, dest, None, None
    return "unmatched", None, None, None, None
