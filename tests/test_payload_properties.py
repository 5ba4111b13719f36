"""Property test: the Spark payload decoder agrees with the Python model on generated payloads."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventrail.functions.payload import with_payload
from eventrail.sources.topics import RAW_ENVELOPE
from tests.model import classify, field_text

NAMES = st.sampled_from(["applId", "subAppId", "eventId", "APPLID", "x", "a b", "é"])
SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20),
                    st.floats(allow_nan=False, allow_infinity=False),
                    st.text(st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=8),
                    st.sampled_from(["mxoa", "MxOa", "gmoa", "", " mxoa"]))
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(
    st.lists(inner, max_size=3),
    st.lists(st.tuples(NAMES, inner), max_size=4)), max_leaves=8)
WS = st.text(st.sampled_from([" ", "\t", "\n", "\r"]), max_size=2)


def render(v, ws_choices, ascii_only):
    """JSON text of ``v`` (pair lists render as objects, keeping repeats), with white space."""
    ws = ws_choices[len(str(v)) % len(ws_choices)] if ws_choices else ""
    if isinstance(v, list) and v and all(isinstance(p, tuple) for p in v):
        inner = ",".join(f"{ws}{json.dumps(k, ensure_ascii=ascii_only)}{ws}:{render(x, ws_choices, ascii_only)}"
                         for k, x in v)
        return "{" + inner + ws + "}"
    if isinstance(v, list):
        return "[" + ",".join(ws + render(x, ws_choices, ascii_only) for x in v) + ws + "]"
    return json.dumps(v, ensure_ascii=ascii_only)


PAYLOADS = st.builds(
    lambda v, lead, ws, tail, cut, ascii_only: (
        lead + render(v, ws, ascii_only) + tail)[: (None if cut is None else cut)],
    VALUES, WS, st.lists(WS, max_size=3),
    st.sampled_from(["", " ", " junk", "}", "]", ",1", ',"x":1', "{}"]),
    st.one_of(st.none(), st.integers(1, 40)), st.booleans())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PAYLOADS, min_size=1, max_size=40))
def test_decoder_equals_model(spark, payloads):
    rows = [("t", 0, i, None, None, p.encode("utf-8")) for i, p in enumerate(payloads)]
    got = {r.seq: r for r in with_payload(spark.createDataFrame(rows, RAW_ENVELOPE)).collect()}
    for i, p in enumerate(payloads):
        status, kind, compact, fields = classify(p.encode("utf-8"))
        r = got[i]
        assert (r.parse_status, r.root_type) == (status, kind), p
        if status == "ok":
            assert r.compact == compact, p
            for name, value in (("applId", r.appl_id), ("subAppId", r.sub_app_id)):
                if open_spelling(fields.get(name)):
                    continue  # spellings of non-integer numbers are left open
                assert value == field_text(fields, name), p


def test_text_after_any_root_is_ignored(spark):
    # Made-up payloads: what follows a complete value is ignored, what runs on from it is not.
    ok = ["1,2", "true,2", "null]", "-3.5}", "7 x", '"a"b', "[1]x", "{}x"]
    corrupt = ["12abc", "truely", "null_", "01", "1.", "2-3"]
    rows = [("t", 0, i, None, None, p.encode()) for i, p in enumerate(ok + corrupt)]
    got = {r.seq: r.parse_status for r in with_payload(spark.createDataFrame(rows, RAW_ENVELOPE)).collect()}
    assert [got[i] for i in range(len(rows))] == ["ok"] * len(ok) + ["corrupt"] * len(corrupt)


def open_spelling(v) -> bool:
    """A JSON number other than a plain integer (the model keeps numbers as written)."""
    return type(v).__name__ == "_N" and re.fullmatch(r"-?[0-9]+", v) is None
