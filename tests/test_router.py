"""Decoding and routing against hand-made payloads and a brute-force Python router."""

from __future__ import annotations

import pytest

from eventrail.functions.payload import with_payload
from eventrail.operators.routing import Rule, route
from eventrail.plans import router as R
from eventrail.sources.topics import RAW_ENVELOPE
from tests.model import classify, field_text, route_record

BANNER_RULES = [Rule(1, "mx-od", "mxoa", "", "mx-od-output-topic"),
                Rule(2, "mx-ea", "mxoa", "gmoa", "mx-ea-output-topic"),
                Rule(3, "mx-bodega-ea", "bdoa", "gmoa", "mx-bodega-ea-output-topic"),
                Rule(4, "mx-bodega-od", "bdoa", "groa", "mx-bodgea-od-output-topic")]

# Made-up payloads, one per decoding or routing case.
CASES = [
    (b'{"applId":"mxoa","subAppId":""}', "routed", "mx-od"),
    (b'{"applId":"mxoa","subAppId":"gmoa"}', "routed", "mx-ea"),
    (b'{"applId":"bdoa","subAppId":"gmoa"}', "routed", "mx-bodega-ea"),
    (b'{"applId":"bdoa","subAppId":"groa"}', "routed", "mx-bodega-od"),
    (b'{"applId":"MxOa","subAppId":"GMOA"}', "routed", "mx-ea"),
    (b'{"applId":"mxoa","subAppId":"groa"}', "unmatched", None),
    (b'{"applId":"mxoa","subAppId":" "}', "unmatched", None),
    (b'{"applId":"other"}', "unmatched", None),
    (b'{"applId":"mxoa"}', "invalid", None),
    (b'{"APPLID":"mxoa","subAppId":""}', "invalid", None),
    (b'{"applId":"mxoa","subAppId":null}', "unmatched", None),
    (b'{"applId":"mxoa","subAppId":{"a":1}}', "routed", "mx-od"),
    (b'{"applId":"mxoa","subAppId":["gmoa"]}', "routed", "mx-od"),
    (b'{"applId":7,"subAppId":true}', "unmatched", None),
    (b'{"applId":"mxoa","applId":"bdoa","subAppId":"gmoa"}', "routed", "mx-bodega-ea"),
    (b'{"applId":"mxoa","subAppId":""} junk', "routed", "mx-od"),
    (b'[1]', "invalid", None),
    (None, "invalid", None),
    (b'', "invalid", None),
    (b' \t\r\n', "invalid", None),
    (b'{"applId":', "corrupt", None),
    (b"{'applId':'mxoa'}", "corrupt", None),
    (b'{applId:"mxoa"}', "corrupt", None),
    (b'{"applId":"mxoa","subAppId":"",}', "corrupt", None),
    (b'{"applId":"\\u006Dxoa","subAppId":""}', "routed", "mx-od"),
    (b'{"a":"\xff"}', "corrupt", None),
    (b'  {"subAppId" : "gmoa" ,\n "applId" : "mxoa"}  ', "routed", "mx-ea"),
    (b'{"applId":"mxoa","subAppId":""}{"x":1}', "routed", "mx-od"),
    (b'{"applId":"mxoa","subAppId":""},"x":1', "routed", "mx-od"),
    (b'123 junk', "invalid", None),
    (b'truex', "corrupt", None),
    (b'{"applId":"mxoa","subAppId":"","n":NaN}', "corrupt", None),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    rows = [("shop_web", 0, i, None, b"k", v) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, RAW_ENVELOPE)


def test_cases_route(cases_df):
    got = {r.seq: r for r in route(with_payload(cases_df), BANNER_RULES).collect()}
    for i, (v, status, rt) in enumerate(CASES):
        assert (got[i].status, got[i].route) == (status, rt), v


def test_compact_keeps_spelling(spark):
    df = spark.createDataFrame([("t", 0, 1, None, None, b' {"z" : 1.0, "a":"x y\\u0041", "a":[ 1 , 2 ]} tail')],
                               RAW_ENVELOPE)
    r = with_payload(df).collect()[0]
    assert r.compact == '{"z":1.0,"a":"x y\\u0041","a":[1,2]}'
    assert r.root_type == "object" and r.appl_id is None


def test_first_match_overlap(cases_df):
    rules = [Rule(1, "mx-any", "mxoa", None, "mx-any-output-topic")] + BANNER_RULES
    got = {r.seq: r for r in route(with_payload(cases_df), rules).collect()}
    assert got[1].route == "mx-any"
    assert got[8].status == "routed" and got[8].route == "mx-any"


def _model_rows(spark, d):
    raw = spark.read.schema(RAW_ENVELOPE).parquet(f"{d}/inbound_records.parquet").collect()
    seen = {}
    for r in raw:
        seen.setdefault((r.topic, r.part_no, r.seq), r)
    return seen


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_route_first_match_equals_model(spark, request, data):
    d = request.getfixturevalue(data)
    seen = _model_rows(spark, d)
    rules = [(r.route, r.appl_id, r.sub_app_id, r.destination) for r in BANNER_RULES]
    got = {(r.topic, r.part_no, r.seq): (r.status, r.route, r.destination)
           for r in R.route_first_match(spark, d).collect()}
    assert len(got) == len(seen)
    for k, r in seen.items():
        st, rt, dest, _, _ = route_record(r.value, rules)
        assert got[k] == (st, rt, dest), (k, r.value[:200] if r.value else r.value)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_payload_columns_equal_model(spark, request, data):
    d = request.getfixturevalue(data)
    seen = _model_rows(spark, d)
    got = {(r.topic, r.part_no, r.seq): r for r in R.parse_json_payloads(spark, d).collect()}
    compact = {(r.topic, r.part_no, r.seq): r for r in R.compact_json_values(spark, d).collect()}
    fields = {(r.topic, r.part_no, r.seq): r for r in R.extract_routing_fields(spark, d).collect()}
    for k, r in seen.items():
        status, kind, comp, f = classify(r.value)
        assert (got[k].parse_status, got[k].root_type) == (status, kind)
        if status == "ok":
            assert compact[k].compact == comp
            assert compact[k].bytes == len(comp.encode("utf-8"))
            assert fields[k].appl_id == field_text(f, "applId")
            assert fields[k].sub_app_id == field_text(f, "subAppId")
        else:
            assert k not in compact and k not in fields


def test_banner_router_outputs(spark, sf001):
    seen = _model_rows(spark, sf001)
    rules = [(r.route, r.appl_id, r.sub_app_id, r.destination) for r in BANNER_RULES]
    expected = set()
    ledger = {}
    for k, r in seen.items():
        st, rt, dest, _, _ = route_record(r.value, rules)
        key = None if r.key is None else r.key.decode("utf-8", "replace")
        comp = classify(r.value)[2]
        size = (len(key.encode()) if key is not None else 0) + (len(comp.encode()) if comp else 0)
        outcome = "oversize" if st == "routed" and size > R.MAX_BYTES else st
        ledger[k] = outcome
        if outcome == "routed":
            expected.add((*k, key, comp, rt, dest))
    got = {(r.topic, r.part_no, r.seq, r.key, r.value, r.route, r.destination)
           for r in R.banner_router_rows(spark, sf001).collect()}
    assert got == expected
    got_ledger = {(r.topic, r.part_no, r.seq): r.outcome for r in R.record_outcome_ledger(spark, sf001).collect()}
    assert got_ledger == ledger


def test_budget_guard_fails_the_job(spark, sf001):
    with pytest.raises(Exception, match="budget exceeded"):
        R.banner_router_rows(spark, sf001, limit=3).count()


def test_corrupt_budget_ranks(spark, odd):
    seen = _model_rows(spark, odd)
    per_part = {}
    for k, r in seen.items():
        if classify(r.value)[0] == "corrupt":
            per_part.setdefault(r.part_no, []).append((r.ts, r.topic, r.seq))
    got = {r.part_no: r for r in R.corrupt_error_budget(spark, odd, limit=2).collect()}
    assert set(got) == set(per_part)
    for p, recs in per_part.items():
        recs.sort()
        assert got[p].corrupt_count == len(recs)
        assert got[p].breached == (len(recs) > 2)
        if len(recs) > 2:
            assert (got[p].fail_topic, got[p].fail_seq) == (recs[2][1], recs[2][2])


def test_unpaired_surrogate_escapes(spark):
    # Made-up payloads with lone surrogate escapes, one decided in the JVM and
    # one (repeated member) by the Python helper; both read them as '?'.
    vals = [b'{"applId":"a\\ud800b","subAppId":""}',
            b'{"applId":"q","applId":"x\\ud83d\\ude00y\\udc00","subAppId":""}']
    df = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(vals)], RAW_ENVELOPE)
    got = {r.seq: r.appl_id for r in with_payload(df).collect()}
    assert got == {0: "a?b", 1: "x\U0001F600y?"}


def test_fail_mode_stops_at_an_invalid_record(cases_df):
    with pytest.raises(Exception, match="invalid record"):
        route(with_payload(cases_df), BANNER_RULES, on_invalid="fail").collect()
    valid_only = cases_df.where("seq < 8")
    assert route(with_payload(valid_only), BANNER_RULES, on_invalid="fail").count() == 8


def test_routing_plan_is_narrow_and_parses_once(spark, sf001):
    from eventrail.sources.topics import read_router_input

    routed = route(with_payload(read_router_input(spark, sf001)), BANNER_RULES).where("status = 'routed'")
    plan = routed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
    # Two strict parses per payload (the two wrappers), none re-inlined by the filter.
    assert plan.count("parseJson") == 2
