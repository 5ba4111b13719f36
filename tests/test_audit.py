"""Input audits and text codecs against plain Python over whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from eventrail.plans import audit, publish, router as R
from eventrail.sources.topics import RAW_ENVELOPE
from tests.model import classify


@pytest.fixture(scope="module", params=["sf001", "odd"])
def records(request, spark):
    d = request.getfixturevalue(request.param)
    raw = spark.read.schema(RAW_ENVELOPE).parquet(f"{d}/inbound_records.parquet").collect()
    seen = {}
    for r in raw:
        seen.setdefault((r.topic, r.part_no, r.seq), r)
    return d, seen


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_text_codecs(spark, records):
    d, seen = records
    dec = {(r.topic, r.part_no, r.seq): r for r in R.decode_key_value_text(spark, d).collect()}
    enc = {(r.topic, r.part_no, r.seq): r for r in R.encode_text_round_trip(spark, d).collect()}
    assert set(dec) == set(seen) == set(enc)
    for k, r in seen.items():
        assert dec[k].key_text == _text(r.key) and dec[k].value_text == _text(r.value)
        valid_key = r.key is None or _text(r.key).encode("utf-8") == bytes(r.key)
        assert dec[k].key_lossless == valid_key
        kb = None if r.key is None else _text(r.key).encode("utf-8")
        assert (None if enc[k].key_bytes is None else bytes(enc[k].key_bytes)) == kb
        assert enc[k].round_trip == valid_key
        assert enc[k].value_round_trip == (r.value is None or _text(r.value).encode() == bytes(r.value))


def test_distinct_keys_and_collisions(spark, records):
    d, seen = records
    per = Counter((t, None if r.key is None else bytes(r.key)) for (t, _, _), r in seen.items())
    got = {(r.topic, None if r.key is None else bytes(r.key)): (r.key_text, r.records)
           for r in audit.distinct_keys_per_topic(spark, d).collect()}
    assert got == {k: (_text(k[1]), n) for k, n in per.items()}
    folded = defaultdict(set)
    for (t, key) in per:
        if key is not None:
            folded[(t, _text(key).strip().lower())].add(key)
    want = {(t, key): len(keys) for (t, f), keys in folded.items() if len(keys) > 1 for key in keys}
    got_c = {(r.topic, bytes(r.key)): r.spellings for r in audit.key_case_collisions(spark, d).collect()}
    assert got_c == want


def test_corrupt_quarantine(spark, records):
    d, seen = records
    per = defaultdict(list)
    for (t, p, s), r in seen.items():
        if classify(r.value)[0] == "corrupt":
            per[p].append((r.ts, t, s))
    want = {}
    for p, recs in per.items():
        for rank, (ts, t, s) in enumerate(sorted(recs), start=1):
            want[(t, p, s)] = (rank, rank <= 100, bytes(seen[(t, p, s)].value))
    got = {(r.topic, r.part_no, r.seq): (r.budget_rank, r.within_budget, bytes(r.raw_value))
           for r in R.corrupt_quarantine(spark, d).collect()}
    assert got == want


def test_branch_sinks(spark, sf001):
    routed = Counter(r.route for r in R.banner_router_rows(spark, sf001).collect())
    hours = {}
    for r in R.banner_router_rows(spark, sf001).collect():
        hours.setdefault(r.route, set()).add(r.ts.replace(minute=0, second=0, microsecond=0))
    got = {r.route: r.rows for r in publish.branch_functions(spark, sf001).collect()}
    assert got == {"mx-od": len(hours["mx-od"]), "mx-ea": len(hours["mx-ea"]),
                   "mx-bodega-ea": routed["mx-bodega-ea"], "mx-bodega-od": routed["mx-bodega-od"]}
