"""Router-derived reports against the brute-force Python router over whole tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from eventrail.plans import audit, publish, router as R
from eventrail.sources.topics import RAW_ENVELOPE, read_router_input
from tests.model import classify, field_text, route_record
from tests.test_router import BANNER_RULES, _model_rows

RULES = [(r.route, r.appl_id, r.sub_app_id, r.destination) for r in BANNER_RULES]


@pytest.fixture(scope="module")
def model(spark, sf001):
    seen = _model_rows(spark, sf001)
    out = {}
    for k, r in seen.items():
        st, rt, dest, reason, field = route_record(r.value, RULES)
        out[k] = dict(row=r, status=st, route=rt, destination=dest, reason=reason, field=field,
                      parse=classify(r.value))
    return out


def test_invalid_reasons(spark, sf001, model):
    got = {(r.topic, r.part_no, r.seq): (r.reason, r.field, r.raw_value)
           for r in R.invalid_record_quarantine(spark, sf001).collect()}
    want = {k: (m["reason"], m["field"], None if m["row"].value is None else m["row"].value.decode())
            for k, m in model.items() if m["status"] == "invalid"}
    assert got == want


def test_fail_on_invalid_check(spark, sf001, model):
    per = defaultdict(list)
    for (topic, part, seq), m in model.items():
        if m["status"] == "invalid":
            per[part].append((m["row"].ts, topic, seq))
    got = {r.part_no: (r.invalid_count, r.first_topic, r.first_seq) for r in
           R.fail_on_invalid_check(spark, sf001).collect()}
    assert got == {p: (len(v), min(v)[1], min(v)[2]) for p, v in per.items()}


def test_route_with_default_and_coverage(spark, sf001, model):
    got = {(r.topic, r.part_no, r.seq): (r.route, r.destination) for r in
           R.route_with_default(spark, sf001).collect()}
    want = {k: (m["route"], m["destination"]) if m["status"] == "routed" else
            ("default", "unrouted-output-topic") for k, m in model.items()
            if m["status"] in ("routed", "unmatched")}
    assert got == want
    cov = {(r.rule_set, r.rule_order): (r.satisfied, r.taken) for r in R.route_rule_coverage(spark, sf001).collect()}
    for order, (route, a, s, dest) in enumerate(RULES, start=1):
        satisfied = 0
        for m in model.values():
            status, kind, _, f = m["parse"]
            if status != "ok":
                continue
            ap, sb = field_text(f, "applId"), field_text(f, "subAppId")
            if ap is not None and ap.lower() == a.lower() and (s is None or (sb is not None and sb.lower() == s.lower())):
                satisfied += 1
        taken = sum(1 for m in model.values() if m["route"] == route)
        assert cov[("banner", order)] == (satisfied, taken)


def test_destination_views(spark, sf001, model):
    routed = [(k, m) for k, m in model.items() if m["status"] == "routed"]
    hourly = defaultdict(lambda: [0, set()])
    keyact = defaultdict(list)
    for k, m in routed:
        ts, key = m["row"].ts, m["row"].key
        h = hourly[(m["destination"], ts.replace(minute=0, second=0, microsecond=0))]
        h[0] += 1
        if key is not None:
            h[1].add(key)
            keyact[(m["destination"], key)].append(ts)
    got = {(r.destination, r.hour): (r.records, r.distinct_keys) for r in
           R.destination_hourly_volume(spark, sf001).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in hourly.items()}
    got_k = {(r.destination, bytes(r.key)): (r.records, r.first_ts, r.last_ts) for r in
             R.key_activity_by_destination(spark, sf001).collect()}
    assert got_k == {k: (len(v), min(v), max(v)) for k, v in keyact.items()}
    top = defaultdict(list)
    for (dest, key), v in keyact.items():
        top[dest].append((-len(v), key))
    got_t = {(r.destination, r.rank): (bytes(r.key), r.records) for r in
             R.top_keys_per_destination(spark, sf001).collect()}
    want_t = {}
    for dest, lst in top.items():
        for i, (neg, key) in enumerate(sorted(lst)[:10], start=1):
            want_t[(dest, i)] = (key, -neg)
    assert got_t == want_t
    approx = {r.destination: (r.records, r.approx_keys) for r in
              R.approx_distinct_keys_per_destination(spark, sf001).collect()}
    for dest in {m["destination"] for _, m in routed}:
        exact = len({k for (d, k) in keyact if d == dest})
        recs = sum(1 for _, m in routed if m["destination"] == dest)
        assert approx[dest][0] == recs
        assert abs(approx[dest][1] - exact) <= (0 if exact < 100 else 0.05 * exact)


def test_spellings_and_event_ids(spark, sf001, model):
    spell = Counter()
    events = defaultdict(list)
    for (topic, part, seq), m in model.items():
        status, kind, _, f = m["parse"]
        if status != "ok":
            continue
        ap = field_text(f, "applId")
        if ap is not None:
            spell[ap] += 1
        ev = f.get("eventId")
        if kind == "object" and isinstance(ev, str) and type(ev) is str:
            events[ev].append((m["row"].ts, topic, part, seq))
    got = {r.appl_id: (r.folded, r.records) for r in R.appl_id_spellings(spark, sf001).collect()}
    assert got == {a: (a.lower(), n) for a, n in spell.items()}
    got_e = {r.event_id: (r.records, r.first_topic, r.first_part_no, r.first_seq) for r in
             R.dedupe_by_event_id(spark, sf001).collect()}
    assert got_e == {e: (len(v), *min(v)[1:]) for e, v in events.items() if len(v) >= 2}


def test_oversize_gate_and_outcomes(spark, sf001, model):
    got = {(r.topic, r.part_no, r.seq): (r.size_bytes, r.oversize) for r in R.oversize_gate(spark, sf001).collect()}
    want = {}
    for k, m in model.items():
        if m["status"] != "routed":
            continue
        key = m["row"].key
        size = (len(key.decode("utf-8", "replace").encode()) if key is not None else 0) + len(m["parse"][2].encode())
        want[k] = (size, size > R.MAX_BYTES)
    assert got == want
    got_t = {(r.topic, r.outcome): r.records for r in R.outcome_counts_by_topic(spark, sf001).collect()}
    ledger = {(r.topic, r.part_no, r.seq): r.outcome for r in R.record_outcome_ledger(spark, sf001).collect()}
    assert got_t == dict(Counter((k[0], o) for k, o in ledger.items()))


def test_match_rule_conditions(spark, sf001, model):
    got = {(r.topic, r.part_no, r.seq, r.rule_order): r.holds for r in R.match_rule_conditions(spark, sf001).collect()}
    want = {}
    for k, m in model.items():
        status, kind, _, f = m["parse"]
        if status != "ok":
            continue
        ap, sb = field_text(f, "applId"), field_text(f, "subAppId")
        for order, (route, a, s, dest) in enumerate(RULES, start=1):
            if ap is None:
                h = None
            elif ap.lower() != a.lower():
                h = False
            elif s is None:
                h = True
            elif sb is None:
                h = None
            else:
                h = sb.lower() == s.lower()
            want[(*k, order)] = h
    assert got == want


def test_heavy_keys_and_quantiles(spark, sf001, model):
    per_topic = defaultdict(Counter)
    sizes = defaultdict(list)
    for (topic, _, _), m in model.items():
        if m["row"].key is not None:
            per_topic[topic][m["row"].key] += 1
        if m["row"].value is not None:
            sizes[topic].append(len(m["row"].value))
    got = {(r.topic, bytes(r.key)): r.approx_records for r in audit.approx_heavy_keys(spark, sf001).collect()}
    for topic, c in per_topic.items():
        n = sum(c.values())
        for key, cnt in c.items():
            if cnt >= 0.01 * n:
                assert abs(got[(topic, key)] - cnt) <= 0.001 * n
            elif cnt < 0.009 * n:
                assert (topic, key) not in got
    for r in audit.approx_value_size_quantiles(spark, sf001).collect():
        s = sorted(sizes[r.topic])
        assert r.records == len(s)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(s))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * len(s)


def test_publishing_round_trips(spark, sf001):
    batch = R.banner_router_rows(spark, sf001)
    want = Counter((r.destination, r.key, r.value) for r in batch.collect())
    back = publish.write_routed_by_destination(spark, sf001)
    assert Counter((r.destination, r.key, r.value) for r in back.collect()) == want
    published = publish.banner_router_batch(spark, sf001)
    assert Counter(tuple(r) for r in published.collect()) == Counter(tuple(r) for r in batch.collect())


def test_incremental_rerun_adds_nothing(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from eventrail.sources.topics import read_router_input, read_table
    commits = read_table(spark, sf001, "consumer_commits")
    first = publish.consume_new_records(spark, read_router_input(spark, sf001), commits,
                                        "banner-router-audit", "shop_web", str(tmp_path / "run1"))
    assert first.count() > 0
    new_commits = spark.read.parquet(str(tmp_path / "run1" / "commits"))
    again = publish.consume_new_records(spark, read_router_input(spark, sf001),
                                        commits.unionByName(new_commits.select(*commits.columns)),
                                        "banner-router-audit", "shop_web", str(tmp_path / "run2"))
    assert again.count() == 0
    assert first.where(F.col("topic") != "shop_web").count() == 0


def test_consumers_resume_where_the_last_run_stopped(spark, sf0001):
    assert publish.incremental_new_records(spark, sf0001).count() > 0
    again = publish.incremental_new_records(spark, sf0001)
    assert again.count() == 0 and "value" in again.columns
    assert publish.banner_router_resume(spark, sf0001).count() > 0
    again = publish.banner_router_resume(spark, sf0001)
    assert again.count() == 0 and again.columns == publish.PUBLISHED


def test_fail_mode_publishes_nothing(spark, sf0001, tmp_path):
    with pytest.raises(RuntimeError, match="nothing was published"):
        publish.run_router(spark, sf0001, run_dir=str(tmp_path), on_invalid="fail")
    assert publish.published(spark, str(tmp_path)).count() == 0
    assert not list(tmp_path.glob("batch_id=*"))


def test_kafka_columns(spark):
    import datetime as dt

    from eventrail.sources.sinks import kafka_records
    from eventrail.sources.topics import RAW_ENVELOPE, kafka_envelope

    # A made-up record with the columns of Spark's Kafka source.
    source = spark.createDataFrame(
        [(b"k", b"{}", "shop_web", 3, 7, dt.datetime(2025, 6, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rows = kafka_envelope(source)
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in RAW_ENVELOPE]
    sent = kafka_records(rows.selectExpr("*", "'out' AS destination"))
    assert [tuple(r) for r in sent.collect()] == [("out", b"k", b"{}")]


def test_document_word_counts(spark, sf001):
    regex = pytest.importorskip("regex")
    from eventrail.plans import processors
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()
    want = Counter()
    for r in docs:
        if r.text is not None:
            want.update(w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", r.text))
    got = {r.word: r.occurrences for r in processors.document_word_counts(spark, sf001).collect()}
    assert got == dict(want)


def test_coverage_of_the_overlapping_rule_set(spark, sf001, model):
    first = [("mx-any", "mxoa", None, "mx-any-output-topic")] + RULES
    cov = {r.rule_order: (r.satisfied, r.taken) for r in R.route_rule_coverage(spark, sf001).collect()
           if r.rule_set == "banner_first"}
    overlap = {r.seq: r.route for r in R.route_first_match_overlap(spark, sf001).collect()}
    assert len(overlap) > 0
    for order, (route, a, s, dest) in enumerate(first, start=1):
        satisfied = taken = 0
        for k, m in model.items():
            status, kind, _, f = m["parse"]
            st, rt, *_ = route_record(m["row"].value, first)
            if rt == route:
                taken += 1
            if status != "ok":
                continue
            ap, sb = field_text(f, "applId"), field_text(f, "subAppId")
            if ap is not None and ap.lower() == a and (s is None or (sb is not None and sb.lower() == s)):
                satisfied += 1
        assert cov[order] == (satisfied, taken), route
    assert cov[2][0] > cov[2][1]


def few_records(spark, folder) -> str:
    """Made-up records, each delivered twice, and two rule sets that send one of them elsewhere."""
    payloads = ['{"applId": "a", "subAppId": "x"}', '{"applId":"b","subAppId":"x"}', '{"applId":']
    records = [("shop_web", 0, n, dt.datetime(2025, 6, 2), b"k", v.encode()) for n, v in enumerate(payloads)]
    spark.createDataFrame(records * 2, RAW_ENVELOPE).write.parquet(f"{folder}/inbound_records.parquet")
    rules = [(s, n, f"route-{a}", a, None, to) for s, ends in {R.BANNER: "pq", R.BANNER_FIRST: "pr"}.items()
             for n, (a, to) in enumerate(zip("ab", ends))]
    spark.createDataFrame(rules, "rule_set string, rule_order int, route string, appl_id string, sub_app_id string, "
                                 "destination string").write.parquet(f"{folder}/routing_rules.parquet")
    return str(folder)
