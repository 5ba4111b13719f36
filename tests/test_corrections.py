"""Corrections of published outputs, and publication delays, against plain Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventrail.plans import corrections as C
from eventrail.plans import publish as P
from eventrail.plans import router as R
from eventrail.sources import outputs
from tests.test_router_views import few_records

ID = ["topic", "part_no", "seq"]


@pytest.fixture(params=["sf0001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def destinations(spark, data, rule_set, root):
    return {(r.topic, r.part_no, r.seq): r.destination for r in
            P.run_router(spark, data, run_dir=str(root), rule_set=rule_set).select(*ID, "destination").collect()}


def test_backfilled_outputs_equal_a_run_under_the_new_rules(spark, data, tmp_path):
    old, new = (destinations(spark, data, s, tmp_path / s) for s in (R.BANNER, R.BANNER_FIRST))
    want = {(*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert want and set(rows(C.rule_change_backfill(spark, data))) == want
    root = str(tmp_path / R.BANNER)
    C.backfill(spark, data, root, R.BANNER, R.BANNER_FIRST)
    every = lambda root: rows(outputs.read_outputs(spark, root).drop("batch_id"))
    assert every(root) == every(str(tmp_path / R.BANNER_FIRST))
    back = C.rule_change_backfill(spark, data, R.BANNER_FIRST, R.BANNER)
    assert set(rows(back)) == {(*k[:3], k[4], k[3]) for k in want}


def test_a_change_of_rules_decodes_the_input_once(spark, tmp_path, monkeypatch):
    decode, calls = R.decode, []
    monkeypatch.setattr(R, "decode", lambda raw: calls.append(raw) or decode(raw))
    moved = C.rule_change_backfill(spark, few_records(spark, tmp_path)).collect()
    assert [tuple(r) for r in moved] == [("shop_web", 0, 1, "q", "r")]
    assert len(calls) == 1


def test_only_unconfirmed_records_are_sent_again(spark, data):
    log = defaultdict(list)
    for r in spark.read.parquet(f"{data}/router_log.parquet").collect():
        log[r.topic, r.part_no, r.seq].append(r.done_at)
    want = Counter()
    for r in P.banner_router_batch(spark, data).collect():
        attempts = log.get(r[:3], [])
        if not any(attempts):
            want[(*r, bool(attempts))] += 1
    found = rows(C.resend_unconfirmed(spark, data))
    assert found == want and {r[-1] for r in found} == {True, False}


def test_quarantined_records_are_judged_anew(spark, data, tmp_path):
    status = lambda fn: {tuple(r[:3]): r for r in fn(spark, data).select(*ID, "status", "route", "destination").collect()}
    old, new = status(R.route_first_match), status(R.route_first_match_overlap)
    want = {(*k, r.status, new[k].status, new[k].route, new[k].destination) for k, r in old.items()
            if r.status in ("corrupt", "invalid")}
    assert set(rows(C.quarantine_replay(spark, data))) == want
    P.run_router(spark, data, run_dir=str(tmp_path))
    C.replay_quarantine(spark, data, str(tmp_path), R.BANNER_FIRST)
    held = outputs.read_outputs(spark, str(tmp_path)).where(F.col("output").isin("corrupt", "invalid"))
    assert set(rows(held.select(*ID, "output"))) == {(*w[:3], w[4]) for w in want if w[4] in ("corrupt", "invalid")}


def test_delay_percentiles_of_a_dominant_destination(spark):
    """Made-up delays; one destination holds nearly all of them."""
    delays = [("hot", (i * 7919) % 100_003 * 100_000 - 5_000_000) for i in range(5_000)] + [("hot", 17)] * 3_000
    delays += [("small", 5), ("small", None), ("small", -3), ("none", None)]
    found = {r.destination: tuple(r)[1:] for r in C.delay_percentiles(
        spark.createDataFrame(delays, "destination string, delay long").repartition(7), "destination").collect()}
    for name in ("hot", "small"):
        known = sorted(d for n, d in delays if n == name and d is not None)
        at = [known[math.ceil(len(known) * p / 100) - 1] for p in (50, 90, 99)]
        assert found[name] == (sum(n == name for n, _ in delays), len(known), *at, known[-1])
    assert found["none"] == (1, 0, None, None, None, None)


def test_publish_lag_covers_every_destination(spark, data):
    first = {}
    for r in spark.read.parquet(f"{data}/router_log.parquet").where("done_at IS NOT NULL").collect():
        key = (r.topic, r.part_no, r.seq)
        first[key] = min(first.get(key, r.done_at), r.done_at)
    found = {r.destination: r for r in C.router_publish_lag(spark, data).collect()}
    groups = defaultdict(list)
    for r in P.banner_router_batch(spark, data).collect():
        done = first.get(r[:3])
        groups[r.destination].append(None if done is None else round((done - r.ts).total_seconds() * 1_000_000))
    assert found.keys() == groups.keys()
    for name, delays in groups.items():
        known = sorted(d for d in delays if d is not None)
        assert (found[name].records, found[name].published) == (len(delays), len(known))
        assert found[name].p90_us == known[math.ceil(len(known) * 0.9) - 1] and found[name].max_us == known[-1]


def test_fail_mode_stops_at_the_first_invalid_second(spark, data, tmp_path):
    invalid = R.routed_rows(spark, data).where("status = 'invalid'").select("ts").collect()
    stop = min(r.ts for r in invalid).replace(microsecond=0)
    want = Counter(tuple(r) for r in P.banner_router_batch(spark, data).collect() if r.ts < stop)
    assert rows(P.banner_router_fail_mode(spark, data)) == want
    with pytest.raises(P.RouterStopped):
        P.run_until_invalid(spark, data, str(tmp_path))
