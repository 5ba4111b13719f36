"""The corrupt-record budget and the size gate at their limits, on made-up records."""

from __future__ import annotations

import pytest

from eventrail.operators.quality import size_gate
from eventrail.operators.routing import Rule, route
from eventrail.plans.router import decode, router_output
from eventrail.sources.topics import RAW_ENVELOPE

RULES = [Rule(1, "mx-od", "mxoa", "", "mx-od-output-topic")]
GOOD = b'{"applId":"mxoa","subAppId":""}'
BAD = b'{"applId":'


def _rows(spark, spec):
    """spec: list of (part_no, payload); made-up records, offsets in order."""
    rows = [("shop_web" if i % 2 else "shop_app", part, i, None, b"k", v)
            for i, (part, v) in enumerate(spec)]
    return route(decode(spark.createDataFrame(rows, RAW_ENVELOPE)), RULES)


def test_hundred_corrupt_records_are_skipped(spark):
    rows = _rows(spark, [(0, BAD)] * 100 + [(0, GOOD)] * 3)
    assert router_output(rows, limit=100).count() == 3


def test_the_hundred_and_first_fails_the_job(spark):
    spec = []
    for i in range(101):
        spec += [(0, BAD), (0, GOOD)]
    with pytest.raises(Exception, match="budget exceeded"):
        router_output(_rows(spark, spec), limit=100).count()


def test_budget_is_per_partition_number(spark):
    rows = _rows(spark, [(0, BAD)] * 60 + [(1, BAD)] * 60 + [(1, GOOD)])
    assert router_output(rows, limit=100).count() == 1


def test_size_gate_boundary(spark):
    key = "k"
    base = '{"applId":"mxoa","subAppId":"","pad":""}'
    room = 200 - len(key) - len(base)
    exact = base[:-2] + "x" * room + '"}'
    over = base[:-2] + "x" * (room + 1) + '"}'
    df = spark.createDataFrame([(key, exact), (key, over), (None, exact)], "key_text string, compact string")
    kept, aside = size_gate(df, 200)
    assert sorted(r.size_bytes for r in kept.collect()) == [199, 200]
    assert [r.size_bytes for r in aside.collect()] == [201]


def test_frequent_items_guarantees(spark):
    import random
    from collections import Counter

    from eventrail.operators.sketches import frequent_items

    # Made-up skewed items over two groups, spread over many tasks.
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b"):
        for i in range(20_000):
            r = rnd.random()
            item = "hot" if r < 0.3 else f"w{int(r * 120)}" if r < 0.6 else f"c{rnd.randrange(50_000)}"
            rows.append((g, item))
    df = spark.createDataFrame(rows, "g string, item string").repartition(16)
    got = {(r.g, r.item): r.estimate for r in frequent_items(df, ["g"], "item", 0.01, k=100).collect()}
    for g in ("a", "b"):
        c = Counter(i for gg, i in rows if gg == g)
        n = sum(c.values())
        for item, cnt in c.items():
            if cnt >= 0.01 * n:
                assert (g, item) in got and 0 <= cnt - got[(g, item)] <= n / 101
            elif cnt < 0.01 * n - n / 101:
                assert (g, item) not in got


def test_audit_tap_reports_records(spark):
    from pyspark.sql import Observation

    from eventrail.operators.quality import audit_tap

    rows = _rows(spark, [(0, GOOD), (1, GOOD), (0, BAD)])
    seen = Observation("mx-od")
    tapped = audit_tap(rows.where("status = 'routed'"), "mx-od", seen).collect()
    assert [(r.label, r.key, r.value) for r in tapped] == [("mx-od", "k", GOOD.decode())] * 2
    assert seen.get["records"] == 2
