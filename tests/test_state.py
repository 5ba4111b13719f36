"""Keyed state, stream time and snapshots against the record-by-record model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventrail.operators import state as S
from eventrail.sources.topics import read_changelog
from tests.model import replay_state


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def changelog(request, spark):
    return read_changelog(spark, request.getfixturevalue(request.param))


@pytest.mark.parametrize("interval_ms,width", [(1000, 7), (86_400_000, 1 << 16)])
def test_snapshots_match_replay(changelog, interval_ms, width):
    rows = _rows(changelog)
    ticks, snaps, _, _ = replay_state(rows, interval_ms)
    got = S.snapshots(S.changelog_records(changelog), interval_ms, width, bucket=5).collect()
    got = sorted((r.part_no, r.tick_seq, r.tick_ts, r.key, r.value) for r in got)
    assert got == sorted(snaps)
    tl = S.tick_list(S.changelog_records(changelog), interval_ms, width).collect()
    assert sorted((r.part_no, r.tick_seq, r.tick_ts, r.prev_tick_ts) for r in tl) == sorted(ticks)


def test_snapshot_sizes_sum_to_snapshots(changelog):
    rows = _rows(changelog)
    ticks, snaps, _, _ = replay_state(rows, 1000)
    sizes = S.snapshot_sizes(S.changelog_records(changelog), 1000, 5).collect()
    expected = {}
    for p, seq, *_ in snaps:
        expected[(p, seq)] = expected.get((p, seq), 0) + 1
    got = {(r.part_no, r.tick_seq): r.live_keys for r in sizes}
    assert len(got) == len(ticks)
    assert {k: v for k, v in got.items() if v} == expected


def test_misses_and_late_records(changelog):
    rows = _rows(changelog)
    _, _, misses, late = replay_state(rows, 1000)
    recs = S.changelog_records(changelog)
    got = sorted((r.part_no, r.seq, r.miss) for r in S.misses(recs, 3).collect())
    assert got == sorted(misses)
    got_late = sorted((r.part_no, r.seq, r.lateness_us) for r in S.late_records(recs, width=11).collect())
    assert got_late == sorted(late)


def test_latest_and_merge_split(spark, changelog):
    rows = [r for r in _rows(changelog) if r["key"] is not None]
    latest = {}
    for r in rows:
        k = (r["part_no"], r["key"])
        if k not in latest or r["seq"] > latest[k]["seq"]:
            latest[k] = r
    live = sorted((p, k, r["value"], r["seq"]) for (p, k), r in latest.items() if r["value"] is not None)
    got = sorted((r.part_no, r.key, r.value, r.seq) for r in S.live_state(changelog).collect())
    assert got == live
    # Two merges split at a per-partition offset, then a re-merge of old records.
    mid = changelog.approxQuantile("seq", [0.5], 0.0)[0]
    first = S.merge_state(None, changelog.where(F.col("seq") <= mid))
    second = S.merge_state(first, changelog.where(F.col("seq") > mid))
    again = S.merge_state(second, changelog.where(F.col("seq") <= mid))
    got2 = sorted((r.part_no, r.key, r.value, r.seq) for r in again.where("value is not null").collect())
    assert got2 == live


def test_value_history(changelog):
    rows = [r for r in _rows(changelog) if r["key"] is not None]
    seen = {}
    for r in rows:
        seen.setdefault((r["part_no"], r["seq"]), r)
    per_key = {}
    for r in sorted(seen.values(), key=lambda r: r["seq"]):
        per_key.setdefault((r["part_no"], r["key"]), []).append(r)
    expected = []
    for (p, k), recs in per_key.items():
        for i, r in enumerate(recs):
            if r["value"] is None:
                continue
            nxt = recs[i + 1] if i + 1 < len(recs) else None
            expected.append((p, k, r["value"], r["seq"], nxt["seq"] if nxt else None))
    got = S.value_history(S.changelog_records(changelog), 4).collect()
    assert sorted((r.part_no, r.key, r.value, r.from_seq, r.to_seq) for r in got) == sorted(expected)


@pytest.mark.parametrize("interval_ms", [1000, 86_400_000])
def test_snapshot_changes_rebuild_snapshots(changelog, interval_ms):
    rows = _rows(changelog)
    ticks, snaps, _, _ = replay_state(rows, interval_ms)
    full = {}
    for p, seq, _, k, v in snaps:
        full.setdefault((p, seq), {})[k] = v
    expected = []
    by_part = {}
    for p, seq, *_ in sorted(ticks):
        by_part.setdefault(p, []).append(seq)
    for p, seqs in by_part.items():
        prev = {}
        for seq in seqs:
            cur = full.get((p, seq), {})
            for k, v in cur.items():
                if prev.get(k) != v:
                    expected.append((p, seq, k, v, "upsert"))
            for k in prev:
                if k not in cur:
                    expected.append((p, seq, k, None, "delete"))
            prev = cur
    got = S.snapshot_changes(S.changelog_records(changelog), interval_ms, 3).collect()
    got_set = {(r.part_no, r.tick_seq, r.key, r.value, r.change) for r in got}
    assert len(got_set) == len(got) and got_set == set(expected)


def test_versioned_state_table_merges(spark, changelog, tmp_path):
    from eventrail.plans.snapshotter import merge_into_table

    mid = changelog.approxQuantile("seq", [0.5], 0.0)[0]
    table = str(tmp_path / "state")
    v = merge_into_table(spark, table, 0, changelog.where(F.col("seq") <= mid))
    v = merge_into_table(spark, table, v, changelog.where(F.col("seq") > mid))
    v = merge_into_table(spark, table, v, changelog.where(F.col("seq") <= mid))
    got = spark.read.parquet(f"{table}/v{v}").where("value is not null")
    want = S.live_state(changelog)
    assert sorted(tuple(r) for r in got.select("part_no", "key", "value", "seq").collect()) == \
        sorted(tuple(r) for r in want.select("part_no", "key", "value", "seq").collect())


def test_merges_write_only_touched_buckets(spark, changelog, tmp_path):
    from eventrail.operators.state import merge_state
    from eventrail.plans.snapshotter import merge_into_buckets

    table = tmp_path / "state"
    rows = lambda df: sorted(map(repr, df.select("part_no", "key", "seq", "value").collect()))
    merge_into_buckets(spark, str(table), changelog)
    files = {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in table.glob("bucket=*")}
    one = changelog.where("key IS NOT NULL").orderBy(F.desc("seq")).limit(1)
    change = one.withColumns({"seq": F.col("seq") + 1, "value": F.lit("changed")})
    merge_into_buckets(spark, str(table), change)
    merge_into_buckets(spark, str(table), change)
    after = {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in table.glob("bucket=*")}
    assert len(files) > 10 and sum(files[b] != after[b] for b in files) == 1
    assert rows(spark.read.parquet(str(table))) == rows(merge_state(None, changelog.unionByName(change)))


def test_buckets_of_ticks_are_spread_over_tasks(spark):
    """One task per core would leave cores idle while the fullest one writes."""
    changes = spark.range(400).selectExpr("'t' topic", "0 part_no", "id seq", "timestamp_seconds(id) ts",
                                          "'k' key", "'v' value")
    found = S.snapshots(changes, 1000, bucket=10)
    held = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 400 and max(r["count"] for r in held) <= 50


def test_snapshot_files_hold_whole_microseconds(spark, tmp_path):
    import pyarrow.parquet as pq

    from eventrail.plans.snapshotter import SNAPSHOT_TOPIC, run_snapshotter
    from eventrail.sources.sinks import TIME_FORMAT

    before = spark.conf.get(TIME_FORMAT)
    changes = spark.range(3).selectExpr("'t' topic", "0 part_no", "id seq", "timestamp_millis(id * 1000 + 7) ts",
                                        "'k' key", "'v' value")
    found = run_snapshotter(spark, changes, str(tmp_path)).select("tick_seq", F.unix_micros("tick_ts")).collect()
    assert sorted(map(tuple, found)) == [(0, 7_000), (1, 1_007_000), (2, 2_007_000)]
    for file in (tmp_path / SNAPSHOT_TOPIC).glob("*.parquet"):
        assert pq.ParquetFile(file).schema.column(2).physical_type == "INT64"
    assert spark.conf.get(TIME_FORMAT) == before
