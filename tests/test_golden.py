"""Small hand-made changelogs: snapshots, misses and the keyed processor, batch and stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventrail.operators import state as S
from eventrail.operators.keyed import process_keyed
from eventrail.plans.processors import CHANGE_SCHEMA, ChangeTracker
from eventrail.sources.topics import TEXT_ENVELOPE, read_topics_stream

EPOCH = dt.datetime(1970, 1, 1)


def ms(n):
    return EPOCH + dt.timedelta(milliseconds=n)


# A made-up changelog of one partition with a late record, a delete, a long
# gap and a record that no tick sees.
ROWS = [(0, 100, "a", "1"), (1, 900, "b", "2"), (2, 1000, "a", "3"), (3, 500, "c", "4"),
        (4, 1500, "b", None), (5, 5200, "a", "5"), (6, 5900, "b", "6")]
EXPECTED_TICKS = [(0, ms(100)), (2, ms(1000)), (5, ms(5200))]
EXPECTED_SNAPSHOTS = {(0, "a", "1"), (2, "a", "3"), (2, "b", "2"), (5, "a", "5"), (5, "c", "4")}


@pytest.fixture(scope="module")
def changelog(spark):
    rows = [("shelf_state", 0, seq, ms(t), k, v) for seq, t, k, v in ROWS]
    # Repeated deliveries and a NULL key, which change nothing.
    rows += [rows[2], rows[5], ("shelf_state", 0, 7, ms(9000), None, "x")]
    return spark.createDataFrame(rows, TEXT_ENVELOPE)


def test_batch_snapshots(changelog):
    recs = S.changelog_records(changelog)
    snaps = {(r.tick_seq, r.key, r.value) for r in S.snapshots(recs, 1000).collect()}
    assert snaps - {(7, "a", "5"), (7, "b", "6"), (7, "c", "4")} == EXPECTED_SNAPSHOTS
    ticks = [(r.tick_seq, r.tick_ts) for r in S.tick_list(recs, 1000).orderBy("tick_seq").collect()]
    assert ticks == EXPECTED_TICKS
    miss = {r.seq: r.miss for r in S.misses(recs).collect()}
    assert miss == {0: True, 1: True, 2: False, 3: True, 4: False, 5: False, 6: True}
    final = {(r.key, r.value) for r in S.live_state(recs).collect()}
    assert final == {("a", "5"), ("b", "6"), ("c", "4")}


def test_all_null_values_give_empty_snapshots(spark):
    rows = [("shelf_state", 0, seq, ms(t), k, None) for seq, t, k, _ in ROWS]
    recs = S.changelog_records(spark.createDataFrame(rows, TEXT_ENVELOPE))
    assert S.snapshots(recs, 1000).count() == 0
    assert all(r.miss for r in S.misses(recs).collect())
    assert [r.live_keys for r in S.snapshot_sizes(recs, 1000).collect()] == [0, 0, 0]


def test_keyed_processor_matches_misses(changelog):
    recs = S.changelog_records(changelog).where(F.col("key").isNotNull())
    out = process_keyed(recs.select("part_no", "key", "seq", "ts", "value"), ChangeTracker,
                        ["part_no", "key"], ["seq"], CHANGE_SCHEMA).collect()
    assert {r.seq: r.miss for r in out} == {r.seq: r.miss for r in S.misses(recs).collect()}
    assert {r.seq: r.version for r in out if r.key == "a"} == {0: 1, 2: 2, 5: 3}


def test_keyed_processor_on_a_stream(spark, changelog, tmp_path):
    from eventrail.streaming.keyed import process_keyed_stream

    src, sink, ck = (str(tmp_path / n) for n in ("src", "sink", "ck"))
    os.makedirs(src)
    rows = changelog.where(F.col("key").isNotNull()).orderBy("seq")
    for i, part in enumerate((rows.where("seq <= 2"), rows.where("seq > 2"))):
        out = str(tmp_path / f"stage{i}")
        part.coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.startswith("part-"):
                target = os.path.join(src, f"f{i}.parquet")
                os.rename(os.path.join(out, name), target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))
        stream = read_topics_stream(spark, src, None, TEXT_ENVELOPE, max_files_per_trigger=1)
        q = process_keyed_stream(stream.select("part_no", "key", "seq", "ts", "value"), ChangeTracker,
                                 ["part_no", "key"], ["seq"], CHANGE_SCHEMA, sink, ck)
        q.awaitTermination()
        assert q.exception() is None
    got = {(r.seq, r.miss, r.version) for r in spark.read.parquet(sink).collect()}
    recs = S.changelog_records(changelog).where(F.col("key").isNotNull())
    batch = process_keyed(recs.select("part_no", "key", "seq", "ts", "value"), ChangeTracker,
                          ["part_no", "key"], ["seq"], CHANGE_SCHEMA).collect()
    assert got == {(r.seq, r.miss, r.version) for r in batch}


def test_keyed_processor_closes_on_a_stream(spark, tmp_path):
    from eventrail.operators.keyed import KeyedProcessor
    from eventrail.streaming.keyed import process_keyed_stream

    class Summer(KeyedProcessor):
        def init(self, key, store):
            store["sum"] = 0

        def process(self, key, record, store):
            store["sum"] += record["n"]
            return ()

        def close(self, key, store):
            yield (key[0], store["sum"])

    # Made-up readings; a zero ends its key, and key "b" has not ended yet.
    src = str(tmp_path / "src")
    spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("a", 3, 0), ("a", 4, 2), ("a", 5, 0), ("b", 1, 9)],
                          "k string, seq long, n long").write.parquet(src)
    stream = spark.readStream.schema("k string, seq long, n long").parquet(src)
    q = process_keyed_stream(stream, Summer, ["k"], ["seq"], "k string, total long", str(tmp_path / "sink"),
                             str(tmp_path / "ck"), ends=lambda r: r["n"] == 0)
    q.awaitTermination()
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "sink")).collect()) == [("a", 2), ("a", 12)]


def test_incremental_rerun_adds_no_rows(spark, tmp_path):
    from eventrail.sources.sinks import run_incremental

    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    rows = [("shelf_state", 0, seq, ms(t), k, v) for seq, t, k, v in ROWS]
    spark.createDataFrame(rows, TEXT_ENVELOPE).coalesce(1).write.parquet(str(tmp_path / "stage"))
    for name in os.listdir(tmp_path / "stage"):
        if name.startswith("part-"):
            os.rename(str(tmp_path / "stage" / name), os.path.join(src, "f0.parquet"))

    def stream():
        return read_topics_stream(spark, src, None, TEXT_ENVELOPE)

    assert run_incremental(stream(), out, ck) == len(ROWS)
    assert run_incremental(stream(), out, ck) == 0
    assert spark.read.parquet(out).count() == len(ROWS)
