"""Activity periods on a small stream made up for the test: late records, copies, a restart."""

from __future__ import annotations

import datetime as dt
import os

from eventrail.sources.topics import RAW_ENVELOPE, read_topics_stream
from eventrail.streaming import periods

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2025, 6, 2)


def record(seq: int, hours: float, key: bytes | None):
    return "t", 0, seq, START + hours * HOUR, key, None


def test_late_records_join_periods_once(spark, tmp_path):
    batches = [
        [record(0, 0, b"a"), record(1, 40, b"a"), record(2, 5, b"b"), record(3, 1, None)],
        [record(4, 20, b"a"), record(1, 40, b"a"), record(5, 100, b"b")],  # joins both periods of a; a copy
        [record(6, 64, b"a"), record(7, 64.01 + 24, b"a"), record(8, 300, b"c")],  # exactly and just over a day apart
        [record(9, 290, b"c"), record(10, 600, None)],
    ]
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    os.makedirs(source)

    def land(number):
        spark.createDataFrame(batches[number], RAW_ENVELOPE).coalesce(1).write.parquet(str(tmp_path / f"b{number}"))
        part = next((tmp_path / f"b{number}").glob("part-*.parquet"))
        os.rename(part, f"{source}/{number}.parquet")
        os.utime(f"{source}/{number}.parquet", (1_700_000_000 + number, 1_700_000_000 + number))

    for numbers in ((0, 1), (2, 3)):
        for number in numbers:
            land(number)
        stream = read_topics_stream(spark, source, None, RAW_ENVELOPE, max_files_per_trigger=1)
        periods.start_activity_periods(stream, sink, checkpoint).awaitTermination()
    found = sorted((bytes(r.key), (r.start_ts - START) / HOUR, (r.end_ts - START) / HOUR, r.records)
                   for r in spark.read.parquet(sink).collect())
    assert found == [(b"a", 0, 64, 4), (b"a", 88.01, 88.01, 1), (b"b", 5, 5, 1), (b"b", 100, 100, 1), (b"c", 290, 300, 2)]
