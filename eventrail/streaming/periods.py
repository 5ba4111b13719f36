"""Periods of activity per key on a stream, followed by a caller's processor.

A period is a run of one key's records, each within ``gap`` of the next.  A late
record extends the period it belongs to, or joins two that were apart so far.
Open periods lie in a table in the checkpoint folder with the caller's store of
each.  A micro-batch streams them and the new records through tasks key by key.
Once the time reached rules out further records, a period is closed and emitted,
so every period comes out once whatever the order of arrival.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventrail.operators.keyed import KeyedProcessor
from eventrail.session import materialize
from eventrail.streaming.common import Store, use_rocksdb_state, write_batch_folder
from eventrail.streaming.router import RECORD_COLS, _start

DAY_US = 86_400_000_000
# Rows exactly at the watermark count as late, so it trails a little more than records do.
LATENESS = "7 days 1 second"


class PeriodProcessor(KeyedProcessor):
    """A keyed processor whose key is in one period at a time: ``init`` opens it, ``close`` ends it.

    Records of a period may come in any order.  Stores hold JSON values.
    """

    def merge(self, key: tuple, store: dict, other: dict) -> None:
        """Called when a late record joins two periods: put ``other`` into ``store``."""


class Periods:
    """Follows keys in turn; an open period is [first time, last time, caller's store]."""

    def __init__(self, factory, gap_us: int, reached: int):
        self.proc, self.gap_us, self.reached = factory(), gap_us, reached

    def take(self, key: tuple, record: dict, periods: list) -> None:
        """Put a record into its period, opening or joining periods as needed."""
        at = int(record["ts_us"])
        near = [p for p in periods if p[0] - self.gap_us <= at <= p[1] + self.gap_us]
        if near:
            period = near[0]
        else:
            period = [at, at, {}]
            self.proc.init(key, period[2])
            periods.append(period)
        self.proc.process(key, record, period[2])
        for other in near[1:]:
            self.proc.merge(key, period[2], other[2])
            periods.remove(other)
        period[0] = min(at, *[p[0] for p in near], period[0])
        period[1] = max(at, *[p[1] for p in near], period[1])

    def end(self, key: tuple, periods: list) -> tuple[list, list]:
        """The rows of the key's ended periods, and the periods still open."""
        ended = [p for p in periods if p[1] + self.gap_us < self.reached]
        return ([row for p in sorted(ended, key=lambda p: p[:2]) for row in self.proc.close(key, p[2])],
                [p for p in periods if p[1] + self.gap_us >= self.reached])


def start_periods(stream: DataFrame, factory, key_cols: list[str], schema: T.StructType, sink: str, checkpoint: str,
                  lateness: str = LATENESS, gap_us: int = DAY_US, finish=lambda rows: rows,
                  trigger: dict | None = None) -> StreamingQuery:
    """Run a ``PeriodProcessor`` over a stream with ``key_cols`` (strings), ``ts`` and ``ts_us``, its time in microseconds.

    Records without a key only advance the time.  ``finish`` shapes the rows of a
    batch's ended periods, which have ``schema``, for the sink.
    """
    keys = ", ".join(f"{c} string" for c in key_cols)
    # The row without a key holds the largest time seen.
    store = Store(checkpoint, f"{keys}, held string")
    fields = schema.fieldNames()
    both = T.StructType([*T._parse_datatype_string(f"{keys}, held string").fields,
                         *[T.StructField(f"_{f.name}", f.dataType) for f in schema]])
    keyed = " AND ".join(f"{c} IS NOT NULL" for c in key_cols)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch, before = materialize(batch), store.before(spark, batch_id)
        times = batch.select("ts").unionByName(before.where(f"NOT ({keyed})").select(
            F.timestamp_micros(F.col("held").cast("long")).alias("ts")))
        clock, reached = times.agg(F.unix_micros(F.max("ts")), F.unix_micros(
            F.max("ts") - F.expr(f"INTERVAL {lateness}"))).first()

        def follow(frames):
            periods = Periods(factory, gap_us, reached)
            key, known = None, []

            def leave():
                """Rows of the key just followed: those of its ended periods, then what stays open."""
                ended, still = periods.end(key, known)
                return [*((*[None] * len(key), None, *row) for row in ended),
                        *((*key, json.dumps(p), *[None] * len(fields)) for p in still)]

            for frame in frames:
                found = []
                for record in frame.to_dict("records"):
                    now = tuple(record[c] for c in key_cols)
                    if now != key:
                        found += leave() if key else []
                        key, known = now, []
                    held = record.pop("held")
                    if isinstance(held, str):
                        known.append(json.loads(held))
                    else:
                        periods.take(key, record, known)
                yield pd.DataFrame(found, columns=both.fieldNames(), dtype=object)
            if key:
                yield pd.DataFrame(leave(), columns=both.fieldNames(), dtype=object)

        records = batch.where(keyed).drop("ts").withColumn("held", F.lit(None).cast("string"))
        rows = before.where(keyed).unionByName(records, allowMissingColumns=True).withColumn(
            "ts_us", F.coalesce("ts_us", F.lit(0).cast("long")))
        # Open periods come before the records of their key.
        out = materialize(rows.repartition(*key_cols).sortWithinPartitions(*key_cols, F.col("held").isNull(), "ts_us")
                          .mapInPandas(follow, both))
        write_batch_folder(finish(out.where("held IS NULL").select(*[F.col(f"_{c}").alias(c) for c in fields])),
                           sink, batch_id)
        at = spark.createDataFrame([(*[None] * len(key_cols), None if clock is None else str(clock))], store.schema)
        store.keep(out.where("held IS NOT NULL").select(*key_cols, "held").unionByName(at), batch_id)

    return _start(stream, checkpoint, foreach_batch=publish, trigger=trigger)


class Activity(PeriodProcessor):
    """Counts a period's records and keeps its first and last time."""

    def init(self, key, store):
        store.update(start=None, end=None, records=0)

    def process(self, key, record, store):
        at = int(record["ts_us"])
        self.merge(key, store, {"start": at, "end": at, "records": 1})
        return ()

    def merge(self, key, store, other):
        known = [s for s in (store, other) if s["records"]]
        store.update(start=min(s["start"] for s in known), end=max(s["end"] for s in known),
                     records=store["records"] + other["records"])

    def close(self, key, store):
        yield key[0], store["start"], store["end"], store["records"]


ACTIVITY = T.StructType([T.StructField("key_hex", T.StringType()), *[
    T.StructField(name, T.LongType()) for name in ("start_us", "end_us", "records")]])


def start_activity_periods(stream: DataFrame, sink: str, checkpoint: str, lateness: str = LATENESS,
                           gap_us: int = DAY_US, trigger: dict | None = None) -> StreamingQuery:
    """Follow the activity of each record key; records without a key have none.

    Repeated deliveries are dropped; their ids are kept until the watermark passes them.
    """
    use_rocksdb_state(stream.sparkSession)
    records = stream.withWatermark("ts", lateness).dropDuplicates([*RECORD_COLS, "ts"])
    keyed = records.select(F.hex("key").alias("key_hex"), F.unix_micros("ts").alias("ts_us"), "ts")
    finish = lambda rows: rows.select(
        F.unhex("key_hex").alias("key"), F.timestamp_micros("start_us").alias("start_ts"),
        F.timestamp_micros("end_us").alias("end_ts"), "records")
    return start_periods(keyed, Activity, ["key_hex"], ACTIVITY, sink, checkpoint, lateness, gap_us, finish, trigger)
