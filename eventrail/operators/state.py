"""Keyed state from a changelog: upserts, deletes, misses, stream time and snapshots.

State is kept per input partition (``part_no``) and key.  A record's value
replaces the key's value; a NULL value deletes the key; the empty string is a
value.  Keys compare exactly.  Records with a NULL key are set aside and
change nothing.

Stream time of a partition is the largest record time seen so far, in
milliseconds.  A record *ticks* when it is the partition's first record or
when it raises ``floor(stream_time_ms / interval_ms)``; late records update
state but never tick, and a long gap gives one tick.  At each tick the
snapshotter emits every key holding a value in that partition, including the
effect of the ticking record.

Order-dependent steps use the chunked scans of ``eventrail.operators.ordered``
so that neither a large partition nor a hot key is processed by one task.
Snapshots are generated without a range join: each record learns the number
of the first tick that sees it, a version of a key lives until the first tick
of the key's next record, and the range of tick numbers is exploded and
equi-joined to the ticks.  Work is proportional to the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.operators.ordered import (SEQ_CHUNK, neighbour, running_max, running_sum,
                                         seq_chunk)
from eventrail.operators.records import distinct_records
from eventrail.session import materialize

DAY_MS = 86_400_000
SECOND_MS = 1_000
# Tasks per core that make snapshots, unless the session's own setting asks for more.
TASKS_PER_CORE = 16


def changelog_records(df: DataFrame) -> DataFrame:
    """Each changelog record once (repeated deliveries collapse)."""
    return distinct_records(df, ["ts", "key", "value"]).select(
        "topic", "part_no", "seq", "ts", "key", "value")


def keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("key").isNotNull())


def latest_by_key(records: DataFrame) -> DataFrame:
    """Per (part_no, key): the record with the largest seq (tombstones included).

    An associative aggregate: copies and partial results combine before the
    shuffle, so a hot key costs one partial row per task.
    """
    latest = F.max_by(F.struct("topic", "seq", "ts", "value"), F.col("seq"))
    return (keyed(records).groupBy("part_no", "key").agg(latest.alias("l"))
            .select(F.col("l.topic").alias("topic"), "part_no", F.col("l.seq").alias("seq"),
                    F.col("l.ts").alias("ts"), "key", F.col("l.value").alias("value")))


def live_state(records: DataFrame) -> DataFrame:
    """Current value per (part_no, key), deletes applied."""
    return latest_by_key(records).where(F.col("value").isNotNull()).select(
        "part_no", "key", "value", "seq", "ts")


def state_as_of(records: DataFrame, cutoff) -> DataFrame:
    """State as it stood at record time ``cutoff`` (records at or after it ignored)."""
    return live_state(records.where(F.col("ts") < F.lit(cutoff).cast("timestamp")))


def value_history(records: DataFrame, width: int = SEQ_CHUNK) -> DataFrame:
    """Validity intervals: each value a key held, from its record to the key's next record."""
    chunk = seq_chunk("seq", width)
    nxt = neighbour(keyed(records), ["part_no", "key"], ["seq"], chunk, ["seq", "ts"],
                    direction="next", prefix="next_")
    return nxt.where(F.col("value").isNotNull()).select(
        "part_no", "key", "value", F.col("seq").alias("from_seq"), F.col("ts").alias("from_ts"),
        F.col("next_seq").alias("to_seq"), F.col("next_ts").alias("to_ts"))


def misses(records: DataFrame, width: int = SEQ_CHUNK, also: tuple[str, ...] = ()) -> DataFrame:
    """Flag records whose key held no value just before them in their partition; ``also`` names further columns to keep."""
    chunk = seq_chunk("seq", width)
    prev = neighbour(keyed(records), ["part_no", "key"], ["seq"], chunk, ["value"],
                     direction="previous", prefix="prev_")
    return prev.select("part_no", "seq", "ts", "key", "value", *also,
                       (~F.col("prev_exists") | F.col("prev_value").isNull()).alias("miss"))


def late_records(records: DataFrame, by: list[str] = ["part_no"],
                 width: int = SEQ_CHUNK) -> DataFrame:
    """Records whose time is below the largest time of earlier records of their group.

    Adds ``stream_us`` (largest earlier time, microseconds) and
    ``lateness_us``; keeps only late records.
    """
    chunk = seq_chunk("seq", width)
    st = running_max(records, by, ["seq"], chunk, F.unix_micros("ts"), "stream_us",
                     inclusive=False)
    return (st.where(F.col("stream_us") > F.unix_micros("ts"))
            .withColumn("lateness_us", F.col("stream_us") - F.unix_micros("ts")))


def with_ticks(records: DataFrame, interval_ms: int, width: int = SEQ_CHUNK) -> DataFrame:
    """Stream time and tick flags of keyed records, per partition in seq order.

    Adds ``stream_ms`` (after the record), ``is_tick`` and ``tick_no`` (ticks
    so far, this record included).
    """
    chunk = seq_chunk("seq", width)
    ms = F.floor(F.unix_micros("ts") / 1000).cast("long")
    d = running_max(keyed(records), ["part_no"], ["seq"], chunk, ms, "_prev_ms", inclusive=False)
    d = d.withColumn("stream_ms", F.when(F.col("_prev_ms").isNull(), ms)
                     .otherwise(F.greatest("_prev_ms", ms)))
    tick = F.col("_prev_ms").isNull() | (
        F.floor(F.col("stream_ms") / interval_ms) > F.floor(F.col("_prev_ms") / interval_ms))
    d = d.withColumn("is_tick", tick).drop("_prev_ms")
    return running_sum(d, ["part_no"], ["seq"], chunk, F.col("is_tick").cast("long"), "tick_no")


def ticks(records: DataFrame, interval_ms: int, width: int = SEQ_CHUNK) -> DataFrame:
    """One row per tick: part_no, tick_no, tick_seq, tick_ts."""
    return (with_ticks(records, interval_ms, width).where("is_tick")
            .select("part_no", "tick_no", F.col("seq").alias("tick_seq"),
                    F.timestamp_millis("stream_ms").alias("tick_ts")))


def tick_list(records: DataFrame, interval_ms: int, width: int = SEQ_CHUNK) -> DataFrame:
    """Ticks with the previous tick's time in the partition."""
    t = materialize(ticks(records, interval_ms, width))
    tick_chunk = seq_chunk("tick_no", width)
    prev = neighbour(t, ["part_no"], ["tick_no"], tick_chunk, ["tick_ts"], prefix="prev_")
    return prev.select("part_no", "tick_seq", "tick_ts", "prev_tick_ts")


def _version_ranges(records: DataFrame, interval_ms: int, width: int,
                    from_seq: DataFrame | None):
    """Per key version with a value: the range [lo, hi] of tick numbers that see it."""
    chunk = seq_chunk("seq", width)
    t = with_ticks(records, interval_ms, width).select(
        "part_no", "seq", "key", "value", "stream_ms", "is_tick", "tick_no")
    t = materialize(t.withColumn("first_tick", F.col("tick_no") - F.col("is_tick").cast("long") + 1))
    tick_rows = t.where("is_tick").select(
        "part_no", "tick_no", F.col("seq").alias("tick_seq"),
        F.timestamp_millis("stream_ms").alias("tick_ts"))
    bounds = tick_rows.groupBy("part_no").agg(F.max("tick_no").alias("last_tick"))
    if from_seq is not None:
        start = (tick_rows.join(from_seq, "part_no", "left")
                 .where(F.col("from_seq").isNull() | (F.col("tick_seq") >= F.col("from_seq")))
                 .groupBy("part_no").agg(F.min("tick_no").alias("lo_tick")))
        bounds = bounds.join(start, "part_no", "inner")
    else:
        bounds = bounds.withColumn("lo_tick", F.lit(1).cast("long"))
    versions = neighbour(t.select("part_no", "seq", "key", "value", "first_tick"),
                         ["part_no", "key"], ["seq"], chunk, ["first_tick"],
                         direction="next", prefix="next_")
    versions = (versions.where(F.col("value").isNotNull()).join(bounds, "part_no")
                .withColumn("lo", F.greatest("first_tick", "lo_tick"))
                .withColumn("hi", F.coalesce(F.col("next_first_tick") - 1, F.col("last_tick")))
                .where(F.col("lo") <= F.col("hi")))
    return versions, tick_rows


def snapshots(records: DataFrame, interval_ms: int, width: int = SEQ_CHUNK,
              from_seq: DataFrame | None = None, bucket: int = 1024) -> DataFrame:
    """Full keyed state of each partition at every tick of stream time.

    ``from_seq`` (part_no, from_seq) restricts the output to ticks caused by
    records at or after that offset; earlier records still build the state.

    Tick numbers are dense (1, 2, ... per partition), so ticks are grouped
    into buckets of ``bucket`` consecutive ticks, each one row holding its
    ticks in order.  A key version is copied to the buckets its range
    overlaps and joined to them; its snapshot rows are then sliced out of the
    bucket's array and exploded after the join.  The shuffle carries versions
    and ticks, never the (keys x ticks) output.
    """
    versions, tick_rows = _version_ranges(records, interval_ms, width, from_seq)
    b = F.lit(bucket)
    ticks_b = (tick_rows.withColumn("_b", F.floor((F.col("tick_no") - 1) / b).cast("long"))
               .groupBy("part_no", "_b")
               .agg(F.sort_array(F.collect_list(F.struct("tick_no", "tick_seq", "tick_ts"))).alias("_ticks")))
    first_b = F.floor((F.col("lo") - 1) / b).cast("long")
    last_b = F.floor((F.col("hi") - 1) / b).cast("long")
    versions_b = versions.select("part_no", "key", "value", "lo", "hi",
                                 F.explode(F.sequence(first_b, last_b)).alias("_b"))
    # A fixed count, which adaptive execution does not merge: few versions make many rows.
    # Several tasks per bucket keep most buckets apart, so that no task gets many of them.
    spark = records.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                min(4 * ticks_b.select("part_no", "_b").distinct().count(),
                    TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    versions_b = versions_b.repartition(tasks, "part_no", "_b")
    base = F.col("_b") * b
    start = F.greatest(F.col("lo"), base + 1) - base
    end = F.least(F.col("hi"), base + b) - base
    return (versions_b.join(ticks_b, ["part_no", "_b"])
            .select("part_no", "key", "value",
                    F.inline(F.slice("_ticks", start.cast("int"), (end - start + 1).cast("int"))))
            .select("part_no", "tick_seq", "tick_ts", "key", "value"))


def snapshot_sizes(records: DataFrame, interval_ms: int, width: int = SEQ_CHUNK) -> DataFrame:
    """Number of live keys at every tick, without materialising the snapshots.

    Each version adds one at its first tick and removes one after its last;
    a running sum over tick numbers gives the count at each tick.
    """
    versions, tick_rows = _version_ranges(records, interval_ms, width, None)
    deltas = versions.select("part_no", F.explode(F.array(
        F.struct(F.col("lo").alias("tick_no"), F.lit(1).alias("d")),
        F.struct((F.col("hi") + 1).alias("tick_no"), F.lit(-1).alias("d")))).alias("e")).select(
        "part_no", F.col("e.tick_no").alias("tick_no"), F.col("e.d").alias("d"))
    per_tick = deltas.groupBy("part_no", "tick_no").agg(F.sum("d").alias("d"))
    all_ticks = tick_rows.join(per_tick, ["part_no", "tick_no"], "left").fillna(0, ["d"])
    tick_chunk = seq_chunk("tick_no", width)
    sized = running_sum(all_ticks, ["part_no"], ["tick_no"], tick_chunk, F.col("d"), "live_keys")
    return sized.select("part_no", "tick_seq", "tick_ts", "live_keys")


def merge_state(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge changelog records into a state table that keeps tombstones.

    The table holds, per (part_no, key), the latest record merged so far,
    deletes included as NULL values, so merges in any split and re-merges of
    old records give the same table.
    """
    latest = latest_by_key(changes).select("part_no", "key", "value", "seq", "ts")
    if current is None:
        return latest
    both = current.select("part_no", "key", "value", "seq", "ts").unionByName(latest)
    pick = F.max_by(F.struct("value", "seq", "ts"), F.col("seq"))
    return both.groupBy("part_no", "key").agg(pick.alias("l")).select(
        "part_no", "key", F.col("l.value").alias("value"), F.col("l.seq").alias("seq"),
        F.col("l.ts").alias("ts"))


def snapshot_changes(records: DataFrame, interval_ms: int, width: int = SEQ_CHUNK) -> DataFrame:
    """Per tick, only the keys whose value changed since the partition's previous tick.

    Rows: part_no, tick_seq, tick_ts, key, value and change (``upsert`` with
    the new value, or ``delete`` with NULL).  Replaying the changes in tick
    order rebuilds every full snapshot, at a fraction of its size.  A version
    is an upsert at its first tick unless the key's previous version ended at
    the tick before with the same value; a key is deleted at the tick after
    its version's last one unless its next version starts right there.
    """
    versions, tick_rows = _version_ranges(records, interval_ms, width, None)
    v = versions.select("part_no", "key", "value", "lo", "hi", "last_tick")
    tick_chunk = seq_chunk("lo", width)
    v = neighbour(v, ["part_no", "key"], ["lo"], tick_chunk, ["hi", "value"], prefix="prev_")
    v = neighbour(v, ["part_no", "key"], ["lo"], tick_chunk, ["lo"], direction="next", prefix="next_")
    upserts = v.where(~F.col("prev_exists") | (F.col("prev_hi") < F.col("lo") - 1)
                      | (F.col("prev_value") != F.col("value"))).select(
        "part_no", "key", "value", F.col("lo").alias("tick_no"), F.lit("upsert").alias("change"))
    deletes = v.where((F.col("hi") < F.col("last_tick"))
                      & (~F.col("next_exists") | (F.col("next_lo") > F.col("hi") + 1))).select(
        "part_no", "key", F.lit(None).cast("string").alias("value"),
        (F.col("hi") + 1).alias("tick_no"), F.lit("delete").alias("change"))
    return upserts.unionByName(deletes).join(tick_rows, ["part_no", "tick_no"]).select(
        "part_no", "tick_seq", "tick_ts", "key", "value", "change")
