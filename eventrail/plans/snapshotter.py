"""Jobs of the keyed-state snapshotter and the changelog tools around it.

They read the state changelog topic from its earliest record.  Repeated
deliveries of a record collapse to one; records with a NULL key are set aside.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.operators import state as S
from eventrail.session import new_run_dir, path_exists
from eventrail.sources.positions import committed_positions
from eventrail.sources.sinks import read_topic, write_snapshot_rows, write_topic
from eventrail.sources.topics import STATE_TOPIC, read_changelog, read_table

SNAPSHOT_TOPIC = "test_sink_topic"
SNAPSHOTTER_APP = "shelf-snapshotter"
# Parts of the state table that a merge can leave alone.
STATE_BUCKETS = 64
AS_OF_CUTOFF = dt.datetime(2025, 6, 9, tzinfo=dt.timezone.utc)


def replay_state_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog from its earliest offset, each record once."""
    return S.changelog_records(read_changelog(spark, data_dir))


def _records(spark, data_dir) -> DataFrame:
    return replay_state_topic(spark, data_dir)


def latest_value_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and key, the latest record's value and whether it was a delete."""
    return S.latest_by_key(read_changelog(spark, data_dir)).select(
        "key", "part_no", "seq", "ts", "value", F.col("value").isNull().alias("deleted"))


def compact_changelog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted changelog (latest record per key, tombstones kept), lazily."""
    return S.latest_by_key(read_changelog(spark, data_dir))


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog topic as a log-compacted topic would, and write it."""
    out = new_run_dir(spark, "compacted")
    write_topic(compact_changelog_rows(spark, data_dir), out, STATE_TOPIC)
    return read_topic(spark, out, STATE_TOPIC).select(
        "topic", "part_no", "seq", "ts", "key", "value")


def state_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changelog into a persisted state table and return its live rows."""
    table = new_run_dir(spark, "state-table") + "/state"
    merge_into_buckets(spark, table, read_changelog(spark, data_dir))
    return spark.read.parquet(table).where(F.col("value").isNotNull()).select("part_no", "key", "value", "seq", "ts")


def merge_into_buckets(spark: SparkSession, table: str, changes: DataFrame, buckets: int = STATE_BUCKETS) -> None:
    """Merge changelog records into a state table kept by key bucket.

    Only buckets that ``changes`` touch are read and written again; Spark's dynamic
    partition overwrite puts each in place of the old one.  The record with the
    largest offset wins, so a merge that stopped halfway is simply run again.
    ``buckets`` must stay the same for a table's lifetime.
    """
    bucket = F.pmod(F.xxhash64("part_no", "key"), F.lit(buckets)).cast("int")
    current = None
    if path_exists(spark, table):
        touched = [r.bucket for r in changes.where("key IS NOT NULL").select(bucket.alias("bucket")).distinct().collect()]
        current = spark.read.parquet(table).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = S.merge_state(current, changes).withColumn("bucket", bucket)
    (merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table))


def merge_into_table(spark: SparkSession, table_dir: str, version: int, changes: DataFrame) -> int:
    """Merge changelog records into the state table's latest version; returns the new version.

    Each merge writes a new version folder, so a failed merge leaves the
    previous version intact and readers never see a half-written table.
    """
    current = spark.read.parquet(f"{table_dir}/v{version}") if version > 0 else None
    merged = S.merge_state(current, changes)
    merged.write.mode("overwrite").parquet(f"{table_dir}/v{version + 1}")
    return version + 1


def state_as_of_time(spark: SparkSession, data_dir: str, cutoff=AS_OF_CUTOFF) -> DataFrame:
    """The keyed state as it stood at a point in record time."""
    return S.state_as_of(read_changelog(spark, data_dir), cutoff)


def state_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value a key held, with the offsets and times between which it held it."""
    return S.value_history(_records(spark, data_dir))


def state_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key held no stored value when they arrived."""
    return S.misses(_records(spark, data_dir)).select("part_no", "seq", "ts", "key", "miss")


def state_miss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: keyed records, misses, deletes, and records set aside for a NULL key."""
    records = _records(spark, data_dir)
    counts = S.misses(records).groupBy("part_no").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("miss").alias("misses"),
        F.count_if(F.col("value").isNull()).alias("deletes"))
    null_keys = records.where(F.col("key").isNull()).groupBy("part_no").agg(
        F.count(F.lit(1)).alias("null_keys"))
    return counts.join(null_keys, "part_no", "left").select(
        "part_no", "records", "misses", "deletes",
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"))


def late_state_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog records that arrive below their partition's stream time, and how late."""
    return S.late_records(_records(spark, data_dir)).select(
        "part_no", "seq", "ts", "key", "lateness_us")


def stream_time_ticks(spark: SparkSession, data_dir: str, interval_ms: int = S.SECOND_MS) -> DataFrame:
    """The ticks of stream time per partition with the previous tick's time."""
    return S.tick_list(_records(spark, data_dir), interval_ms)


def periodic_snapshots_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full keyed state of each partition whenever stream time enters a new day."""
    return S.snapshots(_records(spark, data_dir), S.DAY_MS)


def snapshot_state_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keys at every one-second tick, the size of each snapshot."""
    return S.snapshot_sizes(_records(spark, data_dir), S.SECOND_MS)


def snapshot_changes(spark: SparkSession, data_dir: str, interval_ms: int = S.SECOND_MS) -> DataFrame:
    """Per one-second tick, only the keys that changed or were deleted since the previous tick."""
    return S.snapshot_changes(_records(spark, data_dir), interval_ms)


def run_snapshotter(spark: SparkSession, changelog: DataFrame, out_dir: str,
                    interval_ms: int = S.SECOND_MS, from_seq: DataFrame | None = None) -> DataFrame:
    """Replay a changelog, write snapshots to the snapshot topic and NULL-key records aside.

    Returns the snapshot rows read back from the topic.
    """
    records = S.changelog_records(changelog)
    write_topic(records.where(F.col("key").isNull()), out_dir, "quarantine_null_key")
    snaps = S.snapshots(records, interval_ms, from_seq=from_seq)
    write_snapshot_rows(snaps, os.path.join(out_dir, SNAPSHOT_TOPIC))
    return read_topic(spark, out_dir, SNAPSHOT_TOPIC).select(
        "part_no", "tick_seq", "tick_ts", "key", "value")


def shelf_snapshotter_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshotter over the whole changelog, one-second ticks, written and read back."""
    return run_snapshotter(spark, read_changelog(spark, data_dir),
                           new_run_dir(spark, "snapshotter"))


def shelf_snapshotter_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume at the committed positions: earlier records restore state, new ticks are emitted."""
    commits = read_table(spark, data_dir, "consumer_commits")
    pos = committed_positions(commits, SNAPSHOTTER_APP, STATE_TOPIC).select(
        "part_no", F.col("committed_seq").alias("from_seq"))
    return run_snapshotter(spark, read_changelog(spark, data_dir),
                           new_run_dir(spark, "snapshotter-resume"), from_seq=pos)


def write_snapshot_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily snapshots written as text records to one fixed topic, and read back."""
    out = new_run_dir(spark, "snapshot-topic")
    snaps = S.snapshots(_records(spark, data_dir), S.DAY_MS).select(
        F.lit(SNAPSHOT_TOPIC).alias("topic"), "part_no", "tick_seq",
        F.col("tick_ts").alias("ts"), "key", "value")
    write_topic(snaps, out, SNAPSHOT_TOPIC)
    return read_topic(spark, out, SNAPSHOT_TOPIC).select(
        "topic", "part_no", "tick_seq", "ts", "key", "value")


# ------------------------------------------------------------------ SQL oracles
# The same results stated in DuckDB SQL over the input tables, for testing.

_DISTINCT_CHANGES = "(SELECT DISTINCT topic, part_no, seq, ts, key, value FROM state_changes)"

REPLAY_STATE_TOPIC_SQL = f"SELECT * FROM {_DISTINCT_CHANGES}"

LATEST_VALUE_BY_KEY_SQL = f"""
SELECT key, part_no, seq, ts, value, value IS NULL AS deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY part_no, key ORDER BY seq DESC) AS rn
  FROM {_DISTINCT_CHANGES} WHERE key IS NOT NULL) WHERE rn = 1
"""

STATE_TABLE_UPSERT_SQL = f"""
SELECT part_no, key, value, seq, ts FROM ({LATEST_VALUE_BY_KEY_SQL}) WHERE value IS NOT NULL
"""

COMPACT_CHANGELOG_SQL = f"""
SELECT topic, part_no, seq, ts, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY part_no, key ORDER BY seq DESC) AS rn
  FROM {_DISTINCT_CHANGES} WHERE key IS NOT NULL) WHERE rn = 1
"""

STATE_AS_OF_TIME_SQL = f"""
SELECT part_no, key, value, seq, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY part_no, key ORDER BY seq DESC) AS rn
  FROM {_DISTINCT_CHANGES}
  WHERE key IS NOT NULL AND ts < TIMESTAMPTZ '2025-06-09 00:00:00+00')
WHERE rn = 1 AND value IS NOT NULL
"""

STATE_VALUE_HISTORY_SQL = f"""
SELECT part_no, key, value, seq AS from_seq, ts AS from_ts, to_seq, to_ts FROM (
  SELECT *, lead(seq) OVER w AS to_seq, lead(ts) OVER w AS to_ts
  FROM {_DISTINCT_CHANGES} WHERE key IS NOT NULL
  WINDOW w AS (PARTITION BY part_no, key ORDER BY seq))
WHERE value IS NOT NULL
"""

STATE_MISSES_SQL = f"""
SELECT part_no, seq, ts, key,
       (lag(seq) OVER w IS NULL OR lag(value) OVER w IS NULL) AS miss
FROM {_DISTINCT_CHANGES} WHERE key IS NOT NULL
WINDOW w AS (PARTITION BY part_no, key ORDER BY seq)
"""

STATE_MISS_COUNTS_SQL = f"""
SELECT m.part_no, m.records, m.misses, m.deletes, coalesce(n.null_keys, 0) AS null_keys FROM (
  SELECT part_no, count(*) AS records, count(*) FILTER (WHERE miss) AS misses,
         count(*) FILTER (WHERE value IS NULL) AS deletes
  FROM (SELECT *, (lag(seq) OVER w IS NULL OR lag(value) OVER w IS NULL) AS miss
        FROM {_DISTINCT_CHANGES} WHERE key IS NOT NULL
        WINDOW w AS (PARTITION BY part_no, key ORDER BY seq))
  GROUP BY part_no) m
LEFT JOIN (SELECT part_no, count(*) AS null_keys FROM {_DISTINCT_CHANGES}
           WHERE key IS NULL GROUP BY part_no) n USING (part_no)
"""

LATE_STATE_RECORDS_SQL = f"""
SELECT part_no, seq, ts, key, epoch_us(prev_max) - epoch_us(ts) AS lateness_us FROM (
  SELECT *, max(ts) OVER (PARTITION BY part_no ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM {_DISTINCT_CHANGES})
WHERE ts < prev_max
"""

# Stream time in milliseconds (truncated) and the tick flag of each keyed record.
_TICKED = f"""
(SELECT *, prev_ms IS NULL OR stream_ms // {{interval}} > prev_ms // {{interval}} AS is_tick FROM (
  SELECT *, greatest(coalesce(prev_ms, ms), ms) AS stream_ms FROM (
    SELECT *, epoch_us(ts) // 1000 AS ms,
           max(epoch_us(ts) // 1000) OVER (PARTITION BY part_no ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ms
    FROM {_DISTINCT_CHANGES} WHERE key IS NOT NULL)))
"""

STREAM_TIME_TICKS_SQL = f"""
SELECT part_no, seq AS tick_seq, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(stream_ms)) AS tick_ts,
       lag((TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(stream_ms))) OVER (PARTITION BY part_no ORDER BY seq) AS prev_tick_ts
FROM {_TICKED.format(interval=1000)} WHERE is_tick
"""

_SNAPSHOTS = """
WITH t AS (SELECT * FROM {ticked}),
ticks AS (SELECT part_no, seq AS tick_seq, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(stream_ms)) AS tick_ts FROM t WHERE is_tick),
versions AS (SELECT part_no, key, value, seq,
                    lead(seq) OVER (PARTITION BY part_no, key ORDER BY seq) AS next_seq FROM t)
SELECT v.part_no, k.tick_seq, k.tick_ts, v.key, v.value
FROM versions v JOIN ticks k
  ON k.part_no = v.part_no AND k.tick_seq >= v.seq AND (v.next_seq IS NULL OR k.tick_seq < v.next_seq)
WHERE v.value IS NOT NULL
"""

SHELF_SNAPSHOTTER_BATCH_SQL = _SNAPSHOTS.format(ticked=_TICKED.format(interval=1000))
PERIODIC_SNAPSHOTS_DAILY_SQL = _SNAPSHOTS.format(ticked=_TICKED.format(interval=86_400_000))

SNAPSHOT_STATE_SIZES_SQL = f"""
WITH snaps AS ({SHELF_SNAPSHOTTER_BATCH_SQL}),
ticks AS (SELECT part_no, seq AS tick_seq, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(stream_ms)) AS tick_ts
          FROM {_TICKED.format(interval=1000)} WHERE is_tick)
SELECT t.part_no, t.tick_seq, t.tick_ts, count(s.key) AS live_keys
FROM ticks t LEFT JOIN snaps s ON s.part_no = t.part_no AND s.tick_seq = t.tick_seq
GROUP BY t.part_no, t.tick_seq, t.tick_ts
"""

SHELF_SNAPSHOTTER_RESUME_SQL = f"""
WITH pos AS (SELECT part_no, arg_max(committed_seq, (committed_at, committed_seq)) AS from_seq
             FROM consumer_commits WHERE app_id = 'shelf-snapshotter' AND topic = 'shelf_state'
             GROUP BY part_no)
SELECT s.* FROM ({SHELF_SNAPSHOTTER_BATCH_SQL}) s LEFT JOIN pos p USING (part_no)
WHERE p.from_seq IS NULL OR s.tick_seq >= p.from_seq
"""

WRITE_SNAPSHOT_TOPIC_SQL = f"""
SELECT 'test_sink_topic' AS topic, part_no, tick_seq, tick_ts AS ts, key, value
FROM ({PERIODIC_SNAPSHOTS_DAILY_SQL})
"""
