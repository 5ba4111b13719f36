"""Audits of the landed input: completeness, lateness, sizes, skew and repeats.

All of them read only the columns they need (the scan's ReadSchema shows the
pruning) and aggregate with partial, map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.functions.text import decode_text
from eventrail.operators import state as S
from eventrail.operators.ordered import neighbour, seq_chunk
from eventrail.operators.records import dedupe_redeliveries as _dedupe
from eventrail.operators.records import distinct_records
from eventrail.operators.sketches import frequent_items
from eventrail.session import new_run_dir
from eventrail.sources.sinks import write_table
from eventrail.sources.topics import (RAW_ENVELOPE, TEXT_ENVELOPE, read_router_input, read_table,
                                      read_topics, table_path)

RECORD_COLS = ["topic", "part_no", "seq"]
QUANTILE_ACCURACY = 10_000
HOT_SHARE = 0.01
HEAVY_KEY_COUNTERS = 2000


def read_router_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both router input topics as one record set, every delivered row kept."""
    return read_topics(spark, table_path(data_dir, "inbound_records"),
                       ("shop_web", "shop_app"), RAW_ENVELOPE)


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record once, columns unchanged, with the number of times it was delivered.

    The de-duplicated table is written to the run folder and read back.
    """
    return write_table(_dedupe(read_router_input(spark, data_dir)), new_run_dir(spark, "deduped") + "/table")


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input partition: records, deliveries, offset range, missing offsets, time range."""
    raw = read_router_input(spark, data_dir)
    return raw.groupBy("topic", "part_no").agg(
        F.count_distinct("seq").alias("records"), F.count(F.lit(1)).alias("deliveries"),
        F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
    ).select("topic", "part_no", "records", "deliveries", "min_seq", "max_seq",
             (F.col("max_seq") - F.col("min_seq") + 1 - F.col("records")).alias("missing_offsets"),
             "min_ts", "max_ts")


def late_events_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input partition: records, records behind stream time and the largest lateness."""
    rec = distinct_records(read_router_input(spark, data_dir).select(*RECORD_COLS, "ts"), ["ts"])
    late = S.late_records(rec, ["topic", "part_no"]).groupBy("topic", "part_no").agg(
        F.count(F.lit(1)).alias("late_records"), F.max("lateness_us").alias("max_lateness_us"))
    totals = rec.groupBy("topic", "part_no").agg(F.count(F.lit(1)).alias("records"))
    return totals.join(late, ["topic", "part_no"], "left").select(
        "topic", "part_no", "records",
        F.coalesce("late_records", F.lit(0)).cast("long").alias("late_records"), "max_lateness_us")


def _sizes(spark, data_dir) -> DataFrame:
    raw = read_router_input(spark, data_dir).select(
        *RECORD_COLS, F.octet_length("value").cast("long").alias("size"))
    return distinct_records(raw, ["size"])


def payload_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records, NULL payloads and payload byte statistics."""
    return _sizes(spark, data_dir).groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("size").isNull()).alias("null_values"),
        F.sum("size").cast("long").alias("total_bytes"), F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"), F.avg("size").alias("avg_bytes"))


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: median, 90th and 99th percentile payload sizes from a quantile sketch."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (_sizes(spark, data_dir).where(F.col("size").isNotNull()).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("topic", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def _key_records(spark, data_dir) -> DataFrame:
    raw = read_router_input(spark, data_dir).select(*RECORD_COLS, "key")
    return distinct_records(raw, ["key"])


def distinct_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw keys per topic (NULL is one key) with their record counts."""
    return _key_records(spark, data_dir).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records")).select(
        "topic", "key", decode_text("key").alias("key_text"), "records")


def approx_heavy_keys(spark: SparkSession, data_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of their topic's keyed records, in one bounded pass.

    After repeated deliveries collapse, each task streams its records through
    a Misra-Gries summary of 2000 counters per topic and emits at most that
    many rows; merged estimates are within 0.05% of the topic's records.
    """
    keyed = _key_records(spark, data_dir).where(F.col("key").isNotNull())
    hot = frequent_items(keyed, ["topic"], "key", share, k=HEAVY_KEY_COUNTERS)
    return hot.select("topic", "key", decode_text("key").alias("key_text"),
                      F.col("estimate").alias("approx_records"))


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input partition: its share of the topic's records and its dominant key."""
    rec = _key_records(spark, data_dir)
    per_key = rec.groupBy("topic", "part_no", "key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by(F.struct(F.col("key").alias("k"), F.col("n").alias("n")),
                   F.struct((-F.col("n")).alias("neg"), F.col("key").alias("k")))
    parts = per_key.groupBy("topic", "part_no").agg(F.sum("n").alias("records"))
    keyed_top = per_key.where(F.col("key").isNotNull()).groupBy("topic", "part_no").agg(top.alias("kt"))
    totals = parts.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    return (parts.join(keyed_top, ["topic", "part_no"], "left").join(totals, "topic")
            .select("topic", "part_no", F.col("records").cast("long").alias("records"),
                    (F.col("records") / F.col("topic_records")).alias("share"),
                    F.col("kt.k").alias("top_key"), F.col("kt.n").alias("top_key_records")))


def producer_retry_pairs(spark: SparkSession, data_dir: str, width: int = 1 << 16) -> DataFrame:
    """Records repeating the key and value of the record just before them in their partition."""
    rec = distinct_records(read_router_input(spark, data_dir), ["ts", "key", "value"])
    prev = neighbour(rec, ["topic", "part_no"], ["seq"], seq_chunk("seq", width),
                     ["seq", "ts", "key", "value"], prefix="prev_")
    same = (prev.where("prev_exists")
            .where(F.col("key").eqNullSafe(F.col("prev_key")) & F.col("value").eqNullSafe(F.col("prev_value"))))
    return same.select("topic", "part_no", "seq", "prev_seq", "ts", "prev_ts")


def key_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of a topic that differ only by letter case or surrounding white space.

    Per topic, distinct non-NULL key byte strings are grouped by their text
    folded to lower case and trimmed; groups holding more than one key are
    reported with each key's record count.  Such keys split one customer's
    state and routing history.
    """
    keys = _key_records(spark, data_dir).where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records")).withColumn("key_text", decode_text("key")).withColumn(
        "folded", F.lower(F.regexp_replace("key_text", r"\A\s+|\s+\z", "")))
    groups = keys.groupBy("topic", "folded").agg(F.count(F.lit(1)).alias("spellings")).where(
        F.col("spellings") > 1)
    return keys.join(groups, ["topic", "folded"]).select(
        "topic", "folded", "key", "key_text", "records", "spellings")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer application is behind the end of each partition it reads."""
    commits = read_table(spark, data_dir, "consumer_commits")
    offsets = (read_topics(spark, table_path(data_dir, "inbound_records"), None, RAW_ENVELOPE)
               .select("topic", "part_no", "seq")
               .unionByName(read_topics(spark, table_path(data_dir, "state_changes"), None,
                                        TEXT_ENVELOPE).select("topic", "part_no", "seq"))
               .groupBy("topic", "part_no").agg(F.min("seq").alias("min_seq"),
                                                F.max("seq").alias("max_seq")))
    readers = commits.select("app_id", "topic").distinct()
    latest = commits.groupBy("app_id", "topic", "part_no").agg(
        F.max_by("committed_seq", F.struct("committed_at", "committed_seq")).alias("committed_seq"))
    return (readers.join(offsets, "topic").join(latest, ["app_id", "topic", "part_no"], "left")
            .select("app_id", "topic", "part_no", "committed_seq",
                    (F.col("max_seq") + 1).alias("end_offset"),
                    (F.col("max_seq") + 1 - F.coalesce("committed_seq", "min_seq")).alias("lag")))


# ------------------------------------------------------------------ SQL oracles
# The same results stated in DuckDB SQL over the input tables, for testing.

_ROUTER_ROWS = "(SELECT * FROM inbound_records WHERE topic IN ('shop_web', 'shop_app'))"
_ROUTER_RECORDS = f"(SELECT DISTINCT topic, part_no, seq, ts, key, value FROM {_ROUTER_ROWS})"

READ_ROUTER_TOPICS_SQL = f"SELECT topic, part_no, seq, ts, key, value FROM {_ROUTER_ROWS}"

DEDUPE_REDELIVERIES_SQL = f"""
SELECT topic, part_no, seq, ts, key, value, count(*) AS deliveries
FROM {_ROUTER_ROWS} GROUP BY topic, part_no, seq, ts, key, value
"""

PARTITION_PROGRESS_SQL = f"""
SELECT topic, part_no, count(DISTINCT seq) AS records, count(*) AS deliveries,
       min(seq) AS min_seq, max(seq) AS max_seq,
       max(seq) - min(seq) + 1 - count(DISTINCT seq) AS missing_offsets,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM {_ROUTER_ROWS} GROUP BY topic, part_no
"""

LATE_EVENTS_BY_PARTITION_SQL = f"""
SELECT topic, part_no, count(*) AS records,
       count(*) FILTER (WHERE ts < prev_max) AS late_records,
       max(epoch_us(prev_max) - epoch_us(ts)) FILTER (WHERE ts < prev_max) AS max_lateness_us
FROM (SELECT *, max(ts) OVER (PARTITION BY topic, part_no ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM {_ROUTER_RECORDS})
GROUP BY topic, part_no
"""

PAYLOAD_SIZE_PROFILE_SQL = f"""
SELECT topic, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       sum(octet_length(value))::BIGINT AS total_bytes, min(octet_length(value)) AS min_bytes,
       max(octet_length(value)) AS max_bytes, avg(octet_length(value)) AS avg_bytes
FROM {_ROUTER_RECORDS} GROUP BY topic
"""

PARTITION_KEY_SKEW_SQL = f"""
WITH per_key AS (SELECT topic, part_no, key, count(*) AS n FROM {_ROUTER_RECORDS}
                 GROUP BY topic, part_no, key),
parts AS (SELECT topic, part_no, sum(n)::BIGINT AS records FROM per_key GROUP BY topic, part_no),
tops AS (SELECT topic, part_no, key AS top_key, n AS top_key_records FROM (
           SELECT *, row_number() OVER (PARTITION BY topic, part_no ORDER BY n DESC, key) AS rn
           FROM per_key WHERE key IS NOT NULL) WHERE rn = 1)
SELECT p.topic, p.part_no, p.records,
       p.records / sum(p.records) OVER (PARTITION BY p.topic) AS share,
       t.top_key, t.top_key_records
FROM parts p LEFT JOIN tops t USING (topic, part_no)
"""

PRODUCER_RETRY_PAIRS_SQL = f"""
SELECT topic, part_no, seq, prev_seq, ts, prev_ts FROM (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(ts) OVER w AS prev_ts,
         lag(key) OVER w AS prev_key, lag(value) OVER w AS prev_value
  FROM {_ROUTER_RECORDS} WINDOW w AS (PARTITION BY topic, part_no ORDER BY seq))
WHERE prev_seq IS NOT NULL AND key IS NOT DISTINCT FROM prev_key
  AND value IS NOT DISTINCT FROM prev_value
"""

CONSUMER_LAG_SQL = """
WITH offsets AS (
  SELECT topic, part_no, min(seq) AS min_seq, max(seq) AS max_seq FROM (
    SELECT topic, part_no, seq FROM inbound_records
    UNION ALL SELECT topic, part_no, seq FROM state_changes) GROUP BY topic, part_no),
readers AS (SELECT DISTINCT app_id, topic FROM consumer_commits),
latest AS (SELECT app_id, topic, part_no,
                  arg_max(committed_seq, (committed_at, committed_seq)) AS committed_seq
           FROM consumer_commits GROUP BY app_id, topic, part_no)
SELECT r.app_id, r.topic, o.part_no, l.committed_seq, o.max_seq + 1 AS end_offset,
       o.max_seq + 1 - coalesce(l.committed_seq, o.min_seq) AS lag
FROM readers r JOIN offsets o USING (topic)
LEFT JOIN latest l ON l.app_id = r.app_id AND l.topic = r.topic AND l.part_no = o.part_no
"""
