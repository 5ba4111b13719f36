"""Each query with a SQL statement of its result equals DuckDB's answer to that SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from eventrail.plans import audit, codes, publish, snapshotter

TABLES = ["inbound_records", "state_changes", "routing_rules", "consumer_commits", "code_words",
          "number_lists"]

CASES = {
    "replay_state_topic": (snapshotter.replay_state_topic, snapshotter.REPLAY_STATE_TOPIC_SQL),
    "latest_value_by_key": (snapshotter.latest_value_by_key, snapshotter.LATEST_VALUE_BY_KEY_SQL),
    "state_table_upsert": (snapshotter.state_table_upsert, snapshotter.STATE_TABLE_UPSERT_SQL),
    "compact_changelog": (snapshotter.compact_changelog, snapshotter.COMPACT_CHANGELOG_SQL),
    "state_as_of_time": (snapshotter.state_as_of_time, snapshotter.STATE_AS_OF_TIME_SQL),
    "state_value_history": (snapshotter.state_value_history, snapshotter.STATE_VALUE_HISTORY_SQL),
    "state_misses": (snapshotter.state_misses, snapshotter.STATE_MISSES_SQL),
    "state_miss_counts": (snapshotter.state_miss_counts, snapshotter.STATE_MISS_COUNTS_SQL),
    "late_state_records": (snapshotter.late_state_records, snapshotter.LATE_STATE_RECORDS_SQL),
    "stream_time_ticks": (snapshotter.stream_time_ticks, snapshotter.STREAM_TIME_TICKS_SQL),
    "periodic_snapshots_daily": (snapshotter.periodic_snapshots_daily,
                                 snapshotter.PERIODIC_SNAPSHOTS_DAILY_SQL),
    "shelf_snapshotter_batch": (snapshotter.shelf_snapshotter_batch,
                                snapshotter.SHELF_SNAPSHOTTER_BATCH_SQL),
    "snapshot_state_sizes": (snapshotter.snapshot_state_sizes, snapshotter.SNAPSHOT_STATE_SIZES_SQL),
    "shelf_snapshotter_resume": (snapshotter.shelf_snapshotter_resume,
                                 snapshotter.SHELF_SNAPSHOTTER_RESUME_SQL),
    "write_snapshot_topic": (snapshotter.write_snapshot_topic, snapshotter.WRITE_SNAPSHOT_TOPIC_SQL),
    "read_router_topics": (audit.read_router_topics, audit.READ_ROUTER_TOPICS_SQL),
    "dedupe_redeliveries": (audit.dedupe_redeliveries, audit.DEDUPE_REDELIVERIES_SQL),
    "partition_progress": (audit.partition_progress, audit.PARTITION_PROGRESS_SQL),
    "late_events_by_partition": (audit.late_events_by_partition, audit.LATE_EVENTS_BY_PARTITION_SQL),
    "payload_size_profile": (audit.payload_size_profile, audit.PAYLOAD_SIZE_PROFILE_SQL),
    "partition_key_skew": (audit.partition_key_skew, audit.PARTITION_KEY_SKEW_SQL),
    "producer_retry_pairs": (audit.producer_retry_pairs, audit.PRODUCER_RETRY_PAIRS_SQL),
    "consumer_lag": (audit.consumer_lag, audit.CONSUMER_LAG_SQL),
    "incremental_new_records": (publish.incremental_new_records, publish.INCREMENTAL_NEW_RECORDS_SQL),
    "distinct_numbers": (codes.distinct_numbers, codes.DISTINCT_NUMBERS_SQL),
    "code_word_anagram_groups": (codes.code_word_anagram_groups, codes.CODE_WORD_ANAGRAM_GROUPS_SQL),
    "permutation_counts": (codes.permutation_counts, codes.PERMUTATION_COUNTS_SQL),
    "distinct_numbers_per_list": (codes.distinct_numbers_per_list, codes.DISTINCT_NUMBERS_PER_LIST_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, request, data, name):
    d = request.getfixturevalue(data)
    fn, sql = CASES[name]
    df = fn(spark, d)
    cols, expected = _duck(d, sql)
    assert cols == df.columns
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])
