"""Router jobs that publish: the full banner router, resumption, fail mode and per-branch sinks.

A run decodes and routes the input once and writes every payload once: routed
records to their destinations, corrupt, invalid and oversize ones to outputs of
these names.  The corrupt budget is checked on the written batch, which then
becomes visible by one commit, together with the read positions it reached.  A
breach leaves nothing published.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.functions.text import encode_text
from eventrail.operators.records import distinct_records, first_copies
from eventrail.operators.routing import Rule, branches, route
from eventrail.plans import router as R
from eventrail.session import new_run_dir, path_exists
from eventrail.sources import outputs
from eventrail.sources.positions import (committed_positions, consumer_dir, from_positions, next_positions,
                                         store_commits, with_stored_commits)
from eventrail.sources.sinks import kafka_records
from eventrail.sources.topics import kafka_envelope, read_router_input, read_table

ROUTER_APP = "banner-router"
AUDIT_APP = "banner-router-audit"
PUBLISHED = ["topic", "part_no", "seq", "ts", "key", "value", "route", "destination"]
# Outputs of records that aren't published.
SET_ASIDE = ("corrupt", "invalid", "oversize")


def record_outputs(routed: DataFrame, max_bytes: int = R.MAX_BYTES) -> DataFrame:
    """Routed rows under their output; unmatched ones have none.

    Corrupt and invalid records keep their raw value, the others the compact one.
    """
    outcome = R.outcome_col(max_bytes)
    rows = routed.withColumn("outcome", outcome).where("outcome <> 'unmatched'").select(
        *R.RECORD_COLS, "ts", F.col("key_text").alias("key"),
        F.when(F.col("outcome").isin("corrupt", "invalid"), F.col("value"))
        .otherwise(F.encode("compact", "UTF-8")).alias("value"), "route", "reason", "field",
        F.when(F.col("outcome") == "routed", F.col("destination")).otherwise(F.col("outcome")).alias("output"))
    return outputs.as_rows(rows, F.col("output"))


def sorted_out(routed: DataFrame, max_bytes: int = R.MAX_BYTES) -> DataFrame:
    """One row per record under its output, de-duplicated when only one payload is left to move."""
    return first_copies(record_outputs(routed, max_bytes), ["output", *R.RECORD_COLS])


def check_batch(rows: DataFrame, limit: int, on_invalid: str) -> None:
    """Raise if a part_no holds more than ``limit`` corrupt records or, in fail mode, at an invalid one."""
    R.check_invalid(rows.withColumn("outcome", F.col("output")), on_invalid)
    corrupt = rows.where(F.col("output") == "corrupt")
    if corrupt.groupBy("part_no").count().where(F.col("count") > limit).isEmpty():
        return
    ranked = R.corrupt_ranks(corrupt.withColumn("parse_status", F.lit("corrupt")))
    b = ranked.where(F.col("budget_rank") == limit + 1).orderBy("part_no").first()
    raise RuntimeError(
        f"corrupt-record budget exceeded on part_no {b.part_no}: record "
        f"{b.topic}/{b.part_no}/{b.seq} is corrupt record {limit + 1}; nothing was published")


def publish_batch(rows: DataFrame, root: str, limit: int = R.ROUTER_CORRUPT_LIMIT, on_invalid: str = "quarantine",
                  positions: DataFrame | None = None, replaced: list[str] | None = None, stage=outputs.stage) -> int:
    """Write, check and commit one batch of sorted-out rows; returns its number.

    ``positions`` become visible with the batch.  ``replaced`` names outputs whose
    earlier rows it takes the place of.  ``stage`` writes the batch.
    """
    spark = rows.sparkSession
    if positions is not None:
        rows = rows.unionByName(outputs.position_rows(positions))
    if replaced:
        rows = rows.unionByName(outputs.replaced_rows(spark, replaced))
    staged = stage(rows, root)
    check_batch(outputs.staged_rows(spark, staged), limit, on_invalid)
    batch = outputs.next_batch(spark, root)
    outputs.commit(spark, staged, root, batch)
    return batch


def published(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """The published records, of all batches or of one."""
    rows = outputs.read_outputs(spark, root, batch).where(~F.col("output").isin(*SET_ASIDE))
    return rows.select("topic", "part_no", "seq", "ts", "key", F.col("value").cast("string").alias("value"), "route",
                       F.col("output").alias("destination"))


def run_router(spark: SparkSession, data_dir: str, raw: DataFrame | None = None,
               run_dir: str | None = None, limit: int = R.ROUTER_CORRUPT_LIMIT,
               max_bytes: int = R.MAX_BYTES, on_invalid: str = "quarantine", rule_set: str = R.BANNER) -> DataFrame:
    """Publish the input's records as one batch under ``run_dir`` and read the published ones back."""
    run_dir = run_dir or new_run_dir(spark, "banner-router")
    rows = sorted_out(R.routed_rows(spark, data_dir, rule_set, raw=raw), max_bytes)
    return published(spark, run_dir, publish_batch(rows, run_dir, limit, on_invalid))


def banner_router_batch(spark: SparkSession, data_dir: str, on_invalid: str = "quarantine") -> DataFrame:
    """The banner router over both topics: published routed records, read back."""
    return run_router(spark, data_dir, on_invalid=on_invalid)


def broker_records(records: DataFrame) -> DataFrame:
    """Published records as a broker's sink takes them: topic, key bytes and value bytes."""
    return kafka_records(records.withColumns({"key": encode_text("key"), "value": encode_text("value")}))


def route_broker_rows(rows: DataFrame, rules: list[Rule], run_dir: str) -> DataFrame:
    """The banner router on a table shaped as a broker delivers it; ``start_router`` is its stream.

    Returns what the broker's sink takes, one row per routed record.
    """
    routed = route(R.decode(kafka_envelope(rows)), rules)
    return broker_records(published(rows.sparkSession, run_dir, publish_batch(sorted_out(routed), run_dir)))


class RouterStopped(RuntimeError):
    """A fail-mode run met an invalid record; earlier batches stay published."""


def run_until_invalid(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Route batches of one second of record time, in order, up to the first with an invalid record.

    That second is the same stop for all partitions.  It is found first, from ids
    and times alone; everything before it is then published as one batch, and
    nothing after it is decoded again.  Raises ``RouterStopped`` if there is one.
    """
    raw = read_router_input(spark, data_dir)
    second = F.unix_micros(F.date_trunc("second", "ts"))
    stop = R.routed_rows(spark, data_dir, raw=raw).where("status = 'invalid'").agg(F.min(second)).first()[0]
    early = raw if stop is None else raw.where(F.col("ts") < F.timestamp_micros(F.lit(stop)))
    out = run_router(spark, data_dir, early, run_dir)
    if stop is not None:
        raise RouterStopped(f"invalid record in the second at {stop} microseconds; it and all later ones are unpublished")
    return out


def banner_router_fail_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is published after a fail-mode run has ended, as a failed job if any record is invalid."""
    run_dir = new_run_dir(spark, "banner-router-fail-mode")
    try:
        return run_until_invalid(spark, data_dir, run_dir)
    except RouterStopped:
        return published(spark, run_dir)


def publish_new_records(spark: SparkSession, data_dir: str, root: str, start: DataFrame, until: DataFrame | None = None,
                        stage=outputs.stage) -> int:
    """Publish the records after the positions committed under ``root``, with new positions; returns the batch.

    Partitions without a position there begin at ``start``.  With ``until``, only
    records below these positions take part.
    """
    known = outputs.read_positions(spark, root)
    begin = start.withColumnRenamed("committed_seq", "start").join(known, ["topic", "part_no"], "full").select(
        "topic", "part_no", F.coalesce("committed_seq", "start").alias("committed_seq"))
    raw = from_positions(read_router_input(spark, data_dir), begin)
    if until is not None:
        end = until.withColumnRenamed("committed_seq", "until")
        raw = raw.join(F.broadcast(end), ["topic", "part_no"]).where("seq < until").drop("until")
    rows = sorted_out(R.routed_rows(spark, data_dir, raw=raw))
    reached = next_positions(raw, ROUTER_APP).select("topic", "part_no", "committed_seq")
    return publish_batch(rows, root, positions=reached, stage=stage)


def banner_router_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The banner router restarted from its committed positions.

    Only records at or after each partition's latest commit take part (the
    budget counts only them).  New positions, last processed offset plus one,
    are committed with the records, and the next run resumes from them.
    """
    root = os.path.join(consumer_dir(spark, ROUTER_APP, data_dir), "outputs")
    start = committed_positions(read_table(spark, data_dir, "consumer_commits"), ROUTER_APP)
    return published(spark, root, publish_new_records(spark, data_dir, root, start))


def write_routed_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routed record written to its destination topic in one pass, read back."""
    return run_router(spark, data_dir).select("destination", "key", "value")


def hourly_counts(df: DataFrame) -> DataFrame:
    """A branch function: routed records per hour of record time."""
    return df.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("records"))


def key_value(df: DataFrame) -> DataFrame:
    """A branch function: the published (key, value) records."""
    return df.select("key", "value")


def branch_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a function to each routing branch and send each result to its own sink.

    The example gives the mx-od and mx-ea branches hourly counts and the two
    bodega branches their (key, value) records; each result is written to a
    sink folder named after its branch.  Returns a summary of what each sink
    holds.
    """
    out = new_run_dir(spark, "branches")
    routed = run_router(spark, data_dir)
    fns = {"mx-od": hourly_counts, "mx-ea": hourly_counts,
           "mx-bodega-ea": key_value, "mx-bodega-od": key_value}
    summaries = []
    for name, result in branches(routed, fns).items():
        path = os.path.join(out, name)
        result.write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        summaries.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("route"), "rows"))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def incremental_new_records(spark: SparkSession, data_dir: str, app_id: str = AUDIT_APP,
                            topic: str = "shop_web") -> DataFrame:
    """A named consumer's records not yet handled, written, then committed.

    Returns the records handled by this run.  The consumer's own commit table
    then holds the new positions, so a rerun over the same input returns no rows.
    """
    return consume_new_records(spark, read_router_input(spark, data_dir),
                               read_table(spark, data_dir, "consumer_commits"), app_id, topic,
                               consumer_dir(spark, app_id, data_dir))


def consume_new_records(spark: SparkSession, records: DataFrame, commits: DataFrame, app_id: str,
                        topic: str, store: str) -> DataFrame:
    """Write the records after the consumer's latest commits, then commit.

    ``store`` is the consumer's folder, the same for all its runs; ``commits``
    holds positions committed elsewhere.
    """
    pos = committed_positions(with_stored_commits(commits, store), app_id, topic)
    new = distinct_records(from_positions(records.where(F.col("topic") == topic), pos),
                           ["ts", "key", "value"]).select("topic", "part_no", "seq", "ts", "key", "value")
    # The folder is named for where the run starts.  If it exists, an earlier run wrote the
    # records and stopped before it committed; they are taken as they are, not written again.
    places = pos.agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("topic", "part_no", "committed_seq"))))).first()[0]
    target = os.path.join(store, "records", f"{topic}-from-{places & (1 << 64) - 1:016x}")
    if not path_exists(spark, target):
        staged = os.path.join(store, "records", f"_staged-{uuid.uuid4().hex}")
        new.write.parquet(staged)
        found = spark.read.schema(new.schema).parquet(staged)
        if found.isEmpty():
            return found
        outputs.move(spark, staged, target)
    handled = spark.read.parquet(target).select(*new.columns)
    store_commits(handled, app_id, store)
    return handled


# ------------------------------------------------------------------ SQL oracles
# The same results stated in DuckDB SQL over the input tables, for testing.

INCREMENTAL_NEW_RECORDS_SQL = """
WITH pos AS (SELECT part_no, arg_max(committed_seq, (committed_at, committed_seq)) AS from_seq
             FROM consumer_commits WHERE app_id = 'banner-router-audit' AND topic = 'shop_web'
             GROUP BY part_no)
SELECT DISTINCT r.topic, r.part_no, r.seq, r.ts, r.key, r.value
FROM inbound_records r LEFT JOIN pos p USING (part_no)
WHERE r.topic = 'shop_web' AND (p.from_seq IS NULL OR r.seq >= p.from_seq)
"""
