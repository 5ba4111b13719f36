"""Jobs that put published outputs right afterwards, and that measure publication.

They work on the outputs of a router run: a change of rules moves records between
outputs, records without a confirmed send go out again, and quarantined records
are judged anew.  Each correction is one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.operators.ordered import running_sum
from eventrail.operators.records import distinct_records, first_copies
from eventrail.operators.routing import load_rules, route, route_expr
from eventrail.plans import publish as P
from eventrail.plans import router as R
from eventrail.session import new_run_dir
from eventrail.sources import outputs
from eventrail.sources.sinks import write_table
from eventrail.sources.topics import RECORD_ID, read_router_input, read_table

# Delays are counted in ranges of so many microseconds, which bounds the different values of a range.
DELAY_RANGE_US = 1_000_000
PERCENTS = {"p50_us": 50, "p90_us": 90, "p99_us": 99}


# ------------------------------------------------------------ changed rules


def keep_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record once with its decoded payload, written out for judging by several rule sets.

    Decoding costs far more than routing.  The compact text is written only where it
    differs from the value.
    """
    text = F.col("value").cast("string")
    decoded = R.decode(read_router_input(spark, data_dir)).select(
        *RECORD_ID, "ts", "value", "key_text", "parse_status", "root_type", "appl_id", "sub_app_id",
        F.when(F.col("compact") != text, F.col("compact")).alias("compact"))
    kept = write_table(first_copies(decoded), new_run_dir(spark, "decoded") + "/table")
    return kept.withColumn("compact", F.when(F.col("parse_status") == "ok", F.coalesce("compact", text)))


def rerouted(spark: SparkSession, data_dir: str, decoded: DataFrame, old: str, new: str,
             max_bytes: int = R.MAX_BYTES) -> DataFrame:
    """Records whose output differs between two rule sets: ``old_output`` and ``new_output``.

    NULL is the output of an unmatched record.
    """
    size = R.size_bytes()

    def output(rule_set):
        verdict = route_expr(load_rules(spark, data_dir, rule_set))
        status = verdict["status"]
        return (F.when(status == "unmatched", None).when(status != "routed", status)
                .when(size > max_bytes, "oversize").otherwise(verdict["destination"]))

    both = decoded.select(*RECORD_ID, output(old).alias("old_output"), output(new).alias("new_output"))
    return both.where(~F.col("old_output").eqNullSafe(F.col("new_output")))


def backfill(spark: SparkSession, data_dir: str, root: str, old: str, new: str,
             decoded: DataFrame | None = None) -> DataFrame:
    """Bring the outputs under ``root``, published by rule set ``old``, to those of ``new``; returns the moves.

    Only outputs that lose or gain a record are written again, each whole; one that
    loses all its records is left empty.  The others stay as they are.  ``decoded`` is the
    input as ``keep_decoded`` gives it, if there already.
    """
    if decoded is None:
        decoded = keep_decoded(spark, data_dir)
    moves = write_table(rerouted(spark, data_dir, decoded, old, new), new_run_dir(spark, "moves") + "/table")
    ends = moves.select(F.explode(F.array("old_output", "new_output")).alias("output")).dropna().distinct()
    touched = [r.output for r in ends.collect()]  # a handful: outputs, not records
    if touched:
        rows = P.record_outputs(route(decoded, load_rules(spark, data_dir, new))).where(F.col("output").isin(touched))
        P.publish_batch(rows, root, replaced=touched)
    return moves


def rule_change_backfill(spark: SparkSession, data_dir: str, old: str = R.BANNER, new: str = R.BANNER_FIRST) -> DataFrame:
    """Publish under the old rules, correct the outputs for the new ones, and list the records that moved."""
    root = new_run_dir(spark, "rule-change")
    decoded = keep_decoded(spark, data_dir)
    P.publish_batch(P.record_outputs(route(decoded, load_rules(spark, data_dir, old))), root)
    moves = backfill(spark, data_dir, root, old, new, decoded)
    place = lambda c: F.when(~F.col(c).isin(*P.SET_ASIDE), F.col(c))
    return moves.select(*RECORD_ID, place("old_output").alias("old_destination"),
                        place("new_output").alias("new_destination")).where(
        ~F.col("old_destination").eqNullSafe(F.col("new_destination")))


# -------------------------------------------------------- unconfirmed sends


def resend(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """Publish again, as a new batch, what ``log`` doesn't confirm; returns that batch with ``tried``.

    A record is confirmed if any of its attempts was done.  The log is reduced to one
    row per record before it meets the payloads.
    """
    attempts = log.groupBy(*RECORD_ID).agg(F.max(F.col("done_at").isNotNull()).alias("confirmed"))
    sent = outputs.read_outputs(spark, root).where(~F.col("output").isin(*P.SET_ASIDE)).drop("batch_id")
    open_rows = sent.join(attempts, RECORD_ID, "left").where("confirmed IS NULL OR NOT confirmed")
    why = F.when(F.col("confirmed").isNull(), "never tried").otherwise("not confirmed")
    batch = P.publish_batch(outputs.as_rows(open_rows.withColumn("reason", why), F.col("output")), root)
    again = outputs.read_outputs(spark, root, batch)
    return again.select(*RECORD_ID, "ts", "key", F.col("value").cast("string").alias("value"), "route",
                        F.col("output").alias("destination"), (F.col("reason") == "not confirmed").alias("tried"))


def resend_unconfirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed records whose publication was never confirmed, sent again."""
    root = new_run_dir(spark, "resend")
    P.run_router(spark, data_dir, run_dir=root)
    return resend(spark, root, read_table(spark, data_dir, "router_log"))


# --------------------------------------------------------- quarantine replay


def replay_quarantine(spark: SparkSession, data_dir: str, root: str, rule_set: str) -> DataFrame:
    """Judge the corrupt and invalid records under ``root`` by another rule set.

    One commit moves those that now route to their destinations and keeps the still
    corrupt or invalid ones in quarantine.  Returns every judged record.
    """
    held = outputs.read_outputs(spark, root).where(F.col("output").isin("corrupt", "invalid"))
    decoded = R.with_payload(held.withColumn("key_text", F.col("key")))
    judged = route(decoded.drop("route", "reason", "field"), load_rules(spark, data_dir, rule_set))
    routed = F.col("status") == "routed"
    judged = write_table(judged.select(
        *RECORD_ID, "ts", "key", F.when(routed, F.encode("compact", "UTF-8")).otherwise(F.col("value")).alias("value"),
        F.col("output").alias("old_status"), F.col("status").alias("new_status"), F.when(routed, F.col("route")).alias("route"),
        F.when(routed, F.col("destination")).alias("destination"), "reason", "field"),
        new_run_dir(spark, "judged") + "/table")
    place = F.when(F.col("new_status") == "routed", F.col("destination")).otherwise(F.col("new_status"))
    P.publish_batch(outputs.as_rows(judged.where("new_status <> 'unmatched'"), place), root, limit=1 << 62,
                    replaced=["corrupt", "invalid"])
    return judged.select(*RECORD_ID, "old_status", "new_status", "route", "destination")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records of the banner rules under the changed rules, whatever the corrupt budget."""
    root = new_run_dir(spark, "quarantine-replay")
    P.run_router(spark, data_dir, run_dir=root, limit=1 << 62)
    return replay_quarantine(spark, data_dir, root, R.BANNER_FIRST)


# ---------------------------------------------------------- publication delay


def delay_percentiles(delays: DataFrame, by: str, delay: str = "delay") -> DataFrame:
    """Exact percentiles and the largest of a whole-number column per group.

    Equal delays are counted first; the counts are summed up range by range of
    values, so that a group holding most rows is spread over many tasks.
    """
    counts = delays.where(F.col(delay).isNotNull()).groupBy(by, delay).agg(F.count(F.lit(1)).alias("n"))
    ranges = F.floor(F.col(delay) / DELAY_RANGE_US).cast("long")
    upto = running_sum(counts, [by], [delay], ranges, F.col("n"), "upto")
    totals = delays.groupBy(by).agg(F.count(F.lit(1)).alias("records"), F.count(delay).alias("published"),
                                    F.max(delay).alias("max_us"))
    reached = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("published") * percent, F.col(delay)))
    found = upto.join(totals, by).groupBy(by).agg(*[reached(p).alias(name) for name, p in PERCENTS.items()])
    return totals.join(found, by, "left").select(by, "records", "published", *PERCENTS, "max_us")


def router_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination, how long after its own time a routed record was published."""
    rows = R.routed_rows(spark, data_dir).where((F.col("status") == "routed") & (R.size_bytes() <= R.MAX_BYTES))
    records = distinct_records(rows.select(*RECORD_ID, "ts", "destination"))
    done = read_table(spark, data_dir, "router_log").groupBy(*RECORD_ID).agg(F.min("done_at").alias("done_at"))
    delays = records.join(done, RECORD_ID, "left").select(
        "destination", (F.unix_micros("done_at") - F.unix_micros("ts")).alias("delay"))
    return delay_percentiles(write_table(delays, new_run_dir(spark, "delays") + "/table"), "destination")
