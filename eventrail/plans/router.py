"""Jobs of the event router: decode, validate, route, gate and publish.

Every job reads the two router input topics and the routing rule table from a
data folder and returns a DataFrame.  The shared pipeline is

    read topics -> decode key and payload -> route by rules -> one row per record

Decoding and routing are narrow (one stage with the scan); the only shuffle is
the de-duplication of repeated deliveries, done after the per-row work so that
it carries a few small columns rather than raw payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrail.functions.payload import with_payload
from eventrail.functions.text import decode_text, encode_text, is_utf8, octets
from eventrail.operators.quality import budget_guard, error_budget_ranks, size_bytes
from eventrail.operators.records import distinct_records
from eventrail.operators.routing import (Rule, load_rules, route, route_expr, rule_holds,
                                         rules_from_table)
from eventrail.session import materialize, new_run_dir
from eventrail.sources.sinks import write_table
from eventrail.sources.topics import read_router_input, read_table

BANNER = "banner"
BANNER_FIRST = "banner_first"
DEFAULT_ROUTE = ("default", "unrouted-output-topic")
MAX_BYTES = 32768
CORRUPT_LIMIT = 100
ROUTER_CORRUPT_LIMIT = 1_000_000

RECORD_COLS = ["topic", "part_no", "seq"]


# ----------------------------------------------------------------- pipeline


def decode(raw: DataFrame) -> DataFrame:
    """Add key_text and the decoded payload columns to raw envelope rows."""
    return with_payload(raw).withColumn("key_text", decode_text("key"))


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(read_router_input(spark, data_dir))


def routed_rows(spark: SparkSession, data_dir: str, rule_set: str = BANNER,
                default: tuple[str, str] | None = None, raw: DataFrame | None = None) -> DataFrame:
    """Every delivered row with its decoded payload and routing verdict."""
    rules = load_rules(spark, data_dir, rule_set)
    src = raw if raw is not None else read_router_input(spark, data_dir)
    return route(decode(src), rules, default)


def outcome_col(max_bytes: int | None) -> Column:
    st = F.col("status")
    if max_bytes is None:
        return st
    return F.when((st == "routed") & (size_bytes() > max_bytes), F.lit("oversize")).otherwise(st)


def check_invalid(rows: DataFrame, on_invalid: str) -> None:
    """With ``on_invalid="fail"``, raise at the first invalid record by (ts, topic, seq)."""
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    if on_invalid == "fail":
        for r in rows.where(F.col("outcome") == "invalid").orderBy("ts", "topic", "seq").limit(1).collect():
            raise RuntimeError(f"invalid record {r.topic}/{r.part_no}/{r.seq} ({r.reason}); nothing was published")


def corrupt_ranks(rows: DataFrame) -> DataFrame:
    """Distinct corrupt records with their 1-based position per part_no by (ts, topic, seq)."""
    return error_budget_ranks(rows)


# ----------------------------------------------------------- record-level views


def parse_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload classified as ok, blank or corrupt, with its root kind."""
    rows = decoded_records(spark, data_dir)
    return distinct_records(rows, ["parse_status", "root_type"])


def decode_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value bytes read as UTF-8 text, bad bytes replaced by U+FFFD."""
    raw = read_router_input(spark, data_dir)
    rows = raw.select(*RECORD_COLS, decode_text("key").alias("key_text"),
                      decode_text("value").alias("value_text"),
                      F.coalesce(is_utf8("key"), F.lit(True)).alias("key_lossless"))
    return distinct_records(rows, ["key_text", "value_text", "key_lossless"])


def encode_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keys and values survive decoding to text and encoding back unchanged."""
    raw = read_router_input(spark, data_dir)
    key_bytes = encode_text(decode_text("key"))
    value_bytes = encode_text(decode_text("value"))
    rows = raw.select(*RECORD_COLS, key_bytes.alias("key_bytes"),
                      key_bytes.eqNullSafe(F.col("key")).alias("round_trip"),
                      value_bytes.eqNullSafe(F.col("value")).alias("value_round_trip"))
    return distinct_records(rows, ["key_bytes", "round_trip", "value_round_trip"])


def extract_routing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applId and subAppId member texts of every parsed payload."""
    rows = decoded_records(spark, data_dir).where(F.col("parse_status") == "ok")
    return distinct_records(rows, ["appl_id", "sub_app_id"])


def compact_json_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed payload as compact JSON text, with its size in bytes."""
    rows = decoded_records(spark, data_dir).where(F.col("parse_status") == "ok")
    rows = rows.select(*RECORD_COLS, "compact", octets("compact").alias("bytes"))
    return distinct_records(rows, ["compact", "bytes"])


def match_rule_conditions(spark: SparkSession, data_dir: str, rule_set: str = BANNER) -> DataFrame:
    """Every rule of the set tested alone on every parsed record (true, false or NULL)."""
    rules = load_rules(spark, data_dir, rule_set)
    rows = decoded_records(spark, data_dir).where(F.col("parse_status") == "ok")
    rec = distinct_records(rows, ["appl_id", "sub_app_id"])
    tests = F.array(*[F.struct(F.lit(r.order).cast("int").alias("rule_order"),
                               F.lit(r.route).alias("route"),
                               rule_holds(r, F.col("appl_id"), F.col("sub_app_id")).alias("holds"))
                      for r in rules])
    return rec.select(*RECORD_COLS, F.inline(tests))


def _first_match(spark, data_dir, rule_set) -> DataFrame:
    rows = routed_rows(spark, data_dir, rule_set)
    rows = rows.select(*RECORD_COLS, "status",
                       F.when(F.col("status") == "routed", F.col("route")).alias("route"),
                       F.when(F.col("status") == "routed", F.col("destination")).alias("destination"))
    return distinct_records(rows, ["status", "route", "destination"])


def route_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record labelled with its routing outcome under the banner rules."""
    return _first_match(spark, data_dir, BANNER)


def route_first_match_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing outcome under the rule set whose broad first rule overlaps the others."""
    return _first_match(spark, data_dir, BANNER_FIRST)


def route_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed and unmatched records, unmatched ones kept under a default destination."""
    rows = routed_rows(spark, data_dir, BANNER, default=DEFAULT_ROUTE).where(F.col("status") == "routed")
    rows = rows.select(*RECORD_COLS, F.col("key_text").alias("key"), F.col("compact").alias("value"),
                       "route", "destination")
    return distinct_records(rows, ["key", "value", "route", "destination"])


def route_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records the banner rules send to each destination, zero included."""
    rules = load_rules(spark, data_dir, BANNER)
    counts = (routed_rows(spark, data_dir, BANNER).where(F.col("status") == "routed")
              .select(*RECORD_COLS, "route").distinct()
              .groupBy("route").agg(F.count(F.lit(1)).alias("records")))
    return (_rules_frame(spark, rules).join(counts, "route", "left")
            .select("route", "destination", F.coalesce("records", F.lit(0)).cast("long").alias("records")))


def _rules_frame(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    return spark.createDataFrame([(r.order, r.route, r.destination) for r in rules],
                                 "rule_order int, route string, destination string")


def route_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule of each rule set: records satisfying it alone, and records it takes.

    Records are first counted by their two routing fields; those counts are
    joined with the rules as a table, however many sets it holds.  A rule that
    needs an absent subAppId ends the evaluation without taking the record.
    """
    rules = read_table(spark, data_dir, "routing_rules").select(
        "rule_set", F.col("rule_order").cast("int").alias("rule_order"), "route",
        F.lower("appl_id").alias("wants_appl"), F.lower("sub_app_id").alias("wants_sub")).distinct()
    rows = decode(read_router_input(spark, data_dir)).where(F.col("parse_status") == "ok")
    rec = distinct_records(rows.select(*RECORD_COLS, F.lower("appl_id").alias("appl"),
                                       F.lower("sub_app_id").alias("sub")), ["appl", "sub"])
    fields = rec.groupBy("appl", "sub").agg(F.count(F.lit(1)).alias("n"))
    hit = F.col("wants_sub").isNull() | F.coalesce(F.col("sub") == F.col("wants_sub"), F.lit(False))
    reached = (fields.join(rules, F.col("appl") == F.col("wants_appl")).withColumn("hit", hit)
               .where(F.col("hit") | F.col("sub").isNull()))
    first = F.min("rule_order").over(Window.partitionBy("rule_set", "appl", "sub"))
    counts = reached.withColumn("first", first).where("hit").groupBy("rule_set", "rule_order").agg(
        F.sum("n").alias("satisfied"), F.sum(F.when(F.col("rule_order") == F.col("first"), F.col("n"))).alias("taken"))
    return (rules.select("rule_set", "rule_order", "route").join(counts, ["rule_set", "rule_order"], "left")
            .select("rule_set", "rule_order", "route",
                    F.coalesce("satisfied", F.lit(0)).cast("long").alias("satisfied"),
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


# -------------------------------------------------------------- bad records


def corrupt_error_budget(spark: SparkSession, data_dir: str, limit: int = CORRUPT_LIMIT) -> DataFrame:
    """Per part_no: corrupt records, whether the budget is breached, and the breaching record."""
    ranked = corrupt_ranks(decoded_records(spark, data_dir))
    fail = F.col("budget_rank") == limit + 1
    return ranked.groupBy("part_no").agg(
        F.count(F.lit(1)).alias("corrupt_count"),
        F.max_by(F.when(fail, F.struct("topic", "seq", "ts")), fail.cast("int")).alias("f"),
    ).select("part_no", "corrupt_count", (F.col("corrupt_count") > limit).alias("breached"),
             F.col("f.topic").alias("fail_topic"), F.col("f.seq").alias("fail_seq"),
             F.col("f.ts").alias("fail_ts"))


def corrupt_quarantine(spark: SparkSession, data_dir: str, limit: int = CORRUPT_LIMIT) -> DataFrame:
    """Every corrupt record, kept with its budget position instead of being dropped."""
    ranked = corrupt_ranks(decoded_records(spark, data_dir))
    table = ranked.select("topic", "part_no", "seq", "ts", decode_text("key").alias("key"),
                          F.col("value").alias("raw_value"), "budget_rank",
                          (F.col("budget_rank") <= limit).alias("within_budget"))
    return write_table(table, new_run_dir(spark, "corrupt-quarantine") + "/table")


def invalid_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be routed, with the reason and the absent member reached."""
    rows = routed_rows(spark, data_dir, BANNER).where(F.col("status") == "invalid")
    rows = rows.select(*RECORD_COLS, F.col("key_text").alias("key"),
                       F.col("value").cast("string").alias("raw_value"), "reason", "field")
    table = distinct_records(rows, ["key", "raw_value", "reason", "field"])
    return write_table(table, new_run_dir(spark, "invalid-quarantine") + "/table")


def fail_on_invalid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part_no, the first invalid record (by ts, topic, seq) that stops a fail-mode run."""
    rows = routed_rows(spark, data_dir, BANNER).where(F.col("status") == "invalid")
    rec = distinct_records(rows.select(*RECORD_COLS, "ts"), ["ts"])
    return rec.groupBy("part_no").agg(
        F.count(F.lit(1)).alias("invalid_count"),
        F.min(F.struct("ts", "topic", "seq")).alias("first"),
    ).select("part_no", "invalid_count", F.col("first.topic").alias("first_topic"),
             F.col("first.seq").alias("first_seq"), F.col("first.ts").alias("first_ts"))


def oversize_gate(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Routed records with their published size and whether they exceed the gate.

    The records set aside keep their key and value, so they can be published later.
    """
    rows = routed_rows(spark, data_dir, BANNER).where(F.col("status") == "routed")
    over = F.col("size_bytes") > max_bytes
    rows = rows.withColumn("size_bytes", size_bytes()).select(
        *RECORD_COLS, "destination", "size_bytes", over.alias("oversize"),
        F.when(over, F.col("key_text")).alias("key"), F.when(over, F.col("compact")).alias("value"))
    rec = distinct_records(rows, ["destination", "size_bytes", "oversize", "key", "value"])
    side = new_run_dir(spark, "oversize")
    gated = write_table(rec, f"{side}/gated")
    write_table(gated.where("oversize"), f"{side}/oversize")
    return gated.drop("key", "value")


def record_outcome_ledger(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Every record with exactly one final router outcome and its delivery count."""
    rows = routed_rows(spark, data_dir, BANNER)
    rows = rows.select(*RECORD_COLS, outcome_col(max_bytes).alias("outcome"),
                       F.when(F.col("status") == "routed", F.col("route")).alias("route"))
    return distinct_records(rows, ["outcome", "route"], deliveries="deliveries")


def outcome_counts_by_topic(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Per topic and outcome: distinct records and raw deliveries."""
    ledger = record_outcome_ledger(spark, data_dir, max_bytes)
    return ledger.groupBy("topic", "outcome").agg(
        F.count(F.lit(1)).alias("records"), F.sum("deliveries").cast("long").alias("deliveries"))


def outcome_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, hour of record time and outcome (route name when routed): distinct records."""
    rows = routed_rows(spark, data_dir, BANNER).select(
        *RECORD_COLS, F.date_trunc("hour", "ts").alias("hour"),
        F.when(F.col("status") == "routed", F.col("route")).otherwise(F.col("status")).alias("outcome"))
    rec = distinct_records(rows, ["hour", "outcome"])
    counts = rec.groupBy("topic", "hour", "outcome").agg(F.count(F.lit(1)).alias("records"))
    return write_table(counts, new_run_dir(spark, "outcome-audit") + "/table")


# ------------------------------------------------------------- publishing


def router_output(rows: DataFrame, limit: int = ROUTER_CORRUPT_LIMIT,
                  max_bytes: int = MAX_BYTES) -> DataFrame:
    """Publishable routed records from routed rows, behind the corrupt budget."""
    routed = rows.where((F.col("status") == "routed") & (size_bytes() <= max_bytes))
    routed = routed.select(*RECORD_COLS, "ts", F.col("key_text").alias("key"),
                           F.col("compact").alias("value"), "route", "destination")
    out = distinct_records(routed, ["ts", "key", "value", "route", "destination"])
    return budget_guard(out, rows, limit)


def banner_router_rows(spark: SparkSession, data_dir: str, raw: DataFrame | None = None,
                       limit: int = ROUTER_CORRUPT_LIMIT, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Routed rows of the banner router (lazy, nothing written)."""
    return router_output(routed_rows(spark, data_dir, BANNER, raw=raw), limit, max_bytes)


def destination_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed records and distinct customer keys per destination and hour."""
    rows = routed_rows(spark, data_dir, BANNER).where(F.col("status") == "routed")
    rec = distinct_records(rows.select(*RECORD_COLS, "destination", "ts", "key"),
                           ["destination", "ts", "key"])
    return rec.groupBy("destination", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("distinct_keys"))


def _routed_keyed(spark, data_dir) -> DataFrame:
    rows = routed_rows(spark, data_dir, BANNER).where(
        (F.col("status") == "routed") & F.col("key").isNotNull())
    return distinct_records(rows.select(*RECORD_COLS, "destination", "ts", "key"),
                            ["destination", "ts", "key"])


def key_activity_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and customer key: routed records, first and last seen."""
    return _routed_keyed(spark, data_dir).groupBy("destination", "key").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts")
    ).select("destination", "key", decode_text("key").alias("key_text"), "records",
             "first_ts", "last_ts")


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    spread: Column, buckets: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, exactly, without one task per group.

    Rows are first ranked inside (group, bucket of ``spread``) and cut to
    ``n``; the global top ``n`` lies among those candidates, which are then
    ranked per group.  A hot group is thus spread over ``buckets`` tasks.
    """
    b = F.pmod(F.xxhash64(spread), F.lit(buckets))
    cand = (df.withColumn("_tn_b", b)
            .withColumn("_tn_r", F.row_number().over(Window.partitionBy(*group, "_tn_b").orderBy(*order)))
            .where(F.col("_tn_r") <= n).drop("_tn_b", "_tn_r"))
    return (cand.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col(rank) <= n))


def top_keys_per_destination(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten busiest customer keys of each destination (ties by key bytes)."""
    counts = _routed_keyed(spark, data_dir).groupBy("destination", "key").agg(
        F.count(F.lit(1)).alias("records"))
    top = top_n_per_group(counts, ["destination"], [F.desc("records"), F.asc("key")], n, F.col("key"))
    return top.select("destination", F.col("rank").cast("int"), "key",
                      decode_text("key").alias("key_text"), "records")


def appl_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applId spelling seen, with its case-folded form and record count."""
    rows = decoded_records(spark, data_dir).where(F.col("appl_id").isNotNull())
    rec = distinct_records(rows.select(*RECORD_COLS, "appl_id"), ["appl_id"])
    return rec.groupBy("appl_id").agg(F.count(F.lit(1)).alias("records")).select(
        "appl_id", F.lower("appl_id").alias("folded"), "records")


def approx_distinct_keys_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: routed records and its distinct customer keys.

    De-duplicating the records costs the shuffle already, so the keys are then
    counted exactly.
    """
    rec = distinct_records(
        routed_rows(spark, data_dir, BANNER).where(F.col("status") == "routed")
        .select(*RECORD_COLS, "destination", "key"), ["destination", "key"])
    per_key = rec.groupBy("destination", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("destination").agg(F.sum("n").alias("records"), F.count("key").alias("approx_keys"))


def dedupe_by_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once under different offsets, by payload eventId."""
    rows = decoded_records(spark, data_dir).where(
        (F.col("parse_status") == "ok") & F.col("event_id").isNotNull())
    rec = distinct_records(rows.select(*RECORD_COLS, "ts", "event_id"), ["ts", "event_id"])
    return (rec.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.struct("ts", "topic", "part_no", "seq")).alias("first"))
        .where(F.col("records") >= 2)
        .select("event_id", "records", F.col("first.topic").alias("first_topic"),
                F.col("first.part_no").alias("first_part_no"),
                F.col("first.seq").alias("first_seq")))
