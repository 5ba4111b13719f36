"""First-match routing of decoded events by ordered rules.

Rules are data: a rule set is an ordered list of (route, applId value,
subAppId value or NULL for "not tested", destination).  A rule set holds a
handful of rules, so it is read once on the driver (behind a size check) and
compiled into a single ``CASE WHEN`` projection.  Routing therefore needs no
join and no shuffle; it runs inside whole-stage code generation next to the
scan.

Walking the rules in order, each rule tests ``applId`` first and then
``subAppId``, comparing the member text with the rule value ignoring letter
case and without trimming.  A record is

* ``routed``    - by the first rule whose tests all hold;
* ``invalid``   - when the walk reaches an absent member before any rule
  matched, or the payload is NULL, blank or not an object;
* ``corrupt``   - when the payload does not decode;
* ``unmatched`` - otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.sources.topics import read_table

# Member names tested by the rules, in test order, with their decoded columns.
TESTED_MEMBERS = (("applId", "appl_id"), ("subAppId", "sub_app_id"))

OUTCOMES = ("routed", "unmatched", "invalid", "corrupt")


@dataclass(frozen=True)
class Rule:
    order: int
    route: str
    appl_id: str
    sub_app_id: str | None
    destination: str


def rules_from_table(rules_df: DataFrame, rule_set: str) -> list[Rule]:
    """Load one rule set, ordered, from a routing rules table."""
    rows = (rules_df.where(F.col("rule_set") == rule_set)
            .select("rule_order", "route", "appl_id", "sub_app_id", "destination")
            .distinct().collect())
    rows.sort(key=lambda r: r.rule_order)
    return [Rule(r.rule_order, r.route, r.appl_id, r.sub_app_id, r.destination) for r in rows]


def load_rules(spark: SparkSession, data_dir: str, rule_set: str) -> list[Rule]:
    return rules_from_table(read_table(spark, data_dir, "routing_rules"), rule_set)


def _ieq(field: Column, value: str) -> Column:
    return F.lower(field) == F.lower(F.lit(value))


def rule_holds(rule: Rule, appl: Column, sub: Column) -> Column:
    """Three-valued test of one rule alone, evaluated left to right.

    True when all tests hold, False when a test fails on a present member,
    NULL when a needed member is absent and no earlier test already failed.
    """
    appl_test = F.when(appl.isNull(), F.lit(None).cast("boolean")).otherwise(_ieq(appl, rule.appl_id))
    if rule.sub_app_id is None:
        return appl_test
    sub_test = F.when(sub.isNull(), F.lit(None).cast("boolean")).otherwise(_ieq(sub, rule.sub_app_id))
    return F.when(appl_test.isNull(), F.lit(None).cast("boolean")) \
        .when(~appl_test, F.lit(False)).otherwise(sub_test)


def _verdict(status: str, order=None, route=None, destination=None, reason=None, field=None) -> Column:
    return F.struct(
        F.lit(status).alias("status"),
        F.lit(order).cast("int").alias("rule_order"),
        F.lit(route).cast("string").alias("route"),
        F.lit(destination).cast("string").alias("destination"),
        F.lit(reason).cast("string").alias("reason"),
        F.lit(field).cast("string").alias("field"),
    )


def route_expr(rules: list[Rule], default: tuple[str, str] | None = None,
               parse_status: str = "parse_status", root_type: str = "root_type",
               value: str = "value", appl: str = "appl_id", sub: str = "sub_app_id") -> Column:
    """The routing verdict of a decoded record as one struct column.

    Fields: status, rule_order, route, destination, reason and field (the
    reason a record is invalid and the absent member reached).  With
    ``default=(route, destination)`` unmatched records are routed there.
    """
    a, s = F.col(appl), F.col(sub)
    expr = (F.when(F.col(parse_status) == "corrupt", _verdict("corrupt"))
            .when(F.col(value).isNull(), _verdict("invalid", reason="null_value"))
            .when(F.col(parse_status) == "blank", _verdict("invalid", reason="blank_value"))
            .when(F.col(root_type) != "object", _verdict("invalid", reason="not_object")))
    if rules:
        expr = expr.when(a.isNull(), _verdict("invalid", reason="missing_field", field="applId"))
    for r in rules:
        hit = _ieq(a, r.appl_id)
        if r.sub_app_id is not None:
            expr = expr.when(hit & s.isNull(),
                             _verdict("invalid", reason="missing_field", field="subAppId"))
            hit = hit & _ieq(s, r.sub_app_id)
        expr = expr.when(hit, _verdict("routed", r.order, r.route, r.destination))
    if default is not None:
        return expr.otherwise(_verdict("routed", None, default[0], default[1]))
    return expr.otherwise(_verdict("unmatched"))


def route(df: DataFrame, rules: list[Rule], default: tuple[str, str] | None = None,
          on_invalid: str = "quarantine") -> DataFrame:
    """Add status, rule_order, route, destination, reason and field columns.

    ``df`` carries decoded payload columns (see ``with_payload``).  With
    ``on_invalid="fail"`` the first invalid record met fails the job.
    """
    out = df.withColumn("_verdict", route_expr(rules, default)).select(
        "*", *[F.col(f"_verdict.{c}").alias(c) for c in
               ("status", "rule_order", "route", "destination", "reason", "field")]
    ).drop("_verdict")
    if on_invalid == "fail":
        out = out.withColumn("status", F.when(
            F.col("status") == "invalid",
            F.raise_error(F.concat(F.lit("invalid record: "), F.to_json(F.struct(
                *[c for c in ("topic", "part_no", "seq") if c in df.columns], "reason", "field"))))
        ).otherwise(F.col("status")))
    elif on_invalid != "quarantine":
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    return out


def branches(routed: DataFrame, functions: dict) -> dict[str, DataFrame]:
    """Apply a caller's function to each routing branch separately.

    ``functions`` maps a route name to a function DataFrame -> DataFrame; each
    gets only the records routed to that branch.  Returns the results by
    route.  Persist ``routed`` first when several branches are written, so
    that the input is decoded once.
    """
    return {name: fn(routed.where(F.col("route") == name)) for name, fn in functions.items()}
