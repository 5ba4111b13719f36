"""Edges of decoding, rule sets and publishing, on rows made up for the tests."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from eventrail.functions.payload import with_payload
from eventrail.plans import codes, publish, router
from eventrail.session import new_run_dir


def _with_table(spark, data_dir: str, name: str, change) -> str:
    """A copy of the input tables in which one table is changed."""
    folder = new_run_dir(spark, "tables")
    for file in os.listdir(data_dir):
        if file != f"{name}.parquet":
            shutil.copyfile(f"{data_dir}/{file}", f"{folder}/{file}")
    change(spark.read.parquet(f"{data_dir}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_only_json_white_space_is_blank(spark):
    rows = spark.createDataFrame([(" ",), (" \u0085",), (" \n\t",), ("",)], "value string")
    found = {r.value: r.parse_status for r in with_payload(rows).collect()}
    assert found == {" ": "corrupt", " \u0085": "corrupt", " \n\t": "blank", "": "blank"}


def test_every_rule_set_is_covered(spark, sf0001):
    def seventy_sets(rules):
        one = rules.where("rule_set = 'banner'")
        return one.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(70)))).withColumn(
            "rule_set", F.concat(F.lit("set"), "n")).drop("n")
    found = router.route_rule_coverage(spark, _with_table(spark, sf0001, "routing_rules", seventy_sets)).collect()
    assert len({r.rule_set for r in found}) == 70 and len(found) == 280


def test_nothing_routed_publishes_no_rows(spark, sf0001):
    plain = lambda records: records.withColumn("value", F.lit("{}").cast("binary"))
    published = publish.banner_router_batch(spark, _with_table(spark, sf0001, "inbound_records", plain))
    assert published.count() == 0 and "destination" in published.columns


def test_permutations_come_from_many_tasks(spark, sf001):
    sizes = [r["count"] for r in codes.word_permutations(spark, sf001).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= spark.sparkContext.defaultParallelism and max(sizes) < sum(sizes) / 2


def test_long_integers_and_unicode_white_space(spark):
    from eventrail.functions.payload import with_payload

    # Made-up payloads: only JSON's own white space is blank, and long integers keep their digits.
    digits = "1234567890" * 5
    texts = [" \n\t", " ", " \u0085", " ", f'{{"applId": {digits}, "subAppId": 12}}', ' \n[1]']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, value string")
    got = [(r.parse_status, r.root_type, r.appl_id, r.sub_app_id) for r in with_payload(df).orderBy("id").collect()]
    assert got == [("blank", None, None, None)] + [("corrupt", None, None, None)] * 3 + [
        ("ok", "object", digits, "12"), ("ok", "array", None, None)]
