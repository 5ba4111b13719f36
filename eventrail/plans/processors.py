"""Worked examples of user-defined processing: word counts and a per-key change tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.functions.words import explode_words
from eventrail.operators.keyed import KeyedProcessor, process_keyed
from eventrail.operators.state import changelog_records
from eventrail.sources.topics import read_changelog, read_table

CHANGE_SCHEMA = ("part_no int, key string, seq long, ts timestamp, miss boolean, "
                 "version long, deleted boolean")


class ChangeTracker(KeyedProcessor):
    """Per (part_no, key): flags lookup misses and numbers the values the key takes.

    The store holds the key's current value and how many values it has held,
    like the snapshotter's keyed store; a NULL value deletes.
    """

    def init(self, key, store):
        store["value"] = None
        store["versions"] = 0

    def process(self, key, record, store):
        miss = store["value"] is None
        value = record["value"]
        if value is not None:
            store["versions"] += 1
        store["value"] = value
        yield (key[0], key[1], record["seq"], record["ts"], miss, store["versions"], value is None)


def custom_keyed_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change tracker run as a user-defined keyed processor over the changelog."""
    records = changelog_records(read_changelog(spark, data_dir)).where(F.col("key").isNotNull())
    return process_keyed(records.select("part_no", "key", "seq", "ts", "value"), ChangeTracker,
                         ["part_no", "key"], ["seq"], CHANGE_SCHEMA)


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all document text.

    Words are split by a JVM regex and counted with a map-side combining
    aggregate, so frequent words never concentrate raw rows in one task.
    """
    docs = read_table(spark, data_dir, "documents").select("text")
    return explode_words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
