"""Record identity and de-duplication of repeated deliveries.

A record is identified by (topic, part_no, seq); landing is at-least-once, so
one record may arrive as several identical rows.  Everything computed from a
row alone is computed from each copy identically, so jobs derive their small
per-row columns first and de-duplicate afterwards: the shuffle then carries
only those columns, never the raw payload, and partial aggregation collapses
copies before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrail.sources.topics import RECORD_ID


def distinct_records(df: DataFrame, columns: list[str] | None = None,
                     id_cols: list[str] = RECORD_ID, deliveries: str | None = None) -> DataFrame:
    """One row per record id with ``columns``.

    Copies of a record are identical in every column, so grouping by the id
    together with the carried columns gives one row per record.  That keeps
    the aggregation hash-based (no aggregation buffer holds a string) and
    lets partial aggregation drop copies before the shuffle.  With
    ``deliveries`` set, adds that column counting the input rows of each
    record.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in id_cols]
    keys = [*id_cols, *[c for c in columns if c not in id_cols]]
    if deliveries:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(deliveries))
    return df.select(*keys).distinct()


def first_copies(df: DataFrame, by: list[str] = RECORD_ID) -> DataFrame:
    """One row per record id with all its columns, for rows that carry payloads.

    Grouping by payloads builds hash tables of them before and after the shuffle,
    which spill on large inputs.  Here they are moved once and sorted once, and a
    reader of a few columns moves only those.  ``by`` may add columns that copies
    share; filters on them apply before the shuffle.
    """
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(*by).orderBy(by[-1]))
    return df.withColumn("_earlier", earlier).where("_earlier IS NULL").drop("_earlier")


def dedupe_redeliveries(df: DataFrame) -> DataFrame:
    """Each record once with its columns unchanged and its delivery count."""
    return distinct_records(df, ["ts", "key", "value"], deliveries="deliveries") \
        .select("topic", "part_no", "seq", "ts", "key", "value", "deliveries")
