"""Exact row numbers in a distributed order, without one task per group.

Rows are dealt into buckets along their sort position, each bucket is numbered
on its own, and the sizes of the buckets before it are added.  A group that
holds most rows is spread over as many buckets as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

BUCKET_ROWS = 20_000


def unit_hash(*cols: Column) -> Column:
    """A hash of the columns as a double spread evenly over [0, 1)."""
    return F.xxhash64(*cols).cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)


def number_rows(df: DataFrame, groups: list[str], position: str, ties: list[str],
                total: int, out: str) -> DataFrame:
    """Add ``out``: the row's number from 1 in its group, by ``position`` then ``ties``.

    ``position`` is a double in [0, 1], spread evenly within every group, and
    ``groups`` are columns without nulls (none: one order over all rows).
    ``total`` is the row count of ``df``; it sets the number of buckets.  Rows
    equal in all these columns are numbered in any order.
    """
    buckets = max(1, -(-total // BUCKET_ROWS))
    df = df.withColumn("_bucket", F.least(F.lit(buckets - 1), F.floor(F.col(position) * buckets)).cast("long"))
    keys = [*groups, "_bucket"]
    before = W.partitionBy(*groups).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    within = F.row_number().over(W.partitionBy(*keys).orderBy(position, *ties))
    return (df.withColumn("_row", within).join(offsets, keys)
            .withColumn(out, F.col("_row") + F.col("_before")).drop("_bucket", "_row", "_before"))
