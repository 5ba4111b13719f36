"""Connected components of a link table, by alternating star contraction.

Links are only ever grouped by node and joined back, so nothing gathers on the
driver; each round is checkpointed to the shared folder, and the number of
rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it reaches.

    ``links`` has columns ``a`` and ``b`` of one ordered type.  Returns ``node``
    and ``root``, one row for every node that is not itself a root; loops and
    nulls are ignored, and without links the result is empty.
    """
    down = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _digest(down)
    while state[0]:
        down = materialize(_small_star(_large_star(down)))
        now = _digest(down)
        if now == state:
            break
        state = now
    return down.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _large_star(down: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node around it."""
    both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(down: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _digest(down: DataFrame) -> tuple:
    return tuple(down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                          F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
