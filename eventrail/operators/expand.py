"""Row generators and set operations: permutation expansion and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.functions.permutations import code_points


def explode_permutations(df: DataFrame, col: str = "word", max_len: int = 8,
                         rank: str = "rank", out: str = "permutation") -> DataFrame:
    """One row per arrangement of each value's code points, repeats kept.

    Values longer than ``max_len`` code points (and NULLs) yield no rows; use
    ``too_long`` to set them aside.  The empty string yields one empty row.
    Each of ``max_len`` steps explodes every row into one per choice of the next
    character, so rows stream through one stage; the first choices are dealt out
    over all tasks.  ``rank`` is the lexicographic rank by position.
    """
    chars = code_points(F.col(col))
    rows = df.where(F.col(col).isNotNull() & (F.size(chars) <= max_len)).withColumns(
        {"_pm_rest": chars, rank: F.lit(0).cast("long"), out: F.lit("")})
    # A fixed count, which adaptive execution does not merge: few words make many rows.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest, i = F.col("_pm_rest"), F.col("_pm_i")
    for placed in range(max_len):
        if placed == min(2, max_len - 1):
            rows = rows.repartition(tasks)
        # A finished word has nothing left to place: its position is NULL and it stays as it is.
        rows = rows.select("*", F.posexplode_outer(rest).alias("_pm_i", "_pm_char")).withColumns({
            rank: F.coalesce(F.col(rank) * F.size(rest) + i, F.col(rank)),
            out: F.concat(F.col(out), F.coalesce("_pm_char", F.lit(""))),
            "_pm_rest": F.coalesce(F.concat(F.slice(rest, F.lit(1), i), F.slice(rest, i + 2, F.size(rest))), rest),
        }).drop("_pm_i", "_pm_char")
    return rows.drop("_pm_rest")


def too_long(df: DataFrame, col: str = "word", max_len: int = 8) -> DataFrame:
    """Values set aside by ``explode_permutations``, with their length."""
    n = F.size(code_points(F.col(col)))
    return df.where(F.col(col).isNotNull() & (n > max_len)).withColumn("length", n)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Collapse duplicate values (NULL is one value).  Partial aggregation runs map-side."""
    return df.select(*cols).distinct()
