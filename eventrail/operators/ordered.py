"""Order-dependent computations that stay parallel inside one large group.

Stream time, tick numbers, budget ranks and "previous record of this key" are
sequential by definition: they follow the records of one partition (or one
key) in offset order.  A plain window over the whole group would put a hot
partition or a hot key into a single task.  These helpers run the same scans
as a two-level prefix computation instead:

1. each group is cut into chunks by a column that never decreases along the
   order (for example ``seq div 65536`` or the minute of ``ts``);
2. a window inside each (group, chunk) computes the local result; this is
   the one shuffle of the data, hash-partitioned by (group, chunk);
3. a per-chunk summary is aggregated from that windowed output, which is
   already partitioned by (group, chunk), so it needs no further exchange of
   the data; a window over the summary's chunks gives what all earlier
   chunks contribute;
4. the summary is joined back on (group, chunk) and combined.

The per-chunk summary has one row per non-empty chunk, so it is far smaller
than the data; adaptive execution broadcasts it when its measured size allows
and shuffles it otherwise.  No task ever holds more than one chunk of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk widths: offsets per chunk, and microseconds of record time.
SEQ_CHUNK = 1 << 16
TIME_CHUNK_US = 60 * 1_000_000


# Chunk numbers are never NULL, so the optimizer infers no NULL filter on them
# for the join back; both branches then share one identical, reusable scan
# and shuffle.


def seq_chunk(seq: str = "seq", width: int = SEQ_CHUNK) -> Column:
    return F.coalesce(F.floor(F.col(seq) / F.lit(width)).cast("long"), F.lit(0).cast("long"))


def time_chunk(ts: str = "ts", width_us: int = TIME_CHUNK_US) -> Column:
    return F.coalesce(F.floor(F.unix_micros(F.col(ts)) / F.lit(width_us)).cast("long"),
                      F.lit(0).cast("long"))


def _orders(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_rank(df: DataFrame, by: list[str], order: list, chunk: Column,
                 out: str = "rank") -> DataFrame:
    """1-based row number of each row within ``by``, following ``order``.

    ``chunk`` must not decrease along ``order``; ties in ``order`` must not
    occur (include a unique column).
    """
    c = "_rk_chunk"
    d = df.withColumn(c, chunk)
    local = d.withColumn("_rk_local", F.row_number().over(
        Window.partitionBy(*by, c).orderBy(*_orders(order))))
    # Reading the window's output keeps the summary on the windowed rows,
    # which are already partitioned by (group, chunk).
    counts = local.groupBy(*by, c).agg(F.max("_rk_local").cast("long").alias("_rk_n"))
    before = counts.withColumn("_rk_before", F.coalesce(F.sum("_rk_n").over(
        Window.partitionBy(*by).orderBy(c).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_rk_n")
    return (local.join(before, on=[*by, c], how="inner")
            .withColumn(out, (F.col("_rk_before") + F.col("_rk_local")).cast("long"))
            .drop(c, "_rk_local", "_rk_before"))


def running_sum(df: DataFrame, by: list[str], order: list, chunk: Column,
                value: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Running sum of ``value`` within ``by`` along ``order``.

    ``inclusive=False`` sums only the rows strictly before each row.
    """
    c = "_rs_chunk"
    d = df.withColumn(c, chunk).withColumn("_rs_v", value.cast("long"))
    end = Window.currentRow if inclusive else -1
    local = d.withColumn("_rs_local", F.coalesce(F.sum("_rs_v").over(
        Window.partitionBy(*by, c).orderBy(*_orders(order))
        .rowsBetween(Window.unboundedPreceding, end)), F.lit(0)))
    last_total = F.col("_rs_local") + (F.lit(0) if inclusive else F.coalesce(F.col("_rs_v"), F.lit(0)))
    sums = local.groupBy(*by, c).agg(
        F.max_by(last_total, F.struct(*_orders(order))).alias("_rs_n"))
    before = sums.withColumn("_rs_before", F.coalesce(F.sum("_rs_n").over(
        Window.partitionBy(*by).orderBy(c).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_rs_n")
    return (local.join(before, on=[*by, c], how="inner")
            .withColumn(out, (F.col("_rs_before") + F.col("_rs_local")).cast("long"))
            .drop(c, "_rs_v", "_rs_local", "_rs_before"))


def running_max(df: DataFrame, by: list[str], order: list, chunk: Column,
                value: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Running maximum of ``value`` within ``by`` along ``order``.

    ``inclusive=False`` gives the maximum over the rows strictly before each
    row (NULL for the first).
    """
    c = "_rm_chunk"
    d = df.withColumn(c, chunk).withColumn("_rm_v", value)
    end = Window.currentRow if inclusive else -1
    local = d.withColumn("_rm_local", F.max("_rm_v").over(
        Window.partitionBy(*by, c).orderBy(*_orders(order))
        .rowsBetween(Window.unboundedPreceding, end)))
    maxes = local.groupBy(*by, c).agg(F.max(F.greatest("_rm_local", "_rm_v")).alias("_rm_n"))
    before = maxes.withColumn("_rm_before", F.max("_rm_n").over(
        Window.partitionBy(*by).orderBy(c).rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_rm_n")
    combined = F.when(F.col("_rm_before").isNull(), F.col("_rm_local")) \
        .when(F.col("_rm_local").isNull(), F.col("_rm_before")) \
        .otherwise(F.greatest("_rm_before", "_rm_local"))
    return (local.join(before, on=[*by, c], how="inner")
            .withColumn(out, combined)
            .drop(c, "_rm_v", "_rm_local", "_rm_before"))


def neighbour(df: DataFrame, by: list[str], order: list, chunk: Column,
              cols: list[str], direction: str = "previous", prefix: str = "prev_") -> DataFrame:
    """The previous (or next) row's ``cols`` within ``by`` along ``order``.

    Adds ``prefix + col`` for each column and ``prefix + "exists"``, true when
    such a neighbour exists.  Rows at a chunk edge take their neighbour from
    the nearest non-empty chunk before (or after) theirs.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    c = "_nb_chunk"
    prev = direction == "previous"
    d = df.withColumn(c, chunk)
    payload = F.struct(F.lit(True).alias("exists"), *[F.col(x).alias(x) for x in cols])
    w_local = Window.partitionBy(*by, c).orderBy(*_orders(order))
    local = d.withColumn("_nb_local", (F.lag if prev else F.lead)(payload, 1).over(w_local))
    order_key = F.struct(*_orders(order))
    # The local neighbour's flag breaks no ties (the order is unique) but keeps
    # the summary on the windowed rows, already partitioned by (group, chunk).
    edge_key = F.struct(order_key, F.col("_nb_local.exists"))
    edge_rows = local.groupBy(*by, c).agg(
        (F.max_by if prev else F.min_by)(payload, edge_key).alias("_nb_edge"))
    w_chunks = Window.partitionBy(*by).orderBy(c)
    across = edge_rows.withColumn(
        "_nb_across", (F.lag if prev else F.lead)("_nb_edge", 1).over(w_chunks)).drop("_nb_edge")
    joined = local.join(across, on=[*by, c], how="inner")
    pick = F.coalesce(F.col("_nb_local"), F.col("_nb_across"))
    return (joined.withColumn("_nb_pick", pick)
            .withColumns({prefix + x: F.col(f"_nb_pick.{x}") for x in cols})
            .withColumn(prefix + "exists", F.coalesce(F.col("_nb_pick.exists"), F.lit(False)))
            .drop(c, "_nb_local", "_nb_across", "_nb_pick"))
