"""Shared parts of the embedding jobs: usable vectors, samples, k-means and pair blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of either side that meet in one task.
BLOCK_ROWS = 2_000


def usable(vector: Column) -> Column:
    """Whether a vector is non-null, non-zero and free of null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_length(rows: DataFrame, vector: str) -> int:
    """The most frequent vector length (0 without rows); ties go to the shorter."""
    found = (rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first())
    return found.n if found else 0


def seeded_sample(rows: DataFrame, key: str, vector: str, total: int, most: int) -> np.ndarray:
    """About ``most`` of the rows' vectors, chosen by a hash of ``key``, as a matrix."""
    share = F.pmod(F.xxhash64(F.lit(3), key), F.lit(1_000_003)) / F.lit(1_000_003.0)
    found = rows.where(share < most / max(total, 1)).select(key, vector).collect()
    return np.array([r[1] for r in sorted(found, key=lambda r: r[0])], np.float64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def kmeans(points: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of at most ``k`` clusters."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        home = np.concatenate([squared_distances(block, centres).argmin(1)
                               for block in np.array_split(points, -(-len(points) // 4096))])
        sizes = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def meet_in_blocks(members: DataFrame, visitors: DataFrame, keys: list[str], node: str, block_rows: int = BLOCK_ROWS):
    """Group two tables by ``keys`` so that all pairs of a key meet, in blocks of bounded size.

    A key with many rows is cut into blocks of members and of visitors, and each
    row is sent to every block of the other side.  Returns both sides grouped for
    ``cogroup``.
    """
    # Both sides often come from one table; new column identities keep them apart.
    visitors = visitors.select(*[F.col(c).alias(c) for c in visitors.columns])
    blocks = lambda rows, name: rows.groupBy(*keys).agg(
        F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))
    grid = blocks(members, "_down").join(blocks(visitors, "_across"), keys)
    own = lambda n: F.pmod(F.xxhash64(F.lit(11), node), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = members.join(grid, keys).withColumn("_row", own("_down")).withColumn("_column", every("_across"))
    visitors = visitors.join(grid, keys).withColumn("_column", own("_across")).withColumn("_row", every("_down"))
    by = [*keys, "_row", "_column"]
    return (members.drop("_down", "_across").groupBy(*by), visitors.drop("_down", "_across").groupBy(*by))
