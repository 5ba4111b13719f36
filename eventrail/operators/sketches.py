"""Frequent items in one bounded-memory pass (mergeable Misra-Gries summaries).

Each task keeps at most ``k`` counters per group while it streams its rows
(batch by batch, vectorised counting), so it emits at most ``k`` rows per
group whatever the number of distinct items.  Summaries of all tasks are
merged by adding counters, which keeps the guarantee of the algorithm: every
estimate undercounts its item by at most N / (k + 1), N being the group's
rows.  The merge is a small distributed aggregation; nothing gathers a whole
group anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _prune(counts: dict, k: int) -> dict:
    """Misra-Gries reduction: keep at most k counters, lowering all by the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c > cut}


def _summaries(groups: list[str], item: str, k: int, batches: Iterator[pd.DataFrame]):
    per_group: dict = {}
    totals: dict = {}
    for pdf in batches:
        for key, sub in pdf.groupby(groups, sort=False, dropna=False):
            key = key if isinstance(key, tuple) else (key,)
            counts = per_group.setdefault(key, {})
            totals[key] = totals.get(key, 0) + len(sub)
            for value, c in sub[item].value_counts(sort=False, dropna=True).items():
                counts[value] = counts.get(value, 0) + int(c)
            per_group[key] = _prune(counts, k)
    rows = []
    for key, counts in per_group.items():
        rows.append((*key, None, 0, totals[key]))
        rows.extend((*key, value, c, 0) for value, c in counts.items())
    if rows:
        yield pd.DataFrame(rows, columns=[*groups, item, "_count", "_rows"])


def frequent_items(df: DataFrame, groups: list[str], item: str, share: float,
                   k: int = 2000) -> DataFrame:
    """Items holding at least ``share`` of their group's rows, with estimated counts.

    Every item with at least ``share`` of the rows is reported; an item below
    ``share - 1/(k+1)`` of them never is; ``estimate`` is within N/(k+1) of
    the true count.  ``df`` holds one row per occurrence (NULL items are not
    counted as items but count towards N).
    """
    if not 0 < share <= 1 or k < 1:
        raise ValueError("share must be in (0, 1] and k positive")
    fields = [df.schema[c] for c in groups] + [df.schema[item]]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields]
                          + [T.StructField("_count", T.LongType()), T.StructField("_rows", T.LongType())])
    parts = df.select(*groups, item).mapInPandas(
        lambda it: _summaries(groups, item, k, it), schema)
    merged = parts.groupBy(*groups, item).agg(F.sum("_count").alias("estimate"),
                                              F.sum("_rows").alias("_rows"))
    totals = merged.groupBy(*groups).agg(F.sum("_rows").alias("n"))
    cut = F.col("n") * F.lit(share) - F.col("n") / F.lit(k + 1)
    return (merged.where(F.col(item).isNotNull()).drop("_rows").join(totals, groups)
            .where((F.col("estimate") >= cut) & (F.col("estimate") > 0)))
