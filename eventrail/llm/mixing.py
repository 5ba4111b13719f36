"""Mix sources to target weights by fitting each source's word budget exactly.

Documents are counted by exact length.  Each source gets a word budget; whole
passes over the source use it up as far as they go, and a bounded knapsack over
the length counts picks how many documents of every length fill the rest.  The
documents themselves are then chosen by a seeded order within their length, so
only length counts, never documents, meet in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventrail.llm.documents import identity, take_copies
from eventrail.llm.ranking import number_rows, unit_hash
from eventrail.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def fit_lengths(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their total fills ``budget``.

    Most of the budget is dealt in proportion to the counts, which keeps the
    source's own mix of lengths; the rest, at most two of the longest lengths,
    is fitted as closely as can be by a bounded subset-sum over the documents left.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    take = [c * budget // total for c in counts]
    rest = budget - sum(n * t for n, t in zip(lengths, take))
    longest = max(lengths)
    by_fraction = sorted(range(len(lengths)), key=lambda i: (-(counts[i] * budget % total), -lengths[i]))
    for i in by_fraction:
        if take[i] < counts[i] and lengths[i] <= rest - longest:
            take[i] += 1
            rest -= lengths[i]
    # Bit s of reach: some choice of the bundles so far adds up to s.
    reach, steps, mask = 1, [], (1 << (rest + 1)) - 1
    for i in sorted(range(len(lengths)), key=lambda i: lengths[i]):
        left, bundle = min(counts[i] - take[i], rest // lengths[i] if lengths[i] else 0), 1
        while left > 0 and not reach >> rest & 1:
            bundle = min(bundle, left)
            steps.append((i, bundle, reach))
            reach |= reach << (bundle * lengths[i]) & mask
            left, bundle = left - bundle, bundle * 2
    at = reach.bit_length() - 1
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            take[i] += bundle
            at -= bundle * lengths[i]
    return take


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("_size")
    return rows[["_source", "_size"]].assign(_take=fit_lengths(
        rows["_size"].tolist(), rows["_n"].tolist(), int(rows["_rest"].iloc[0])))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): shares of the whole by weight.

    Sources take the weights in turn by code point, null last.  No target is
    above ``most`` times its source; what that leaves over goes to the others by
    weight.  Filling sources in order of limit / weight, the common level is the
    largest share per weight seen on the way.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    rows = sources.withColumn("_w", weight).withColumn("_limit", F.col("source_size") * F.lit(most))
    filling = W.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    before, everyone = filling.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    spent = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everyone) - spent("_limit")) / (F.sum("_w").over(everyone) - spent("_w"))
    return (rows.withColumn("_level", level).withColumn("_level", F.max("_level").over(everyone))
            .withColumn("target", F.least("_limit", F.col("_w") * F.col("_level")).cast("double"))
            .drop("_w", "_limit", "_level"))


def mix_sources(rows: DataFrame, identity: list[str], size: str = "size", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: float = 3.0, seed: int = 29) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    ``rows`` should be narrow, since it is read several times.  Rows equal in all
    ``identity`` columns are interchangeable.  A null source is a source of its
    own; rows of size 0 count for nothing and follow whole passes only.  The same
    rows and seed give the same copies.  An empty table stays empty.
    """
    total = rows.count()
    key = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    rows = rows.withColumns({"_source": key, "_size": F.col(size)})
    plans = source_targets(rows.groupBy("_source").agg(
        F.first(source).alias("source"), F.sum("_size").alias("source_size")), weights, most)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plans = materialize(plans.withColumn("_passes", passes.cast("long")).withColumn(
        "_rest", budget - F.col("_passes") * F.col("source_size")).drop("source"))
    lengths = rows.where("_size > 0").groupBy("_source", "_size").agg(F.count(F.lit(1)).alias("_n"))
    takes = (lengths.join(plans.where("_rest > 0").select("_source", "_rest"), "_source")
             .groupBy("_source").applyInPandas(_fit_source, "_source string, _size long, _take long"))
    placed = rows.withColumn("_mix", unit_hash(F.lit(seed), *[F.col(c) for c in identity]))
    placed = number_rows(placed, ["_source", "_size"], "_mix", identity, total, "_rank")
    extra = (F.col("_rank") <= F.coalesce("_take", F.lit(0))).cast("long")
    return (placed.join(takes, ["_source", "_size"], "left").join(plans, "_source")
            .withColumn("copies", (F.col("_passes") + extra).cast("int"))
            .drop("_source", "_size", "_mix", "_rank", "_take", "_passes", "_rest"))


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix, each as often as it takes it."""
    narrow = materialize(docs.select(*identity(id_col, text_col), F.col(source_col).alias("source"),
                                     word_count(F.col(text_col)).alias("size")))
    copies = mix_sources(narrow, ["doc", "body"], weights=weights)
    return take_copies(docs, copies.groupBy("doc", "body").agg(F.sum("copies").alias("copies")), id_col, text_col)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents by source weight takes from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    narrow = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                     F.xxhash64("text").alias("text_hash")))
    return mix_sources(narrow, ["doc_id", "text_hash"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
