"""Shards that each match the corpus mixture, by stratified interleaving.

Rows are shuffled with a seed inside each source and ranked; a row's fractional
rank (rank / rows of its source) says how far through its source it stands.
Sorting all rows by it interleaves the sources in proportion, so cutting that
order into equal pieces gives every shard the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.llm.ranking import number_rows, unit_hash
from eventrail.session import materialize


def interleaved_shards(rows: DataFrame, stratum: Column, identity: list[str],
                       shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    Shard sizes differ by one row at most, and so do any two shards' rows of one
    stratum but for rounding.  ``identity`` names the columns the seeded shuffle
    hashes; rows equal in all of them are interchangeable.  ``rows`` should be
    narrow: it is read several times.  A null stratum is a stratum of its own,
    and an empty table stays empty.
    """
    total = rows.count()
    placed = rows.withColumns({
        "_stratum": F.coalesce(F.concat(F.lit("="), stratum.cast("string")), F.lit("")),
        "_mix": unit_hash(F.lit(seed), *[F.col(c) for c in identity])})
    placed = number_rows(placed, ["_stratum"], "_mix", identity, total, "_rank")
    sizes = rows.groupBy(F.coalesce(F.concat(F.lit("="), stratum.cast("string")), F.lit("")).alias("_stratum")).agg(
        F.count(F.lit(1)).alias("_size"))
    placed = placed.join(sizes, "_stratum").withColumn("_part", (F.col("_rank") - 0.5) / F.col("_size"))
    placed = number_rows(placed, [], "_part", ["_stratum", "_mix", *identity], total, "_place")
    n, at = max(total, 1), F.col("_place") - 1
    shard = F.expr(f"((_place - 1) * {shards}) div {n}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (at - F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")).cast("long"))
            .drop("_stratum", "_mix", "_rank", "_size", "_part", "_place"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts and equal mixture."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    narrow = materialize(docs.select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32")))
    return interleaved_shards(narrow, F.col("source"), ["doc_id", "size", "text_crc32"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
