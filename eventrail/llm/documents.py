"""Rows of a document table as their id and text, to decide on them and find them again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrail.session import new_run_dir

NO_ID = -(1 << 63)


def identity(id_col: str = "doc_id", text_col: str = "text") -> tuple[Column, Column]:
    """``doc`` and ``body``: the id (null: the smallest long) and a hash of the text (null: 0)."""
    text = F.col(f"`{text_col}`").cast("string")
    return (F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("doc"),
            F.coalesce(F.xxhash64(text), F.lit(0)).alias("body"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate to the shared folder as Parquet, which packs repeated ids well, and read it."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def take_copies(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``chosen`` (doc, body, copies) names, each as often as it says.

    Rows equal in id and text are one document here.
    """
    doc, body = identity(id_col, text_col)
    rows = docs.select("*", doc.alias("_doc"), body.alias("_body"))
    chosen = chosen.select(F.col("doc").alias("_doc"), F.col("body").alias("_body"), F.col("copies").alias("_copies"))
    found = rows.join(chosen.where("_copies > 0"), ["_doc", "_body"]).dropDuplicates(["_doc", "_body"])
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)
