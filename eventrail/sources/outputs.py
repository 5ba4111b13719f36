"""Several outputs published in one commit.

All outputs of a job lie under one root.  A batch is one folder there, partitioned
by output, that also holds the read positions it reached.  It is written once
under a hidden name and renamed once, so its outputs and positions become visible
together or not at all; what a failed attempt wrote is never read.  A batch may
also replace outputs: their rows of earlier batches are then no longer read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS = T.StructType([T.StructField(name, kind) for name, kind in {
    "topic": T.StringType(), "part_no": T.IntegerType(), "seq": T.LongType(), "ts": T.TimestampType(),
    "key": T.StringType(), "value": T.BinaryType(), "route": T.StringType(), "reason": T.StringType(),
    "field": T.StringType(), "output": T.StringType()}.items()])
# Rows about the batch itself, kept beside its outputs.
POSITIONS, REPLACED, TOTALS = "_positions", "_replaced", "_totals"
ABOUT = (POSITIONS, REPLACED, TOTALS)


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def as_rows(df: DataFrame, output) -> DataFrame:
    """``df`` under the columns of ``ROWS``, absent ones NULL."""
    given = {**{c: F.col(c) for c in df.columns}, "output": output}
    return df.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ROWS])


def position_rows(positions: DataFrame) -> DataFrame:
    """(topic, part_no, committed_seq) as rows of a batch."""
    return as_rows(positions.withColumnRenamed("committed_seq", "seq"), F.lit(POSITIONS))


def replaced_rows(spark: SparkSession, outputs: list[str]) -> DataFrame:
    """Mark ``outputs`` as replaced by the batch that holds these rows."""
    return as_rows(spark.createDataFrame([(o,) for o in outputs], "key string"), F.lit(REPLACED))


def stage(rows: DataFrame, root: str, into: str | None = None) -> str:
    """Write a batch's rows under a hidden name, or add them to those staged ``into``; returns the path."""
    path = into or os.path.join(root, f"_staged-{uuid.uuid4().hex}")
    rows.write.mode("append").partitionBy("output").parquet(path)
    return path


def staged_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROWS).parquet(path)


def batch_path(root: str, batch: int) -> str:
    return os.path.join(root, f"batch_id={batch}")


def is_committed(spark: SparkSession, root: str, batch: int) -> bool:
    files, path = _file_system(spark, batch_path(root, batch))
    return files.exists(path)


def next_batch(spark: SparkSession, root: str) -> int:
    """The number after the latest committed batch."""
    files, path = _file_system(spark, root)
    if not files.exists(path):
        return 0
    names = [s.getPath().getName() for s in files.listStatus(path)]
    return max([int(n.split("=")[1]) for n in names if n.startswith("batch_id=")], default=-1) + 1


def move(spark: SparkSession, staged: str, path: str) -> None:
    """Make a staged folder visible under a new name, in one step."""
    files, target = _file_system(spark, path)
    if files.exists(target) or not files.rename(_file_system(spark, staged)[1], target):
        raise RuntimeError(f"could not publish {path}")


def commit(spark: SparkSession, staged: str, root: str, batch: int) -> None:
    """Make a staged batch visible."""
    move(spark, staged, batch_path(root, batch))


def _all_rows(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([*ROWS.fields, T.StructField("batch_id", T.IntegerType())])
    if next_batch(spark, root) == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(os.path.join(root, "batch_id=*"))


def read_outputs(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """The rows of all outputs with ``output`` and ``batch_id``; of one batch only if named."""
    rows = _all_rows(spark, root)
    outputs = rows.where(~F.col("output").isin(*ABOUT))
    if batch is not None:
        return outputs.where(F.col("batch_id") == batch)
    # One entry per output that was ever replaced.
    replaced = rows.where(F.col("output") == REPLACED).groupBy("key").agg(F.max("batch_id").alias("since")).collect()
    for r in replaced:
        outputs = outputs.where((F.col("output") != r.key) | (F.col("batch_id") >= r.since))
    return outputs


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """(topic, part_no, committed_seq): the next offset to read, as of the latest batch."""
    rows = _all_rows(spark, root).where(F.col("output") == POSITIONS)
    return rows.groupBy("topic", "part_no").agg(F.max("seq").alias("committed_seq"))


def read_totals(spark: SparkSession, root: str, batch: int) -> DataFrame:
    """(part_no, total): the running totals that a batch carries on."""
    return _all_rows(spark, root).where((F.col("output") == TOTALS) & (F.col("batch_id") == batch)).select(
        "part_no", F.col("seq").alias("total"))
