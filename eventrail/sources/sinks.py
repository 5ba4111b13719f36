"""Topic sinks on files.

A topic is a folder of Parquet files.  ``write_routed`` sends every record to
the topic its row names in one write (``partitionBy``), so each destination is
its own folder, readable alone.  Batch writes are atomic per job through
Spark's output committer; streaming writes use the file sink, whose commit log
(``_spark_metadata``) hides files of unfinished micro-batches and makes each
batch visible whole or not at all.

For a Kafka cluster the same rows go through ``kafka_records`` to
``format("kafka")``; the connector is not bundled here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from eventrail.session import path_exists

TIME_FORMAT = "spark.sql.parquet.outputTimestampType"
LONG_RUNS = {"compression": "lz4_raw", "parquet.page.row.count.limit": "1000000",
             "parquet.size.statistics.enabled": "false"}


def write_snapshot_rows(df: DataFrame, path: str, mode: str = "append") -> str:
    """Write rows that repeat keys, values and times many times over; returns the folder.

    Times are stored as whole microseconds instead of Spark's older 12-byte form,
    and pages hold more rows than usual, which makes writing faster and files smaller.
    """
    conf = df.sparkSession.conf
    previous = conf.get(TIME_FORMAT)
    conf.set(TIME_FORMAT, "TIMESTAMP_MICROS")
    try:
        df.write.mode(mode).options(**LONG_RUNS).parquet(path)
    finally:
        conf.set(TIME_FORMAT, previous)
    return path


def write_topic(df: DataFrame, path: str, topic: str, mode: str = "append") -> str:
    """Write records to one fixed topic folder; returns the folder."""
    target = os.path.join(path, topic)
    df.write.mode(mode).parquet(target)
    return target


def read_topic(spark: SparkSession, path: str, topic: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, topic))


def write_routed(df: DataFrame, path: str, column: str = "destination", mode: str = "append") -> str:
    """Write each row to the topic named by ``column``, all topics in one pass."""
    df.write.mode(mode).partitionBy(column).parquet(path)
    return path


def read_routed(spark: SparkSession, path: str, schema: StructType, column: str = "destination") -> DataFrame:
    """All destination topics of a routed write, with the destination column.

    ``schema`` is that of the rows written, so a write without rows reads as empty.
    """
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .withColumn(column, F.col(column).cast("string")))


def kafka_records(df: DataFrame, column: str = "destination") -> DataFrame:
    """Routed rows as the (topic, key, value) columns that Spark's Kafka sink writes."""
    return df.select(F.col(column).alias("topic"), "key", "value")


def write_stream_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       partition_by: list[str] | None = None, query_name: str | None = None
                       ) -> StreamingQuery:
    """Publish a stream through the checkpointed file sink (append mode)."""
    w = df.writeStream.format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table (one job) and return it read back from storage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def run_incremental(stream: DataFrame, path: str, checkpoint: str,
                    partition_by: list[str] | None = None) -> int:
    """Process only records not handled before, then stop; returns the rows written.

    The checkpoint records which input files (or offsets) a named job has
    consumed, so a rerun reads only new input and, with nothing new, writes
    nothing.  The file sink's commit log keeps each run's output atomic.
    """
    spark = stream.sparkSession
    before = _committed_rows(spark, path)
    q = write_stream_files(stream, path, checkpoint, {"availableNow": True}, partition_by)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return _committed_rows(spark, path) - before


def _committed_rows(spark: SparkSession, path: str) -> int:
    if not path_exists(spark, os.path.join(path, "_spark_metadata")):
        return 0
    return spark.read.parquet(path).count()
