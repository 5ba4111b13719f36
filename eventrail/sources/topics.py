"""Topic readers.

A topic is a named log of keyed records.  On files, each topic table carries
the envelope columns below; the reader declares that schema instead of
inferring it, so a scan reads only the columns a query uses and pushes topic
and offset filters down to Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Records as delivered by a router input topic: raw key and value bytes.
RAW_ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Records of a text changelog topic (keyed state updates).
TEXT_ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The identity of one delivered record; repeated deliveries share it.
RECORD_ID = ["topic", "part_no", "seq"]

ROUTER_TOPICS = ("shop_web", "shop_app")
STATE_TOPIC = "shelf_state"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_topics(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                schema: T.StructType = RAW_ENVELOPE) -> DataFrame:
    """Read one or more topics as one record set (UNION ALL).

    Every delivered row is kept, repeated deliveries included.  The topic
    filter is pushed down to the scan.
    """
    df = spark.read.schema(schema).parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_topics_stream(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                       schema: T.StructType = RAW_ENVELOPE,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read topics landed as files in a folder as an unbounded stream.

    The schema is declared, never inferred.  ``max_files_per_trigger`` bounds
    each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def kafka_envelope(df: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source (batch or stream) under the envelope's column names."""
    return df.select("topic", F.col("partition").alias("part_no"), F.col("offset").alias("seq"),
                     F.col("timestamp").alias("ts"), "key", "value")


def read_router_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both router input topics, every delivered row."""
    return read_topics(spark, table_path(data_dir, "inbound_records"), ROUTER_TOPICS)


def read_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state changelog topic from its earliest record, every delivered row."""
    return read_topics(spark, table_path(data_dir, "state_changes"), None, TEXT_ENVELOPE)
