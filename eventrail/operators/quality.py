"""Bad-record handling: the corrupt-input budget, the size gate and the audit tap.

The budget allows ``limit`` corrupt records per processing scope (by default
per partition number across topics, never reset) and fails the job at the
next one.  Corrupt records are kept and ranked rather than dropped, so the
quarantine table shows which fell within the budget.  The size gate sets
aside records whose published key plus value exceed a byte limit instead of
failing the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventrail.functions.text import octets
from eventrail.operators.ordered import running_rank, time_chunk
from eventrail.operators.records import distinct_records
from eventrail.session import materialize

RECORD_COLS = ["topic", "part_no", "seq"]


def size_bytes(key_text: str = "key_text", compact: str = "compact") -> Column:
    """Published size of a record: key text plus compact value, in UTF-8 bytes (NULL is 0)."""
    return (octets(key_text) + octets(compact)).cast("long")


def size_gate(df: DataFrame, max_bytes: int, key_text: str = "key_text",
              compact: str = "compact") -> tuple[DataFrame, DataFrame]:
    """Split records into (kept, oversize); a record of exactly ``max_bytes`` is kept."""
    sized = df.withColumn("size_bytes", size_bytes(key_text, compact))
    return sized.where(F.col("size_bytes") <= max_bytes), sized.where(F.col("size_bytes") > max_bytes)


def error_budget_ranks(rows: DataFrame, by: list[str] = ["part_no"],
                       order: list[str] = ["ts", "topic", "seq"],
                       status: str = "parse_status") -> DataFrame:
    """Distinct corrupt records with ``budget_rank``, their position within ``by``.

    Ranks are computed chunk-wise by minute of record time, so a burst of
    corrupt input on one partition is still spread over many tasks.  The
    corrupt records (a small share of the input) are checkpointed first, so
    the decoding upstream runs once for both branches of the ranking.
    """
    corrupt = materialize(distinct_records(rows.where(F.col(status) == "corrupt"),
                                           ["ts", "key", "value"]))
    return running_rank(corrupt, by, order, time_chunk("ts"), out="budget_rank")


def budget_guard(records: DataFrame, rows: DataFrame, limit: int, by: str = "part_no",
                 status: str = "parse_status") -> DataFrame:
    """``records``, failing the job if any ``by`` group holds more than ``limit`` corrupt records.

    The check is a scalar subquery inside a filter of the output rows, so it
    cannot be pruned and any write of ``records`` fails before it commits.
    """
    counts = (rows.where(F.col(status) == "corrupt").select(*RECORD_COLS).distinct()
              .groupBy(by).count().where(F.col("count") > limit))
    message = counts.select(F.min(F.concat(
        F.lit(f"corrupt-record budget exceeded: {by} "), F.col(by).cast("string"),
        F.lit(" has "), F.col("count").cast("string"),
        F.lit(f" corrupt records, more than the limit of {limit}")))).scalar()
    return records.where(F.when(message.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def audit_tap(df: DataFrame, label: str, observation: Observation | None = None,
              key: str = "key_text", value: str = "compact") -> DataFrame:
    """The (label, key, value) records passing a point of the pipeline, for an audit sink.

    With an ``Observation``, the number of records is also reported as a
    metric of the job (per micro-batch on a stream) without a second pass.
    """
    out = df.select(F.lit(label).alias("label"), F.col(key).alias("key"), F.col(value).alias("value"))
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("records"))
    return out
