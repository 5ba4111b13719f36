"""User-defined per-key processing with init, process and close hooks.

A processor sees the records of one key in order, keeps its own keyed store
(a dict that lives for that key) and emits any number of output rows per
record and at close.  On a table the records are hash-partitioned by key and
sorted by key and order inside each partition; ``mapInPandas`` then streams
each partition through the processor batch by batch, so no key's records are
ever gathered in memory at once.  On a stream the store is kept in Spark's
checkpointed state (see ``eventrail.streaming.keyed``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class KeyedProcessor:
    """Base class for caller-defined processors; override the hooks you need."""

    def init(self, key: tuple, store: dict) -> None:
        """Called before the first record of a key."""

    def process(self, key: tuple, record: dict, store: dict) -> Iterable[tuple]:
        """Called for each record of the key, in order; yields output rows."""
        return ()

    def close(self, key: tuple, store: dict) -> Iterable[tuple]:
        """Called after the last record of a key; yields output rows."""
        return ()


def _run(factory, key_cols, columns, batches: Iterator[pd.DataFrame], width: int):
    proc = factory()
    current, store = None, None
    out: list[tuple] = []
    for pdf in batches:
        for rec in pdf.to_dict("records"):
            key = tuple(rec[c] for c in key_cols)
            if key != current:
                if current is not None:
                    out.extend(proc.close(current, store))
                current, store = key, {}
                proc.init(key, store)
            out.extend(proc.process(key, rec, store))
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=columns)
            out = []
    if current is not None:
        out.extend(proc.close(current, store))
    if out:
        yield pd.DataFrame(out, columns=columns)


def process_keyed(df: DataFrame, factory, key_cols: list[str], order_cols: list[str],
                  schema: T.StructType | str) -> DataFrame:
    """Run a ``KeyedProcessor`` (built by ``factory()`` once per task) over ``df``."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    columns = schema.fieldNames()
    ordered = df.repartition(*key_cols).sortWithinPartitions(*key_cols, *order_cols)
    return ordered.mapInPandas(
        lambda it: _run(factory, key_cols, columns, it, len(columns)), schema)
