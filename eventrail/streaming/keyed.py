"""User-defined keyed processors on a stream.

The same ``KeyedProcessor`` that runs on tables (``eventrail.operators.keyed``)
runs on a stream through ``transformWithStateInPandas``: each key's store is
kept in a ``ValueState`` (as JSON, so stores hold JSON-compatible values)
together with the order of the last record applied.  Within a micro-batch a
key's records are sorted by the order columns; records at or before the last
applied one (repeated deliveries) are skipped.  A stream has no last record
of its own, so the caller may say which records end their key: ``close`` then
runs after them, and a later record of the key starts with ``init`` again.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventrail.streaming.common import use_rocksdb_state
from eventrail.streaming.router import _start


class _Adapter(StatefulProcessor):
    def __init__(self, factory, order_cols: list[str], columns: list[str], ends=None):
        self.factory = factory
        self.order_cols = order_cols
        self.columns = columns
        self.ends = ends

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.proc = self.factory()
        self.state = handle.getValueState("store", "store string, last string")

    def handleInputRows(self, key, rows, timerValues):
        key = tuple(key)
        if self.state.exists():
            raw, last = self.state.get()
            store, last = json.loads(raw), json.loads(last)
        else:
            store, last = None, None
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order_cols)
        out = []
        for rec in batch.to_dict("records"):
            pos = [rec[c] for c in self.order_cols]
            if last is not None and pos <= last:
                continue
            last = pos
            if store is None:
                store = {}
                self.proc.init(key, store)
            out.extend(self.proc.process(key, rec, store))
            if self.ends is not None and self.ends(rec):
                out.extend(self.proc.close(key, store))
                store = None
        self.state.update((json.dumps(store), json.dumps(last, default=str)))
        if out:
            yield pd.DataFrame(out, columns=self.columns)

    def close(self) -> None:
        pass


def process_keyed_stream(stream: DataFrame, factory, key_cols: list[str], order_cols: list[str],
                         schema: T.StructType | str, sink: str, checkpoint: str,
                         trigger: dict | None = None, ends=None) -> StreamingQuery:
    """Run a keyed processor over a stream into a checkpointed file sink.

    ``order_cols`` must be JSON-comparable (numbers or strings), such as an
    offset.  ``ends(record)`` tells whether a record (a dict) is its key's last.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    use_rocksdb_state(stream.sparkSession)
    out = stream.groupBy(*key_cols).transformWithStateInPandas(
        _Adapter(factory, order_cols, schema.fieldNames(), ends), schema, "Append", "None")
    return _start(out, checkpoint, sink=sink, mode="append", trigger=trigger)
