"""Byte-level BPE encoding and decoding with recursive queries in DuckDB.

Each task splits its whole texts into words and encodes every word it has not
met before in one recursive query: rows of (word, position, token) are joined
with the merge table, the leftmost pair of least rank in each word is contracted,
and the query ends when no word has a pair left.  Only finished words leave the
recursion, so it holds one step's rows at a time.  Decoding is an aggregation of
token bytes in token order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.llm.words import WordEncoder, text_groups

RANK_FILE = "byte_bpe_50k.tiktoken"
# Words encoded by one recursive query, and their bytes; a longer word has a query of its own.
QUERY_WORDS = 20_000
QUERY_BYTES = 500_000
ORDER = 1 << 32

CONTRACT = f"""
WITH RECURSIVE tokens(done, word, pos, token) AS (
  SELECT false, word, pos, token FROM letters
  UNION ALL
  (WITH pairs AS (
     SELECT a.word, a.pos, merges.rank
     FROM tokens a JOIN tokens b ON b.word = a.word AND b.pos = a.pos + 1
     JOIN merges ON merges.head = a.token AND merges.tail = b.token
     WHERE NOT a.done AND NOT b.done),
   chosen AS (SELECT word, min(rank::BIGINT * {ORDER} + pos) AS pick FROM pairs GROUP BY word)
   SELECT pick IS NULL, word,
          CASE WHEN pos > pick % {ORDER} THEN pos - 1 ELSE pos END,
          CASE WHEN pos = pick % {ORDER} THEN (pick // {ORDER})::INT ELSE token END
   FROM tokens LEFT JOIN chosen USING (word)
   WHERE NOT done AND (pick IS NULL OR pos <> pick % {ORDER} + 1)))
SELECT word, list(token ORDER BY pos) AS ids FROM tokens WHERE done GROUP BY word ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _blocks(words: list[tuple[str, bytes]]) -> Iterator[list[tuple[str, bytes]]]:
    """The words in lists that one query can take."""
    block, size = [], 0
    for pair in words:
        if block and (len(block) == QUERY_WORDS or size + len(pair[1]) > QUERY_BYTES):
            yield block
            block, size = [], 0
        block.append(pair)
        size += len(pair[1])
    if block:
        yield block


class Encoder(WordEncoder):
    """Encodes and decodes by the ranks of one vocabulary; remembers words it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks))
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[token[:cut]], ranks[token[cut:]], rank)
                  for token, rank in ranks.items() for cut in range(1, len(token))
                  if token[:cut] in ranks and token[cut:] in ranks]
        self.duck = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        self._register("merge_rows", dict(zip(("head", "tail", "rank"), np.array(merges, np.int32).reshape(-1, 3).T)))
        self.duck.execute("CREATE TABLE merges AS FROM merge_rows")

    def _register(self, name: str, columns: dict) -> None:
        self.duck.register(name, pa.table({k: pa.array(v) for k, v in columns.items()}))

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not met before."""
        fresh = []
        for word in words:
            raw = word.encode()
            whole = self.ranks.get(raw)
            if whole is None:
                fresh.append((word, raw))
            else:
                self.known[word] = np.uint32(whole).tobytes()
        fresh.sort(key=lambda pair: len(pair[1]))
        for block in _blocks(fresh):
            lengths = np.array([len(raw) for _, raw in block])
            starts = np.cumsum(lengths) - lengths
            self._register("letters", {
                "word": np.repeat(np.arange(len(block), dtype=np.int32), lengths),
                "pos": (np.arange(lengths.sum()) - np.repeat(starts, lengths)).astype(np.int32),
                "token": self.letters[np.frombuffer(b"".join(raw for _, raw in block), np.uint8)]})
            ids = self.duck.sql(CONTRACT).to_arrow_table()["ids"].combine_chunks()
            flat, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            self.known.update((word, flat[a:b].tobytes()) for (word, _), a, b in zip(block, ends, ends[1:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes the ids stand for, in order."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _encoder(name: str) -> Encoder:
    return Encoder(read_ranks(SparkFiles.get(name)))


def encode_documents(docs: DataFrame, rank_file: str, text_col: str = "text", digest: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (array of int) of every whole text, and ``decoded`` bytes.

    With ``digest``, the SHA-256 of the ids (little-endian unsigned 32-bit) and of
    the decoded bytes are returned in their place, as ``ids_sha256`` and
    ``decoded_sha256``.  Other columns pass through, unless they bear one of the
    new names; those are replaced.  A null text counts as empty and has no ids.
    The rank file is sent to every executor.
    """
    new = ({"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"} if digest
           else {"n_tokens": "long", "ids": "array<int>", "decoded": "binary"})
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]
    place = [f.name for f in kept].index(text_col)

    kinds = [pa.int64(), *((pa.string(), pa.string()) if digest else (pa.list_(pa.int32()), pa.binary()))]

    def run(batches):
        encoder = _encoder(name)
        for batch in batches:
            at = 0
            for texts in text_groups(batch.column(place)):
                results = []
                for ids in encoder.encode_batch(texts):
                    raw = encoder.decode(ids)
                    results.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(raw).hexdigest())
                                   if digest else (len(ids), ids.astype(np.int32), raw))
                made = [pa.array(column, kind) for column, kind in zip(zip(*results), kinds)]
                yield pa.record_batch([*batch.slice(at, len(texts)).columns, *made], [*batch.schema.names, *new])
                at += len(texts)

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], *[f"{k} {v}" for k, v in new.items()]])
    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_documents(docs, ranks, digest=True).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
