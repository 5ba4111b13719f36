"""Token files as wavelet matrices: one succinct structure per shard of documents.

A wavelet matrix keeps a sequence of ids as one bit-plane per id bit.  With the
ones of each plane counted up to every block, any id can be read, counted up to
a place or looked up by occurrence from the compressed planes alone, without
unpacking the shard.

File format: a Parquet folder whose files are the shards in ascending document
order.  Each row is a matrix: ``part`` and ``block`` (its place in that order),
``doc_ids`` and ``lengths`` (ids per document, end id included), and per plane
``planes`` (bits, lowest first) and ``ones`` (little-endian unsigned 32-bit
counts before each block of 512 bits).
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from eventrail.llm.words import WordEncoder, text_groups
from eventrail.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK_BITS = 512
MATRIX_TOKENS = 1 << 20
FORMAT = "part int, block int, doc_ids array<long>, lengths array<long>, planes array<binary>, ones array<binary>"


class WaveletMatrix:
    """A sequence of ids that supports reading, counting and finding in its bit-planes."""

    def __init__(self, length: int, planes: list[bytes], ones: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, "<u4") for o in ones]
        self.zeros = [length - self._rank(k, length) for k in range(len(planes))]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> "WaveletMatrix":
        """From the highest bit down, store the bit of every value, then put those with 0 first."""
        planes, ones, values = [], [], values.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            high = (values >> bit & 1).astype(bool)
            packed = np.packbits(high, bitorder="little")
            padded = np.zeros(-(-(len(values) + 1) // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
            padded[:len(packed)] = packed
            per_block = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(1, dtype=np.int64)
            planes.append(padded.tobytes())
            ones.append((np.cumsum(per_block) - per_block).astype("<u4").tobytes())
            values = np.concatenate([values[np.flatnonzero(~high)], values[np.flatnonzero(high)]])
        return cls(len(values), planes, ones)

    def _rank(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK_BITS
        inside = np.unpackbits(self.planes[plane][block * BLOCK_BITS // 8:(block + 1) * BLOCK_BITS // 8],
                               bitorder="little")[:end % BLOCK_BITS]
        return int(self.ones[plane][block]) + int(inside.sum())

    def _down(self, plane: int, bit: int, at: int) -> int:
        ones = self._rank(plane, at)
        return self.zeros[plane] + ones if bit else at - ones

    def __getitem__(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for k, plane in enumerate(self.planes):
            bit = int(plane[at // 8] >> at % 8 & 1)
            value, at = value * 2 + bit, self._down(k, bit, at)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for k in range(len(self.planes)):
            bit = value >> (len(self.planes) - 1 - k) & 1
            start, end = self._down(k, bit, start), self._down(k, bit, end)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id stands among the first ``end`` ids (all of them by default)."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def find(self, value: int, occurrence: int) -> int:
        """The place of the id's given occurrence, from 0."""
        start, stop = self._range(value, self.length)
        if not 0 <= occurrence < stop - start:
            raise IndexError(occurrence)
        at = start + occurrence
        for k in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - k) & 1
            wanted, low, high = at - self.zeros[k] * bit, 0, self.length - 1
            while low < high:  # the last place with so many equal bits before it
                middle = (low + high) // 2
                ones = self._rank(k, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > wanted else (middle + 1, high)
            at = low
        return at

    def to_array(self) -> np.ndarray:
        """All ids in order: from the lowest plane up, deal zeros and ones back to their places."""
        values = np.zeros(self.length, np.uint32 if len(self.planes) > 16 else np.uint16)
        for k in reversed(range(len(self.planes))):
            high = np.unpackbits(self.planes[k], count=self.length, bitorder="little").astype(bool)
            dealt = np.empty_like(values)
            dealt[np.flatnonzero(~high)], dealt[np.flatnonzero(high)] = values[:self.zeros[k]], values[self.zeros[k]:]
            values = dealt | high.astype(values.dtype) << (len(self.planes) - 1 - k)
        return values.astype("<u4")


class LibraryEncoder(WordEncoder):
    """Encodes words with a tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())

    def learn(self, words) -> None:
        words = list(words)
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()


@lru_cache(maxsize=2)
def _encoder(name: str) -> LibraryEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return LibraryEncoder(SparkFiles.get(name))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Encode whole texts and write them to ``path`` in ascending order of id.

    ``end_id`` follows each document; a null text is empty, null ids come first,
    and rows with one id are ordered by text.  The shards are ranges of ids of
    about equal rows.  The tokenizer must encode the words of the split pattern
    separately, as byte-level BPE does.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def run(batches) -> Iterator[pa.RecordBatch]:
        encoder, part, block = _encoder(name), TaskContext.get().partitionId(), 0
        ids, lengths, parts, held = [], [], [], 0

        def matrix() -> pa.RecordBatch:
            made = WaveletMatrix.build(np.concatenate(parts), encoder.bits)
            row = {"part": part, "block": block, "doc_ids": ids, "lengths": lengths,
                   "planes": [p.tobytes() for p in made.planes], "ones": [o.tobytes() for o in made.ones]}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            at = 0
            for texts in text_groups(batch.column(1)):
                for found in encoder.encode_batch(texts):
                    ids.append(batch.column(0)[at].as_py())
                    lengths.append(len(found) + 1)
                    parts += [found.astype(np.uint32), np.array([end_id], np.uint32)]
                    at, held = at + 1, held + lengths[-1]
                    if held >= MATRIX_TOKENS:
                        yield matrix()
                        block, ids, lengths, parts, held = block + 1, [], [], [], 0
        if ids:
            yield matrix()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))])
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, FORMAT).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The matrices of a token file folder, one row each."""
    return spark.read.schema(FORMAT).parquet(path)


def token_spans(files: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is taken
    over the ids read back from the planes, as little-endian unsigned 32-bit.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = WaveletMatrix(int(ends[-1]), row["planes"], row["ones"]).to_array()
                starts = ends - row["lengths"]
                yield pa.record_batch([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array([row["block"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["lengths"], pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                    ["part", "block", "doc_id", "offset", "n_tokens", "ids_crc32"])

    sizes = files.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = W.orderBy("part", "block").rowsBetween(W.unboundedPreceding, -1)
    bases = sizes.select("part", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    spans = files.mapInArrow(run, "part int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return spans.join(bases, ["part", "block"]).select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then report every document's span from the files."""
    path = f"{new_run_dir(spark, 'token-files')}/documents"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_spans(read_token_files(spark, path))
