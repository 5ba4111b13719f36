"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

Fingerprints within d bits of each other differ by at most d // s bits in one of
s segments.  In each segment the anchors are the words of a covering code: every
value lies within one bit of an anchor (its home), so a value within t bits of
it lies within 1 + t bits of that same anchor.  Each fingerprint is filed at its
home and copied to every anchor in that reach; comparing homes with copies at
each anchor finds every pair within the distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.llm.components import connected_components
from eventrail.llm.documents import identity, take_copies
from eventrail.session import materialize

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK = 1 << 15


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit SimHash over shingles of ``words`` words, repeats included.

    Words stand between ASCII white space, A-Z in lower case.  A shorter text is
    one shingle; a text without words, or null, has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = max(1, len(found) - words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, shingles, BLOCK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(found[i:i + words]), HASH_SEED)
             for i in range(at, min(at + BLOCK, shingles))), np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``doc``, ``body`` (see ``identity``) and ``fingerprint`` (64 bits as a signed long) of every row."""
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(3)], np.uint64)
            yield pa.record_batch([*batch.columns[:3], pa.array(values.view(np.int64))], ["id", "doc", "body", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), *identity(id_col, text_col), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"id {kind}, doc long, body long, fingerprint long")


def segment_code(width: int, reach: int) -> tuple[list[int], list[list[int]], list[int]]:
    """A radius-1 covering code of ``width``-bit values: checks, moves to anchors, moves home.

    The low 15 bits (7 or 3 in narrow segments) hold a Hamming code, the others
    are free.  A value's syndrome is the parities of its bits under the check
    masks; for each syndrome the lists hold the bit patterns that, flipped, lead
    to all anchors within ``reach`` bits and to the nearest one.
    """
    checks = next(r for r in (4, 3, 2) if (1 << r) - 1 <= width)
    coded = (1 << checks) - 1
    masks = [sum(1 << (p - 1) for p in range(1, coded + 1) if p >> k & 1) for k in range(checks)]
    moves: list[list[int]] = [[] for _ in range(coded + 1)]
    for weight in range(reach + 1):
        for places in combinations(range(width), weight):
            syndrome = 0
            for p in places:
                syndrome ^= p + 1 if p < coded else 0
            moves[syndrome].append(sum(1 << p for p in places))
    return masks, moves, [found[0] for found in moves]


def _anchors(segment: int, value: Column, moves: Column) -> Column:
    return F.transform(moves, lambda move: F.struct(
        F.lit(segment).alias("segment"), value.bitwiseXOR(move).alias("anchor")))


def linked_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints at most ``distance`` bits apart.

    ``distinct`` has one row per value in ``fingerprint``.  Each pair is returned
    once for every anchor where it meets.
    """
    segments = distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    homes, copies = [], []
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        masks, moves, home = segment_code(high - low, 1 + distance // segments)
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        syndrome = sum((F.bit_count(value.bitwiseAND(F.lit(m))) % 2 * (1 << i) for i, m in enumerate(masks)), F.lit(0))
        homes.append(F.struct(F.lit(k).alias("segment"), value.bitwiseXOR(
            F.element_at(F.array(*[F.lit(m).cast("long") for m in home]), (syndrome + 1).cast("int"))).alias("anchor")))
        reached = F.element_at(F.array(*[F.array(*[F.lit(m).cast("long") for m in found]) for found in moves]),
                               (syndrome + 1).cast("int"))
        copies.append(_anchors(k, value, reached))
    left = distinct.select(F.col("fingerprint").alias("a"), F.inline(F.array(*homes)))
    right = distinct.select(F.col("fingerprint").alias("b"), F.inline(F.concat(*copies)))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return left.join(right, (left.segment == right.segment) & (left.anchor == right.anchor) & near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``id``, ``doc``, ``body``, ``fingerprint``, ``root`` and ``component`` of every row.

    ``root`` names the group, ``component`` is the smallest id in it.  Rows with equal fingerprints are linked, so
    are all texts without words; a null id takes part but never names a group
    that has other ids.  An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(grouped.join(names, "root").select("fingerprint", "root", "component"), "fingerprint").select(
        "id", "doc", "body", "fingerprint", "root", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group: that of the smallest id."""
    groups = near_duplicate_groups(docs, id_col, text_col, words, distance)
    chosen = groups.groupBy("root").agg(F.min(F.struct("doc", "body")).alias("first")).select(
        "first.*", F.lit(1).alias("copies"))
    return take_copies(docs, chosen, id_col, text_col)


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
