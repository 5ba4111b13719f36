"""A trie of conversations by their shared first turns.

Every turn row carries a digest of all turns up to it, so equal prefixes have
equal digests.  Most prefixes belong to one conversation only.  A count-min
sketch finds them without bringing them together: if any of a digest's cells
counts one, no other conversation has it.  Such tails are finished where they
lie; only prefixes that may be shared, and the first turn of each tail, are
shuffled to be grouped exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventrail.llm.documents import stored

# Cells per sketch row: a multiple of the prefixes, up to a bound (16 MB of bits for both rows).
CELLS_PER_PREFIX = 16
MOST_CELLS = 1 << 26
# Conversation ids that are joined into one text before hashing.
ID_SPAN_BITS = 16
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "a", "b"]


def _cells(cells: int) -> tuple[Column, Column]:
    """A digest's cells in the two rows of the sketch."""
    return F.pmod("a", F.lit(cells)), F.pmod("b", F.lit(cells)) + cells


def repeated_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """The sketch as one bit per cell, set if it counts more than one."""
    counts = prefixes.select(F.explode(F.array(*_cells(cells))).alias("cell")).groupBy("cell").count()
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    words = counts.where("count > 1").groupBy(F.expr("shiftright(cell, 6)").alias("at")).agg(F.bit_or(bit).alias("bits"))
    found = words.toPandas()
    sketch = np.zeros(2 * cells // 64, np.int64)
    sketch[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return sketch.view(np.uint64)


def _may_be_shared(sketch, cells: int):
    """A column function: whether the count-min estimate of a digest is more than one."""
    @F.pandas_udf("boolean")
    def test(a: pd.Series, b: pd.Series) -> pd.Series:
        def hit(digest, row):
            cell = digest.to_numpy(np.int64) % cells + row * cells
            return sketch.value[cell >> 6] >> (cell & 63).astype(np.uint64) & np.uint64(1) == 1
        return pd.Series(hit(a, 0) & hit(b, 1))
    return test


def _ends(ended: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the conversations ending there: ids ascending, joined by commas.

    Ids are joined in spans first; each node's spans are then hashed as they stream by.
    """
    span = F.expr(f"shiftright(conv, {ID_SPAN_BITS})")
    texts = ended.groupBy(*NODE, span.alias("span")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                here = tuple(row[c] for c in NODE)
                if here != node:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = here, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(row["ids"].encode())
            yield _ended_batch(done)
        if node is not None:
            yield _ended_batch([(*node, digest.hexdigest())])

    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "span").mapInArrow(
        run, "depth int, a long, b long, ends string")


def _ended_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), (), ()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.string()))],
                           [*NODE, "ends"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without any.

    ``turns`` holds ``conv`` (long), ``pos`` (int, from 1 without gaps, each once
    in its conversation), ``role`` and ``text``; null role or text counts as
    empty.  ``conversations`` holds every ``conv`` once, also those without turns.
    Other columns are ignored, rows with a null ``conv`` too.  Without
    conversations there is no root.

    Returns ``conv_id`` (smallest conversation of the node), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (words of shared turns in the subtree that
    would be stored once instead of once per conversation) and ``ends_sha256``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv IS NOT NULL").select(
        F.col("conv").cast("long").alias("conv"), F.col("pos").cast("int").alias("depth"),
        F.xxhash64("pos", role, text).alias("x"), F.xxhash64(text, role, F.lit(29), "pos").alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = W.partitionBy("conv").orderBy("depth")
    upto, before = (order.rowsBetween(W.unboundedPreceding, end) for end in (0, -1))
    xor = lambda name, window: F.coalesce(F.bit_xor(name).over(window), F.lit(0))
    prefixes = stored(hashed.select(
        "conv", "depth", xor("x", upto).alias("a"), xor("y", upto).alias("b"), xor("x", before).alias("up_a"),
        xor("y", before).alias("up_b"), "words", F.lead("depth").over(order).isNull().alias("last")), "prefixes")

    total = prefixes.count()
    cells = min(MOST_CELLS, 1 << max(6, (CELLS_PER_PREFIX * total).bit_length()))
    sketch = turns.sparkSession.sparkContext.broadcast(repeated_cells(prefixes, cells))
    shared = _may_be_shared(sketch, cells)
    tested = prefixes.withColumn("shared", shared("a", "b")).withColumn(
        "under_shared", (F.col("depth") == 1) | shared("up_a", "up_b"))
    tested = stored(tested, "tested")
    tails = tested.where("NOT shared AND NOT under_shared").select(
        F.col("conv").alias("conv_id"), "depth", F.col("conv").alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"), F.sha2(F.when(F.col("last"), F.col("conv").cast("string")).otherwise(""), 256)
        .alias("ends_sha256"))

    convs = conversations.where("conv IS NOT NULL").select(F.col("conv").cast("long").alias("conv"))
    with_turns = prefixes.where("depth = 1").select("conv", F.lit(True).alias("turned"))
    roots = convs.join(with_turns, "conv", "left").select(
        "conv", F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "up_a", "up_b", "words")],
        F.col("turned").isNull().alias("last"))
    open_rows = stored(tested.where("shared OR under_shared").drop("shared", "under_shared").unionByName(roots), "open")
    nodes = open_rows.groupBy(*NODE, "up_a", "up_b", "words").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("first"), F.min("last").alias("all_end"))
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).count()
    # A node of one conversation may go on in a finished tail.
    only = F.when(F.col("all_end"), 0).otherwise(1)
    nodes = stored(nodes.join(children, NODE, "left").withColumn(
        "n_children", F.when(F.col("n_convs") == 1, only).otherwise(F.coalesce("count", F.lit(0)))).drop("count"), "tree")

    # What a subtree holds is summed over conversations: each node's own share, and each
    # leaf, is counted by the smallest conversation in it.
    own = open_rows.select("conv", *NODE).join(nodes.select(*NODE, "n_convs", "first", "n_children", "words"), NODE)
    mine = F.col("first") == F.col("conv")
    deepest = W.partitionBy("conv").orderBy(F.desc("depth"))
    leaf = mine & ((F.col("n_convs") == 1) | (F.col("n_children") == 0))
    sums = own.select(
        *NODE, F.first(leaf).over(deepest).cast("long").alias("leaves"),
        F.sum(F.when(mine, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)).over(
            deepest.rowsBetween(W.unboundedPreceding, 0)).alias("saved"))
    sums = sums.where("leaves > 0 OR saved > 0").groupBy(*NODE).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("first").alias("parent_conv_id"))
    tree = (nodes.join(sums, NODE, "left").join(_ends(open_rows.where("last")), NODE, "left")
            .join(parents, ["depth", "up_a", "up_b"], "left"))
    # Without a parent here, a node hangs on its own conversation's finished tail.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "first")).alias("parent_conv_id")
    tree = tree.select(F.col("first").alias("conv_id"), "depth", parent, "n_convs", "n_children", "n_leaves",
                       "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return tree.unionByName(tails).select(*[F.col(c).cast("long").alias(c) for c in tree.columns[:-1]], "ends_sha256")
