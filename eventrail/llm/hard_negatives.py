"""Hard negatives: rows of another label that score somewhat below an anchor's positives.

All rows are packed into an R-tree by sort-tile-recurse: Spark cuts them into
slabs by label and each slab into tiles by the first coordinate; each tile is then
sorted and cut the same way into leaves.  A leaf's bounding box limits every
coordinate, and so the inner product that its rows can have with an anchor.
Leaves are opened best first; those whose scores all lie outside the wanted
window, or strictly below the last of enough results, stay closed.  Every tile
gives its best rows, and the best of these are the exact result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventrail.llm.documents import stored
from eventrail.llm.vectors import common_length

TILE_ROWS = 8_192
LEAF_ROWS = 128
# Anchors that meet a tile in one task.
ANCHOR_ROWS = 512
# Scores of up to 8,192 components below this size are exact in double precision.
LARGEST = 1 << 20
NO_LIMIT = 1 << 60

TREE = "tile int, ids binary, labels binary, vectors binary, low binary, high binary"
FOUND = "anchor long, positive long, found long, score long"


def whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``v``, the vector's components in steps of 1 / ``scale``, rounded down.

    Left out are rows with a null id, label or vector, with a null, non-finite or
    enormous component, or of another length than most.  Of rows with one id, the
    first by label and vector is taken.
    """
    v = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), v.alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x).cast("double")))
    rows = rows.where(F.size("v") == common_length(rows, "v"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v")


def _bounds(value: Column, parts: int) -> Column:
    """Values that cut the rows into ``parts`` of about equal size."""
    if parts == 1:
        return F.array().cast("array<double>")
    return F.percentile_approx(value, [i / parts for i in range(1, parts)], 100_000)


def _leaves(labels: np.ndarray, vectors: np.ndarray):
    """Row numbers of each leaf: slices by label first, then by the widest coordinate left."""
    def cut(rows, values):
        leaves = -(-len(rows) // LEAF_ROWS)
        if leaves == 1:
            yield rows
            return
        ordered = rows[np.argsort(values[rows], kind="stable")]
        for part in np.array_split(ordered, int(np.ceil(np.sqrt(leaves)))):
            yield from cut(part, vectors[:, np.ptp(vectors[part], axis=0).argmax()])
    return cut(np.arange(len(labels)), labels)


def _pack(tile: pd.DataFrame) -> pd.DataFrame:
    tile = tile.sort_values("id")
    ids, labels = tile.id.to_numpy(np.int64), tile.label.to_numpy(np.int64)
    vectors = np.stack(tile.v.to_numpy()) if len(tile.v.iat[0]) else np.zeros((len(tile), 1))
    return pd.DataFrame([(tile.tile.iat[0], ids[at].tobytes(), labels[at].tobytes(), vectors[at].tobytes(),
                          vectors[at].min(0).tobytes(), vectors[at].max(0).tobytes())
                         for at in _leaves(labels, vectors)], columns=["tile", "ids", "labels", "vectors", "low", "high"])


def packed(rows: DataFrame) -> tuple[DataFrame, int]:
    """The tree's leaves with their boxes, and the number of tiles."""
    count = max(1, -(-rows.count() // TILE_ROWS))
    slabs = int(np.ceil(np.sqrt(count)))
    across = -(-count // slabs)
    # A fraction by the row's id puts equal values in an order, so that any number of them can be cut.
    part = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    place = F.col("label") + part
    head = F.coalesce(F.try_element_at("v", F.lit(1)), F.lit(0.0)) + part
    below = lambda bounds, value: F.size(F.filter(bounds, lambda b: b < value))
    cuts = rows.agg(_bounds(place, slabs)).first()[0] or []
    slabbed = rows.withColumn("slab", below(F.array(*map(F.lit, cuts)).cast("array<double>"), place))
    tiled = slabbed.join(slabbed.groupBy("slab").agg(_bounds(head, across).alias("cuts")), "slab")
    tiled = tiled.select("id", "label", "v", (F.col("slab") * across + below(F.col("cuts"), head)).alias("tile"))
    return stored(tiled.groupBy("tile").applyInPandas(_pack, TREE), "tree"), slabs * across


def best_first(low: np.ndarray, high: np.ndarray, scores, floor: int, ceiling: int, most: int) -> list[tuple[int, int]]:
    """The first ``most`` (-score, id) with a score from ``floor`` to ``ceiling``.

    ``low`` and ``high`` limit each leaf's scores; ``scores(leaf)`` opens a leaf and
    gives the scores and ids of its rows that qualify.
    """
    queue = [(-min(high[leaf], ceiling), leaf) for leaf in np.flatnonzero((high >= floor) & (low <= ceiling))]
    heapq.heapify(queue)
    found: list[tuple[int, int]] = []
    while queue:
        top, leaf = heapq.heappop(queue)
        if len(found) == most and top > found[-1][0]:
            break
        values, ids = scores(leaf)
        wanted = (values >= floor) & (values <= ceiling)
        if len(found) == most:
            wanted &= values >= -found[-1][0]
        if wanted.any():
            found = sorted([*found, *zip((-values[wanted]).astype(np.int64).tolist(), ids[wanted].tolist())])[:most]
    return found


def _search(same_label: bool, most: int):
    """Search one tile for a block of anchors."""
    def run(tree: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(tree) and len(anchors):
            read = lambda column, kind: [np.frombuffer(b, kind) for b in tree[column]]
            ids, labels, low, high = read("ids", np.int64), read("labels", np.int64), read("low", float), read("high", float)
            vectors = [v.reshape(len(i), -1) for v, i in zip(read("vectors", float), ids)]
            low, high = np.stack(low).T, np.stack(high).T
            for anchor in anchors.itertuples():
                a = np.asarray(anchor.v, float) if len(anchor.v) else np.zeros(1)
                up, down = np.maximum(a, 0), np.minimum(a, 0)
                opened: dict = {}

                def scores(leaf):
                    if leaf not in opened:
                        fits = (labels[leaf] == anchor.label) == same_label
                        fits &= ids[leaf] != anchor.anchor
                        opened[leaf] = vectors[leaf][fits] @ a, ids[leaf][fits]
                    return opened[leaf]

                for want in anchor.wants:
                    found = best_first(up @ low + down @ high, up @ high + down @ low, scores,
                                       want["floor"], want["ceiling"], most)
                    rows += [(anchor.anchor, want["positive"], i, -s) for s, i in found]
        return pd.DataFrame(rows, columns=["anchor", "positive", "found", "score"]).astype("int64")
    return run


def _best(tree: DataFrame, tiles: int, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """Per anchor and window, the first ``most`` rows over all tiles, with their ``rank``."""
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = tree.withColumn("block", every(blocks))
    right = anchors.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int")).withColumn("tile", every(tiles))
    found = left.groupBy("tile", "block").cogroup(right.groupBy("tile", "block")).applyInPandas(_search(same_label, most), FOUND)
    order = W.partitionBy("anchor", "positive").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within the window.

    ``is_anchor`` is a condition on ``id``.  A score is the inner product with the
    anchor of the vectors as ``whole_vectors`` gives them.  Positives are the
    anchor's first other rows of its label; a negative scores from ``percent[0]``
    to ``percent[1]`` percent of its positive.  Higher scores come first, then
    smaller ids.  Fewer rows than asked for are all returned; an anchor without
    positives, or a positive with a score below zero, has no rows.
    """
    usable = stored(whole_vectors(rows, id_col, label_col, vector_col, scale), "vectors")
    tree, tiles = packed(usable)
    anchors = usable.where(is_anchor).select(F.col("id").alias("anchor"), "label", "v")
    window = lambda positive, floor, ceiling: F.struct(
        positive.cast("long").alias("positive"), floor.cast("long").alias("floor"), ceiling.cast("long").alias("ceiling"))
    anywhere = F.array(window(F.lit(0), F.lit(-NO_LIMIT), F.lit(NO_LIMIT)))
    near = stored(_best(tree, tiles, anchors.withColumn("wants", anywhere), True, positives).select(
        "anchor", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    share = lambda p: F.col("positive_score") * p
    wants = near.groupBy("anchor").agg(F.collect_list(window(
        F.col("positive_id"), -F.floor(-share(percent[0]) / 100), F.floor(share(percent[1]) / 100))).alias("wants"))
    found = _best(tree, tiles, anchors.join(wants, "anchor"), False, negatives)
    return found.withColumnRenamed("positive", "positive_id").join(near, ["anchor", "positive_id"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
