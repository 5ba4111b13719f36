"""Near-duplicate embeddings by product quantisation over inverted lists.

Distinct vectors are filed under their nearest coarse centre, with the residual
kept as one code per subspace.  A vector visits every list that can hold a
neighbour within the bound, which the distance to the border between two
centres tells exactly; table look-ups of code distances, less the stored
rounding error of the code, rule out most pairs, and the rest are compared by
their exact cosine.  So no link is lost to the codes.

One set of centres serves tables up to a size.  Beyond it, vectors are cut into
several stretches with centres of their own, and a list is a combination of them:
lists multiply with every stretch, so they grow with the table while the centres
stay few.

Lists are long and a pair of lists meets only one way, so a vector is sent to few
places, in the precision it came in.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.llm.components import connected_components
from eventrail.llm.vectors import (common_length, kmeans, meet_in_blocks, seeded_sample, squared_distances, usable)
from eventrail.session import materialize

SAMPLE_ROWS = 8_192
# Rows of one grouping in a list, and of either side that meet in one task.
LIST_ROWS = 16_000
MOST_CENTRES = 512
SUBSPACES = 8
CODES = 64
VISITOR_CHUNK = 64
ROUTED_ROWS = 1_000
# Candidate pairs whose vectors are laid side by side at a time.
PAIRS = 1 << 16
SLACK = 1e-6


class Quantizer:
    """Coarse centres per stretch and a code book of residual parts per subspace, fitted on unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, most_centres: int = MOST_CENTRES):
        count = 1
        while most_centres ** count < lists and count < sample.shape[1]:
            count += 1
        self.stretches = np.array_split(np.arange(sample.shape[1]), count)
        each = next(n for n in range(1, lists + 1) if n ** count >= lists or n == most_centres)
        self.centres = [kmeans(sample[:, stretch], each) for stretch in self.stretches]
        self.gaps = []
        for centres in self.centres:
            gaps = np.sqrt(squared_distances(centres, centres))
            self.gaps.append(np.where(gaps > 0, gaps, np.inf))
        residuals = sample - np.concatenate([centres[squared_distances(sample[:, stretch], centres).argmin(1)]
                                             for stretch, centres in zip(self.stretches, self.centres)], 1)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [kmeans(residuals[:, part], CODES) for part in self.parts]

    def centre(self, number: int) -> np.ndarray:
        """The centre of a list."""
        found = []
        for centres in reversed(self.centres):
            number, at = divmod(number, len(centres))
            found.insert(0, centres[at])
        return np.concatenate(found)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes per subspace and the length of what they leave out."""
        codes = np.stack([squared_distances(residuals[:, part], book).argmin(1)
                          for part, book in zip(self.parts, self.books)], 1)
        return codes, np.linalg.norm(residuals - self.decode(codes), axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], 1)

    def visits(self, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of points, the lists that can hold a point within ``radius``, and whether it is their own.

        The squared distances to the borders add up over the stretches.
        """
        at, lists, own = np.arange(len(points)), np.zeros(len(points), np.int64), np.ones(len(points), bool)
        gone = np.zeros(len(points))
        for stretch, centres, gaps in zip(self.stretches, self.centres, self.gaps):
            away = squared_distances(points[:, stretch], centres)
            home = away.argmin(1)
            border = ((away - away[np.arange(len(points)), home][:, None]) / (2 * gaps[home])) ** 2
            border[np.arange(len(points)), home] = 0
            i, centre = np.nonzero(gone[:, None] + border[at] <= (radius + SLACK) ** 2)
            at, lists, own, gone = (at[i], lists[i] * len(centres) + centre, own[i] & (centre == home[at[i]]),
                                    gone[i] + border[at[i], centre])
        return at, lists, own

    def close(self, residuals: np.ndarray, codes: np.ndarray, errors: np.ndarray, radius: float) -> np.ndarray:
        """Pairs that the code distances, summed from tables, cannot rule out."""
        total = np.zeros((len(residuals), len(codes)))
        for k, (part, book) in enumerate(zip(self.parts, self.books)):
            total += squared_distances(residuals[:, part], book)[:, codes[:, k]]
        return np.sqrt(total) <= radius + errors + SLACK


def _smallest_linked(a: np.ndarray, b: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For nodes 0.. with links a-b, the smallest of ``nodes`` that each one reaches."""
    least = nodes.copy()
    while True:
        low, before = np.minimum(least[a], least[b]), least.copy()
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        if (least == before).all():
            return least


def _units(vectors) -> np.ndarray:
    """Vectors at length 1, as a matrix.

    Dividing by a power of two first is exact and keeps the squares of tiny or
    huge components in range.
    """
    found = np.stack(vectors).astype(np.float64)
    found /= 2.0 ** np.floor(np.log2(np.abs(found).max(1)))[:, None]
    return found / np.linalg.norm(found, axis=1)[:, None]


def linked_vectors(distinct: DataFrame, quantizer: Quantizer, cosine: float, block_rows: int = LIST_ROWS) -> DataFrame:
    """``node``, ``links`` (copies of linked vectors) and ``near`` (a node it reaches), in parts.

    ``distinct`` has ``node``, ``vector``, ``grouping`` and ``copies``; only rows of
    one grouping are compared.  The parts of a node's ``links`` are to be added up;
    the pairs (node, near) connect what is linked.
    """
    radius = float(np.sqrt(2 - 2 * cosine))
    model = distinct.sparkSession.sparkContext.broadcast(quantizer)
    kind = distinct.schema["vector"].dataType.simpleString()
    schema = f"grouping string, node long, copies long, vector {kind}, own long, lists array<long>"

    def route(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROUTED_ROWS):
                rows = batch.slice(start, ROUTED_ROWS)
                at, lists, home = model.value.visits(_units(rows.column("vector").to_pandas()), radius)
                own = np.zeros(rows.num_rows, np.int64)
                own[at[home]] = lists[home]
                # Two lists meet one way only; which one visits alternates, so that all get visitors.
                goes = home | (((lists + own[at]) % 2 == 1) == (own[at] < lists))
                order = np.argsort(at[goes], kind="stable")
                ends = np.cumsum(np.bincount(at[goes], minlength=rows.num_rows))
                visited = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                   pa.array(lists[goes][order], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("grouping", "node", "copies", "vector")), pa.array(own), visited],
                    names=["grouping", "node", "copies", "vector", "own", "lists"])

    def compare(members: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(visitors):
            return pd.DataFrame({"node": [], "links": [], "near": []})
        held, came = _units(members["vector"]), _units(visitors["vector"])
        ids, own = members["node"].to_numpy(), visitors["node"].to_numpy()
        copies, brought = members["copies"].to_numpy(), visitors["copies"].to_numpy()
        number = int(members["list"].iloc[0])
        guest = visitors["own"].to_numpy() != number
        centre = model.value.centre(number)
        codes, errors = model.value.encode(held - centre)
        both = np.concatenate([own, ids])
        links, group = np.zeros(len(both), np.int64), np.arange(len(both))
        for at in range(0, len(came), VISITOR_CHUNK):
            chunk = came[at:at + VISITOR_CHUNK]
            i, j = np.nonzero(model.value.close(chunk - centre, codes, errors, radius))
            for start in range(0, len(i), PAIRS):
                a, b = i[start:start + PAIRS], j[start:start + PAIRS]
                linked = (np.einsum("ij,ij->i", chunk[a], held[b]) >= cosine) & (own[at + a] != ids[b])
                a, b = at + a[linked], b[linked]
                np.add.at(links, a, copies[b])
                # Rows of this list visit it too and count for themselves.
                np.add.at(links, len(own) + b[guest[a]], brought[a[guest[a]]])
                a, b = group[a], group[len(own) + b]
                if (a != b).any():
                    group = _smallest_linked(a[a != b], b[a != b], np.arange(len(both)))[group]
        least = both.copy()
        np.minimum.at(least, group, both)
        near = least[group]
        told = (links > 0) | (near != both)
        return pd.DataFrame({"node": both[told], "links": links[told], "near": near[told]})

    routed = materialize(distinct.select("node", "vector", "grouping", "copies").mapInArrow(route, schema))
    members, visitors = meet_in_blocks(routed.withColumnRenamed("own", "list").drop("lists"),
                                       routed.withColumn("list", F.explode("lists")).drop("lists"),
                                       ["grouping", "list"], "node", block_rows)
    return members.cogroup(visitors).applyInPandas(compare, "node long, links long, near long")


def near_duplicate_vectors(rows: DataFrame, id_col: str, vector_col: str, group_col: str,
                           cosine: float = 0.98, list_rows: int = LIST_ROWS,
                           most_centres: int = MOST_CENTRES) -> DataFrame:
    """``id``, ``n_links`` and ``component`` (smallest id reached) of every row.

    Rows of equal, non-null ``group_col`` link at ``cosine`` or above.  Vectors that
    are null, zero, hold null or non-finite components, or differ in length from
    most others link with nothing.  Equal vectors are compared once and counted
    as often as they occur; a repeated id counts as another row.
    """
    kind = rows.schema[vector_col].dataType.simpleString()
    rows = rows.select(F.col(id_col).alias("id"),
                       F.col(vector_col).cast(kind if kind == "array<float>" else "array<double>").alias("vector"),
                       F.col(group_col).cast("string").alias("grouping"))
    valid = rows.where(usable(F.col("vector")) & F.col("grouping").isNotNull())
    length = common_length(valid, "vector")
    node = F.when(usable(F.col("vector")) & F.col("grouping").isNotNull() & (F.size("vector") == length),
                  F.xxhash64("grouping", F.transform("vector", lambda x: x + F.lit(0.0))))
    rows = rows.withColumn("node", node)
    distinct = materialize(
        rows.where("node IS NOT NULL").groupBy("node", "grouping", "vector").agg(
            F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
        .select("node", "grouping", "copies", "first", "vector"))
    sizes = distinct.groupBy("grouping").count().agg(F.sum("count").alias("total"), F.max("count").alias("most")).first()
    total = sizes.total or 0
    alone = rows.where("node IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    if not total:
        return alone
    sample = seeded_sample(distinct, "node", "vector", total, SAMPLE_ROWS)
    if not len(sample):
        sample = np.array([r.vector for r in distinct.limit(SAMPLE_ROWS).collect()])
    quantizer = Quantizer(_units(sample), -(-sizes.most // list_rows), most_centres)
    linked = materialize(linked_vectors(distinct, quantizer, cosine, list_rows))
    roots = connected_components(linked.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (distinct.drop("vector").join(counts, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node"))
               .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    names = grouped.groupBy("root").agg(F.min("first").alias("component"))
    found = grouped.join(names, "root").select("node", "n_links", "component")
    return rows.where("node IS NOT NULL").select("id", "node").join(found, "node").drop("node").union(alone)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and duplicate group of every embedding among those of its label."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return near_duplicate_vectors(rows, "vec_id", "embedding", "label").select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
