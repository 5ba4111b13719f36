"""Approximate nearest neighbours with learned partitions.

The nearest-neighbour graph of a bounded sample is cut into balanced parts that
keep neighbours together.  A small classifier learns which part a vector's
neighbours lie in; it files every vector under its most probable part and sends
each query to the several most probable ones.  Parts that are still large are cut
again in the same way, so their size doesn't grow with the table.  In the parts a
query reaches, exact distances rerank all candidates.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventrail.llm.vectors import common_length, meet_in_blocks, squared_distances, usable
from eventrail.session import materialize

SAMPLE_ROWS = 8_192
PART_ROWS = 1_000
# Parts that one cut makes at most, and how far beyond PART_ROWS a part may grow before it is cut again.
MOST_PARTS = 256
UNEVEN = 4
GRAPH_NEIGHBOURS = 10
HIDDEN = 128
# A query visits parts until their probabilities add up to this.
COVER = 0.98


def neighbour_graph(points: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """Indices of each point's ``k`` nearest others."""
    k = min(k, len(points) - 1)
    found = []
    for at in range(0, len(points), 256):
        away = squared_distances(points[at:at + 256], points)
        away[np.arange(len(away)), at + np.arange(len(away))] = np.inf
        found.append(np.argpartition(away, k - 1, axis=1)[:, :k].copy() if k else np.empty((len(away), 0), int))
    return np.concatenate(found)


def balanced_parts(points: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Cut the graph into parts of near equal size with few links between them.

    Points start at their nearest seed with room; then each moves to the part that
    holds most of its neighbours, strongest wish first, while that part has room.
    """
    room = -(-len(points) * 21 // (parts * 20))
    seeds = points[np.random.default_rng(seed).permutation(len(points))[:parts]]
    wishes = -squared_distances(points, seeds)
    part = np.full(len(points), -1)
    for turn in range(rounds):
        if turn:
            wishes = np.zeros((len(points), parts))
            np.add.at(wishes, (np.repeat(np.arange(len(points)), graph.shape[1]), part[graph].ravel()), 1)
            np.add.at(wishes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
            wishes[np.arange(len(points)), part] += 0.5
        left, moved = np.full(parts, room), np.empty_like(part)
        liked = np.argsort(-wishes, axis=1, kind="stable")
        for i in np.argsort(-wishes.max(1), kind="stable"):
            moved[i] = next(p for p in liked[i] if left[p])
            left[moved[i]] -= 1
        if (moved == part).all():
            break
        part = moved
    return part


class Router:
    """A one-layer network from vectors to part probabilities."""

    def __init__(self, points: np.ndarray, targets: np.ndarray, rounds: int = 30, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.shift, self.scale = points.mean(0), points.std() or 1.0
        sizes = (points.shape[1], HIDDEN, targets.shape[1])
        self.layers = [(rng.normal(0, np.sqrt(2 / a), (a, b)), np.zeros(b)) for a, b in zip(sizes, sizes[1:])]
        flat = [w for layer in self.layers for w in layer]
        means, squares, step = [0 * w for w in flat], [0 * w for w in flat], 0
        inputs = (points - self.shift) / self.scale
        for _ in range(rounds):
            for batch in np.array_split(rng.permutation(len(points)), -(-len(points) // 256)):
                x, step = inputs[batch], step + 1
                hidden = np.maximum(x @ flat[0] + flat[1], 0)
                error = (self._softmax(hidden @ flat[2] + flat[3]) - targets[batch]) / len(batch)
                back = error @ flat[2].T * (hidden > 0)
                for k, slope in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                    means[k] = 0.9 * means[k] + 0.1 * slope
                    squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
                    flat[k] -= 0.003 * (means[k] / (1 - 0.9 ** step)) / (np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """The probability of every part for each point."""
        (a, b), (c, d) = self.layers
        return self._softmax(np.maximum((points - self.shift) / self.scale @ a + b, 0) @ c + d)


def fit_router(sample: np.ndarray, parts: int) -> Router:
    """Learn to predict the parts of a vector's neighbours, its own included."""
    graph = neighbour_graph(sample)
    part = balanced_parts(sample, graph, parts)
    targets = np.zeros((len(sample), parts))
    around = np.concatenate([part[:, None], part[graph]], 1)
    np.add.at(targets, (np.repeat(np.arange(len(sample)), around.shape[1]), around.ravel()), 1 / around.shape[1])
    return Router(sample, targets)


def _nearest(held: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the places and exact distances of the ``k`` nearest, and of any tied with them."""
    rough, found = squared_distances(queries, held), []
    margin = 1e-9 * ((queries ** 2).sum(1) + (held ** 2).sum(1).max())
    for query, away, slack in zip(queries, rough, margin):
        limit = np.partition(away, k - 1)[k - 1] + slack if k < len(away) else np.inf
        near = np.nonzero(away <= limit)[0]
        found.append((near, np.sqrt(((held[near] - query) ** 2).sum(1))))
    return found


def _routers(members: DataFrame, limit: int, part_rows: int, most_parts: int) -> DataFrame:
    """``part``, ``rows`` and a ``model`` fitted on a bounded sample, for each part of over ``limit`` rows."""
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("node")
        rows = int(sample["rows"].iloc[0])
        parts = min(most_parts, -(-rows // part_rows), max(1, len(sample) // 16))
        found = [pickle.dumps(fit_router(np.stack(sample["vector"]), parts))] if parts > 1 else []
        return pd.DataFrame({"part": sample["part"].iloc[:len(found)], "rows": rows, "model": found})

    large = members.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > limit)
    share = F.pmod(F.xxhash64(F.lit(3), "node"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return (members.select("part", "node", "vector").join(large, "part").where(share < SAMPLE_ROWS / F.col("rows"))
            .groupBy("part").applyInPandas(fit, "part long, rows long, model binary"))


def _cut(rows: DataFrame, routers: DataFrame, cover: float) -> DataFrame:
    """``rows`` with each cut part replaced by its new parts: the most probable, and more up to ``cover``."""
    names = rows.columns

    def route(held: pd.DataFrame, router: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(router):
            return held[names].iloc[:0].assign(child=0)
        chance = pickle.loads(router["model"].iloc[0])(np.stack(held["vector"]))
        order = np.argsort(-chance, axis=1, kind="stable")
        sums = np.cumsum(np.take_along_axis(chance, order, 1), 1)
        at, nth = np.nonzero(np.hstack([np.ones((len(held), 1), bool), sums[:, :-1] < cover]))
        return held[names].iloc[at].assign(child=order[at, nth])

    models = routers.select("part", "model", F.col("part").alias("node"))
    left, right = meet_in_blocks(rows, models, ["part"], "node")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    cut = left.cogroup(right).applyInPandas(route, f"{schema}, child int")
    return materialize(rows.join(routers.select("part"), "part", "left_anti").select(*names).union(
        cut.withColumn("part", F.xxhash64("part", "child")).select(*names)))


def nearest_neighbours(rows: DataFrame, is_query, id_col: str, vector_col: str, k: int = 10,
                       cover: float = COVER, part_rows: int = PART_ROWS, most_parts: int = MOST_PARTS) -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id``, ``rank``, ``id``, ``score``.

    Queries are the rows where the condition ``is_query`` holds; candidates are all
    rows but those with the query's own id.  ``score`` is the Euclidean distance
    in double precision, ties go to the smaller id.  Null, zero and non-finite
    vectors, null ids and vectors of another length than most take no part.
    Equal vectors are filed once, with the ids that can rank.
    """
    rows = rows.withColumn("_asks", F.coalesce(is_query, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(
            F.col(vector_col).cast("array<double>"), lambda x: x + F.lit(0.0)).alias("vector"), "_asks")
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    length = common_length(rows, "vector")
    rows = materialize(rows.where(F.size("vector") == length).distinct().withColumn("node", F.xxhash64("vector")))
    # Of equal vectors only the k + 1 smallest ids can appear in an answer.
    ranked = rows.withColumn("_r", F.row_number().over(W.partitionBy("node").orderBy("id"))).where(F.col("_r") <= k + 1)
    whole = F.lit(0).cast("long").alias("part")
    members = materialize(ranked.groupBy("node", "vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
                          .select("*", whole))
    def compare(members: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(visitors):
            return pd.DataFrame({"query": [], "score": [], "ids": []})
        found = _nearest(np.stack(members["vector"]), np.stack(visitors["vector"]), k + 1)
        ids = members["ids"].to_numpy()
        return pd.DataFrame({"query": np.repeat(visitors["node"].to_numpy(), [len(near) for near, _ in found]),
                             "score": np.concatenate([score for _, score in found]),
                             "ids": np.concatenate([ids[near] for near, _ in found])})

    asking = rows.where("_asks")
    visitors = materialize(asking.select("node", "vector", whole).distinct())
    limit, largest = part_rows, None
    while True:
        routers = materialize(_routers(members, limit, part_rows, most_parts))
        left = routers.agg(F.max("rows")).first()[0]
        if left is None or left == largest:  # nothing is too large, or cutting no longer helps
            break
        members, visitors = _cut(members, routers, 0.0), _cut(visitors, routers, cover)
        limit, largest = UNEVEN * part_rows, left
    left, right = meet_in_blocks(members, visitors, ["part"], "node")
    scored = left.cogroup(right).applyInPandas(compare, "query long, score double, ids array<long>")
    first = F.row_number().over(W.partitionBy("query").orderBy("score", "id"))
    short = (scored.select("query", "score", F.explode("ids").alias("id")).withColumn("_r", first)
             .where(F.col("_r") <= k + 1).drop("_r"))
    answers = (asking.select(F.col("id").alias("query_id"), "node").join(short, F.col("node") == F.col("query"))
               .where("id <> query_id"))
    rank = F.row_number().over(W.partitionBy("query_id", "node").orderBy("score", "id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(rows, F.col("vec_id") % 100 == 0, "vec_id", "embedding").select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
