"""Toxicity scores from a sparse logistic regression over hashed word features.

A text is the set of its words, their stems, pairs of adjacent words and pairs
with one word between them (skip-grams), each hashed to a bucket.  The weights
are learned online by FTRL-proximal: every bucket has its own learning rate, and
an L1 penalty keeps buckets without evidence at exactly zero, so that few weights
remain to be sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.llm.documents import stored
from eventrail.llm.language import held_out

BUCKETS = 1 << 20
# Letters that make a word's stem.
STEM = 4
# The bounded training sample: texts, and bytes of each.
SAMPLE_TEXTS = 40_000
SAMPLE_BYTES = 20_000
EPOCHS = 3
THRESHOLD = 0.3
# Whole texts are read in pieces of so many bytes.
PIECE = 1 << 20

LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
# Odd multipliers for the places of a byte in its word.
PLACES = np.random.default_rng(13).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _buckets(codes: np.ndarray, kind: int) -> np.ndarray:
    """Codes of one kind of feature as buckets; bucket 0 is the base rate's."""
    mixed = (codes + np.uint64(kind)) * MIX
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    return (mixed >> np.uint64(32)).astype(np.int64) % (BUCKETS - 1) + 1


def _piece_features(data: np.ndarray) -> np.ndarray:
    inside = LETTERS[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64)
    letters = np.flatnonzero(inside)
    first = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, ends - starts)
    values = (data[letters].astype(np.uint64) + np.uint64(1)) * PLACES[place % len(PLACES)]
    words = np.add.reduceat(values, first)
    stems = np.add.reduceat(np.where(place < STEM, values, np.uint64(0)), first)
    return np.concatenate([
        _buckets(words, 1), _buckets(stems, 2), _buckets(words[:-1] * np.uint64(3) + words[1:], 3),
        _buckets(words[:-2] * np.uint64(5) + words[2:], 4)])


def features(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a whole text, piece by piece, with repeats (null or no word: none).

    Only texts beyond a piece lose the pairs across a cut; cuts fall between words.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    at = 0
    while at < len(data):
        end = min(len(data), at + PIECE)
        if end < len(data):
            gaps = np.flatnonzero(~LETTERS[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        yield _piece_features(data[at:end])
        at = end


def fit(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 8.0, l2: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over (distinct buckets, label) examples: the buckets with weight, and their weights.

    The base rate is a fixed part of every score, so words that all texts share
    need no weight and a text without telling words scores the base rate.
    """
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    toxic = sum(label for _, label in examples)
    base = np.log((toxic + 1) / (len(examples) - toxic + 1))

    def weights(at):
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for found, label in examples:
            w = weights(found)
            gradient = 1 / (1 + np.exp(-np.clip(base + w.sum(), -35, 35))) - label
            grown = n[found] + gradient * gradient
            z[found] += gradient - (np.sqrt(grown) - np.sqrt(n[found])) / alpha * w
            n[found] = grown
    used = np.flatnonzero(np.abs(z) > l1)
    return np.append(used, 0), np.append(weights(used), base)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          texts: int = SAMPLE_TEXTS, size: int = SAMPLE_BYTES) -> np.ndarray:
    """A weight per bucket, learned from the texts of about ``texts`` labels chosen by their id's hash.

    Of a longer text a window of ``size`` characters from anywhere in it is read.
    Documents without text, id or label teach nothing; equal rows teach once.
    Without any all weights are zero.  The labels are chosen before they meet the
    documents, so few enough are left to be broadcast and texts stay where they are.
    One task learns from the sample as it streams in.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = min(1.0, texts / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / F.lit(1_000_003.0) <= share).distinct()
    place = F.xxhash64("text")
    start = F.pmod(F.xxhash64(place), F.greatest(F.length("text") - size, F.lit(0)) + 1) + 1
    taught = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(F.broadcast(labels), "id")
    sample = taught.select(place.alias("place"), F.substring("text", start.cast("int"), F.lit(size)).alias("text"), "label")

    def extract(batches):
        for batch in batches:
            found = [np.unique(np.concatenate([np.zeros(0, np.int64), *features(t.as_py())])).astype("<i4").tobytes()
                     for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary()), batch.column(2)],
                                  ["place", "found", "label"])

    def learn(batches):
        examples, last = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row != last:
                    examples.append((np.frombuffer(row["found"], "<i4"), row["label"]))
                last = row
        used, weights = fit(examples)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(weights, pa.float64())], ["bucket", "weight"])

    found = stored(sample.mapInArrow(extract, "place long, found binary, label int"), "toxicity-sample")
    model = found.repartition(1).sortWithinPartitions("place", "label", "found").mapInArrow(
        learn, "bucket long, weight double").toPandas()
    weights = np.zeros(BUCKETS, np.float32)
    weights[model.bucket] = model.weight
    return weights


def score(text: str | None, weights: np.ndarray) -> float:
    """The chance from 0 to 1 that the whole text is toxic; a text without words has the base rate's."""
    found = [piece[weights[piece] != 0] for piece in features(text)]
    used = np.unique(np.concatenate([np.zeros(1, np.int64), *found]))
    return float(1 / (1 + np.exp(-np.clip(weights[used].sum(dtype=np.float64), -35, 35))))


def score_texts(docs: DataFrame, weights: np.ndarray, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, each whole text's chance of being toxic; a column of that name is replaced.

    Null and empty texts are scored as texts without words.  Repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scored(texts):
        return texts.map(lambda text: score(text, sent.value))

    return docs.withColumn(out, scored(F.col(f"`{text_col}`")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return score_texts(docs, train(docs, labels.where(~held_out(F.col("doc_id"))))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
