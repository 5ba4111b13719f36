"""The prefix trie, hard negatives and toxicity against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventrail.llm import hard_negatives as negatives
from eventrail.llm import prefix_trie as trie
from eventrail.llm import toxicity

TURNS = "conv long, pos int, role string, text string, depth int, words string"


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> Counter:
    nodes = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    below = lambda top: [n for n in nodes if n[:len(top)] == top]
    children = lambda top: [n for n in below(top) if len(n) == len(top) + 1]
    found = Counter()
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(node))
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n)
        found[(min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children(node)),
               sum(not children(n) for n in below(node)), saved, hashlib.sha256(ends.encode()).hexdigest())] += 1
    return found


@pytest.mark.parametrize("cells", [64, trie.MOST_CELLS])
def test_trie_equals_plain_version(spark, monkeypatch, cells):
    """Also with so few cells that most digests collide in the sketch."""
    monkeypatch.setattr(trie, "MOST_CELLS", cells)
    pick = random.Random(4)
    turn = lambda: (pick.choice(["user", ""]), pick.choice(["hello there", "", "go on", "a b  c"]))
    convs = {c: [turn() for _ in range(pick.randrange(5))] for c in range(-3, 150)}
    convs[70_000] = convs[200_000] = [("user", "long " * 500)] * 40
    rows = [(c, i + 1, role or None, text or None, 7, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    every = spark.createDataFrame([(c,) for c in [*convs, None]], "conv long")
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), every)
    assert Counter(map(tuple, found.collect())) == plain_trie(convs)


def test_trie_without_conversations_is_empty(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv long")).count() == 0


def plain_negatives(ids, labels, vectors, every, low, high):
    found = set()
    whole = np.floor(256 * vectors).astype(int)
    for i in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and low * scores[p] <= 100 * scores[j] <= high * scores[p]]
            found |= {(int(ids[i]), int(ids[p]), k + 1, int(ids[j]), int(scores[p]), int(scores[j]))
                      for k, j in enumerate(fits[:10])}
    return found


def test_negatives_equal_brute_force_over_many_tiles(spark, monkeypatch):
    for name, size in {"TILE_ROWS": 60, "LEAF_ROWS": 8, "ANCHOR_ROWS": 5}.items():
        monkeypatch.setattr(negatives, name, size)
    rng = np.random.default_rng(2)
    ids, labels = np.arange(600), rng.integers(0, 4, 600)
    vectors = rng.normal(size=(4, 8))[labels] * 0.3 + rng.normal(size=(600, 8)) * 0.2
    vectors[100:300], labels[100:280] = vectors[100], 2  # a third of the rows are copies
    rows = [(int(i), int(c), v.tolist(), "x") for i, c, v in zip(ids, labels, vectors)]
    odd = [(700, None, [0.1] * 8, "x"), (800, 1, None, "x"), (900, 1, [None] * 8, "x"), (1000, 1, [float("nan")] * 8, "x"),
           (1100, 1, [0.1], "x"), (None, 1, [0.1] * 8, "x"), rows[5], rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, tile string")
    found = negatives.hard_negatives(table, F.col("id") % 20 == 0)
    assert set(map(tuple, found.collect())) == plain_negatives(ids, labels, vectors, 20, 30, 90)
    assert negatives.hard_negatives(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_closed_leaves_hold_no_result():
    """Best-first search opens few leaves, and finds what a full scan finds."""
    rng = np.random.default_rng(5)
    scores = [np.sort(rng.integers(100 * leaf, 100 * leaf + 150, 20)) for leaf in range(30)]
    opened = []

    def read(leaf):
        opened.append(leaf)
        return scores[leaf], np.arange(20) + 20 * leaf

    low, high = np.array([s.min() for s in scores]), np.array([s.max() for s in scores])
    found = negatives.best_first(low, high, read, 500, 2000, 10)
    every = sorted((-int(s), i) for i, s in enumerate(np.concatenate(scores)) if 500 <= s <= 2000)
    assert found == every[:10] and len(opened) < 5


def test_toxic_texts_are_found_and_clean_ones_left_alone(spark):
    pick = random.Random(1)
    words = [f"{a}{b}" for a in "brakelomitunesigodu" for b in ("na", "ter", "lis", "mo", "ske")]

    def text(toxic, size):
        found = pick.choices(words, k=size)
        if toxic:
            found[pick.randrange(size)] = pick.choice(["Vrumpel", "ZOGWART", "krantig!"])  # made-up insults
        return " ".join(found)

    rows = [(text(i % 5 == 0, 60), int(i % 5 == 0), "x") for i in range(1500)]
    taught = [(i, *row) for i, row in enumerate([*rows[:1200], (None, 1, "x"), ("no label", None, "x")])]
    docs = spark.createDataFrame([*taught, taught[0], (None, *rows[0])], "doc_id long, text string, toxic int, label string")
    weights = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert np.count_nonzero(weights) < 200
    late = text(False, 300_000) + " vrumpel"
    tested = spark.createDataFrame([*rows[1200:], (late, 1, "x"), (None, 0, "x"), ("", 0, "x")], "text string, toxic int, score string")
    found = toxicity.score_texts(tested, weights).collect()
    right = [(r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in found]
    assert len(found) == 303 and all(0 <= r.score <= 1 for r in found)
    assert sum(right) >= 300 and all(right[-3:])


def test_toxicity_learns_nothing_from_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    weights = toxicity.train(empty, empty)
    assert not weights.any() and toxicity.score_texts(empty, weights).count() == 0
