"""Permutations and distinct values against itertools and plain Python."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from eventrail.operators.expand import explode_permutations, too_long
from eventrail.plans import codes


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_word_permutations_equal_itertools(spark, request, data):
    d = request.getfixturevalue(data)
    words = {(r.word_id, r.word) for r in spark.read.parquet(f"{d}/code_words.parquet").collect()}
    expected = []
    for wid, w in words:
        if w is None or len(w) > 8:
            continue
        for rank, p in enumerate(itertools.permutations(range(len(w)))):
            expected.append((wid, rank, "".join(w[i] for i in p)))
    got = [(r.word_id, r.rank, r.permutation) for r in codes.word_permutations(spark, d).collect()]
    assert sorted(got) == sorted(expected)
    distinct = sorted(set((w, p) for w, _, p in expected))
    got_d = sorted((r.word_id, r.permutation) for r in codes.distinct_word_permutations(spark, d).collect())
    assert got_d == distinct


def test_permutation_counts_and_signatures(spark, odd):
    words = {(r.word_id, r.word) for r in spark.read.parquet(f"{odd}/code_words.parquet").collect()}
    got = {r.word_id: r for r in codes.permutation_counts(spark, odd).collect()}
    for wid, w in words:
        if w is None:
            continue
        r = got[wid]
        assert r.length == len(w)
        assert r.orderings == math.factorial(len(w))
        denom = math.prod(math.factorial(c) for c in Counter(w).values())
        assert r.distinct_orderings == math.factorial(len(w)) // denom
        assert r.within_max_len == (len(w) <= 8)
    groups = {}
    for wid, w in words:
        if w is not None:
            groups.setdefault("".join(sorted(w)), set()).add((wid, w))
    got_g = {r.signature: (r.words, r.ids) for r in codes.code_word_anagram_groups(spark, odd).collect()}
    assert got_g == {s: (len({w for _, w in m}), len({i for i, _ in m})) for s, m in groups.items()}


def test_small_words(spark):
    # Made-up words covering repeats, the empty word, an emoji and an overlong word.
    df = spark.createDataFrame([(1, "ABC"), (2, "AAB"), (3, ""), (4, "a😀"), (5, "abcdefghi"), (6, None)],
                               "word_id long, word string")
    rows = explode_permutations(df).orderBy("word_id", "rank").collect()
    by = {}
    for r in rows:
        by.setdefault(r.word_id, []).append(r.permutation)
    assert by[1] == ["ABC", "ACB", "BAC", "BCA", "CAB", "CBA"]
    assert by[2] == ["AAB", "ABA", "AAB", "ABA", "BAA", "BAA"]
    assert by[3] == [""]
    assert by[4] == ["a😀", "😀a"]
    assert 5 not in by and 6 not in by
    assert [(r.word_id, r.length) for r in too_long(df).collect()] == [(5, 9)]


def test_distinct_numbers(spark, odd):
    rows = spark.read.parquet(f"{odd}/number_lists.parquet").collect()
    got = {r.n for r in codes.distinct_numbers(spark, odd).collect()}
    assert got == {r.n for r in rows}
    got_l = {(r.list_name, r.n) for r in codes.distinct_numbers_per_list(spark, odd).collect()}
    assert got_l == {(r.list_name, r.n) for r in rows}


def test_permutation_ranks_and_tasks(spark):
    from pyspark.sql import functions as F

    # Made-up words; ranks follow itertools order, whatever the longest length allowed.
    df = spark.createDataFrame([("abcd",), ("ab",)], "word string")
    for max_len in (4, 8, 12):
        got = {(r.word, r.rank): r.permutation for r in explode_permutations(df, max_len=max_len).collect()}
        assert got == {(w, i): "".join(p) for w in ("abcd", "ab") for i, p in enumerate(itertools.permutations(w))}
    one = spark.createDataFrame([("abcdefgh",)], "word string")
    tasks = explode_permutations(one).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == math.factorial(8)
    assert max(r["count"] for r in tasks) <= math.factorial(8) / 4
