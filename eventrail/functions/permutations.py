"""Permutations of the characters of a string, as Spark column expressions.

Characters are Unicode code points.  Everything is a built-in higher-order
function, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_points(word: Column) -> Column:
    """The code points of a string as an array of one-character strings."""
    return F.regexp_extract_all(word, F.lit("(?s)."), 0)


def char_length(word: Column) -> Column:
    return F.size(code_points(word))


def permutation_count(word: Column) -> Column:
    """n! for a word of n code points (1 for the empty word)."""
    return F.factorial(char_length(word)).cast("long")


def distinct_permutation_count(word: Column) -> Column:
    """n! divided by the product of the factorials of each code point's count."""
    chars = code_points(word)
    denom = F.aggregate(F.array_distinct(chars), F.lit(1).cast("long"),
                        lambda acc, c: acc * F.factorial(F.size(F.filter(chars, lambda x: x == c))))
    return (F.factorial(F.size(chars)) / denom).cast("long")


def signature(word: Column) -> Column:
    """The word's code points sorted by code point value and joined.

    UTF-8 byte order equals code point order, so the string sort is exact.
    """
    return F.array_join(F.array_sort(code_points(word)), "")
