"""Jobs over code words and integer readings: permutations, anagrams, distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.functions.permutations import (char_length, distinct_permutation_count,
                                              permutation_count, signature)
from eventrail.operators.expand import distinct_values, explode_permutations, too_long
from eventrail.session import new_run_dir
from eventrail.sources.sinks import write_table
from eventrail.sources.topics import read_table

MAX_LEN = 8


def _words(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "code_words").select("word_id", "word").distinct()


def permutation_counts(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    """Per word: code points, orderings and distinct orderings, and whether it may be expanded."""
    w = _words(spark, data_dir).where(F.col("word").isNotNull())
    return w.select("word_id", "word", char_length(F.col("word")).alias("length"),
                    permutation_count(F.col("word")).alias("orderings"),
                    distinct_permutation_count(F.col("word")).alias("distinct_orderings"),
                    (char_length(F.col("word")) <= max_len).alias("within_max_len"))


def word_permutations(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    """Every arrangement of each code word's characters, with its lexicographic rank.

    Words longer than ``max_len`` are written aside with their length to the
    run folder's ``too_long`` table, since their expansion would be too large.
    """
    words = _words(spark, data_dir)
    write_table(too_long(words, "word", max_len).select("word_id", "word", "length"),
                new_run_dir(spark, "word-permutations") + "/too_long")
    return explode_permutations(words, "word", max_len).select(
        "word_id", "word", "rank", "permutation")


def distinct_word_permutations(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    """Each distinct arrangement of each code word once, as candidate match keys."""
    perms = explode_permutations(_words(spark, data_dir), "word", max_len)
    return perms.select("word_id", "word", "permutation").distinct()


def code_word_anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of code words holding the same multiset of characters."""
    w = _words(spark, data_dir).where(F.col("word").isNotNull()).withColumn(
        "signature", signature(F.col("word")))
    return w.groupBy("signature").agg(F.count_distinct("word").alias("words"),
                                      F.count_distinct("word_id").alias("ids"))


def distinct_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All integer readings collapsed to their distinct values (NULL once)."""
    return distinct_values(read_table(spark, data_dir, "number_lists"), ["n"])


def distinct_numbers_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named list collapsed to its distinct readings (NULL once per list)."""
    return distinct_values(read_table(spark, data_dir, "number_lists"), ["list_name", "n"])


# ------------------------------------------------------------------ SQL oracles
# The same results stated in DuckDB SQL over the input tables, for testing.

DISTINCT_NUMBERS_SQL = "SELECT DISTINCT n FROM number_lists"
DISTINCT_NUMBERS_PER_LIST_SQL = "SELECT DISTINCT list_name, n FROM number_lists"

_CODE_WORDS = "(SELECT DISTINCT word_id, word FROM code_words WHERE word IS NOT NULL)"

CODE_WORD_ANAGRAM_GROUPS_SQL = f"""
SELECT array_to_string(list_sort(string_split(word, '')), '') AS signature,
       count(DISTINCT word) AS words, count(DISTINCT word_id) AS ids
FROM {_CODE_WORDS} GROUP BY 1
"""

PERMUTATION_COUNTS_SQL = f"""
WITH w AS {_CODE_WORDS},
chars AS (SELECT word_id, unnest(string_split(word, '')) AS ch FROM w WHERE length(word) > 0),
repeats AS (SELECT word_id, ch, count(*) AS k FROM chars GROUP BY word_id, ch),
denominators AS (SELECT word_id, product(factorial(k::INTEGER)) AS d FROM repeats GROUP BY word_id)
SELECT w.word_id, w.word, length(w.word)::INTEGER AS length,
       factorial(length(w.word)::INTEGER)::BIGINT AS orderings,
       round(factorial(length(w.word)::INTEGER) / coalesce(d, 1))::BIGINT AS distinct_orderings,
       length(w.word) <= 8 AS within_max_len
FROM w LEFT JOIN denominators USING (word_id)
"""
