"""Line deduplication within one word edit, by deletion neighbourhoods.

Two lines within one word edit of each other become equal when one word is left
out: the same place of both (a word replaced), or a place of the longer one (a
word added).  Every line with a possible partner emits all such variants as
hashed keys.  Those that meet another line's are hashed again in word order, and
equal ones meet in an aggregation that keeps the earliest line.  A line is removed
if an earlier line equals it or is within the edit.

Emitting variants costs a key per word, so lines are first checked for a
partner: an edit leaves either the first or the last half of a line as it was,
so only lines that share a half with another line go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.llm.documents import identity, stored
from eventrail.session import materialize

# Shorter lines are duplicates only when equal: one word is too much of them.
EDIT_WORDS = 10
FIRST = ["doc", "body", "pos"]


def _first_words(line: Column, n: Column) -> Column:
    return F.call_function("substring_index", line, F.lit(" "), n.cast("int"))


def _halves(line: Column, words: Column) -> Column:
    """Hashes of the first and last half; both roundings, so lengths one apart share them."""
    keys = []
    for half in (F.floor(words / 2), F.floor((words - 1) / 2)):
        keys += [F.xxhash64(F.lit("first"), half, _first_words(line, half)),
                 F.xxhash64(F.lit("last"), half, _first_words(line, -half))]
    return F.array_distinct(F.array(*keys))


def _variants(texts: DataFrame) -> DataFrame:
    """``at``, ``slot`` and ``key`` of each whole line (slot 0) and of the line without each word.

    A key hashes the pairs of adjacent words by their sum, so leaving out a word
    only exchanges the pairs around it, however long the line is.
    """
    pair = lambda a, b: F.xxhash64(a, b)
    high, low = lambda h: F.shiftright(h, 32), lambda h: h.bitwiseAND(F.lit(0xFFFFFFFF))
    edge = F.array(F.lit(""))
    words = texts.select("at", F.split("line", " ").alias("words"))
    padded = words.select("at", "words", F.concat(edge, "words").alias("left"), F.concat("words", edge).alias("right"))
    hashes = F.zip_with("left", "right", pair)
    total = lambda part: F.aggregate(F.transform("hashes", part), F.lit(0).cast("long"), lambda a, x: a + x)
    around = F.arrays_zip(F.col("left").alias("before"), F.col("words").alias("word"),
                          F.slice("right", F.lit(2), F.size("words")).alias("after"))
    summed = (padded.withColumn("hashes", hashes).withColumn("around", around)
              .select("at", total(high).alias("high"), total(low).alias("low"), "around"))
    cut = summed.select("at", "high", "low", F.posexplode("around").alias("slot", "w")).where("w.word IS NOT NULL")
    old, now = (pair(F.col("w.before"), F.col("w.word")), pair(F.col("w.word"), F.col("w.after"))), pair(
        F.col("w.before"), F.col("w.after"))
    less = lambda name, part: F.col(name) - part(old[0]) - part(old[1]) + part(now)
    return summed.select("at", F.lit(0).alias("slot"), F.xxhash64("high", "low").alias("key")).union(
        cut.select("at", F.col("slot") + 1, F.xxhash64(less("high", high), less("low", low))))


def _without(words: Column, slot: Column) -> Column:
    """Hash of the words in order, without the one at ``slot`` (from 1; 0: of all)."""
    before = F.slice(words, F.lit(1), F.greatest(slot - 1, F.lit(0)))
    return F.xxhash64(F.concat(before, F.slice(words, slot + 1, F.size(words))))


def _near_lines(docs: DataFrame, lines: DataFrame, edit_words: int) -> DataFrame:
    """First occurrences (doc, body, pos) of lines one edit from an earlier line."""
    long = lines.where(F.col("words") >= edit_words)
    halves = long.select(*FIRST, "line_a", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line_a").alias("a"), F.max("line_a").alias("b")).where("a <> b").select("half")
    firsts = halves.join(shared, "half").groupBy("line_a").agg(F.min(F.struct(*FIRST)).alias("first")).select("first.*")
    places = firsts.groupBy("doc", "body").agg(F.collect_set("pos").alias("places"))
    texts = stored(
        docs.join(places, ["doc", "body"]).dropDuplicates(["doc", "body"])
        .withColumn("lines", F.split("text", "\n")).select("doc", "body", "lines", F.explode("places").alias("pos"))
        .select(F.struct(*FIRST).alias("at"), F.col("lines")[F.col("pos")].alias("line")), "lines")
    variants = _variants(texts)
    # A repeated word gives one line equal keys; only keys of different lines go on.
    line = F.xxhash64("at")
    met = variants.groupBy("key").agg(F.min(line).alias("a"), F.max(line).alias("b")).where("a <> b").select("key")
    # Pair sums ignore the order of the pairs; with the hash in order, equal keys are equal variants.
    same = ["key", "ordered"]
    variants = materialize(variants.join(met, "key").join(texts, "at").select(
        "at", "slot", "key", _without(F.split("line", " "), F.col("slot")).alias("ordered")))
    slots = variants.groupBy(*same, "slot").agg(F.min("at").alias("earliest"), F.max("at").alias("latest"))
    keys = slots.groupBy(*same).agg(F.min(F.when(F.col("slot") == 0, F.col("earliest"))).alias("whole"),
                                    F.min(F.when(F.col("slot") > 0, F.col("earliest"))).alias("cut"))
    earliest = F.when(F.col("slot") == 0, F.col("cut")).otherwise(F.least("earliest", "whole"))
    found = slots.join(keys, same).where(earliest < F.col("latest")).select(*same, "slot", earliest.alias("before"))
    return variants.join(found, [*same, "slot"]).where("before < at").select("at.*").distinct()


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                edit_words: int = EDIT_WORDS) -> DataFrame:
    """Remove repeated lines from the texts and add ``n_removed``.

    Lines are ordered by document id (null first) and place; of lines that repeat,
    the earliest stays, in its document.  Lines of at least ``edit_words`` words
    also repeat an earlier line that differs in one word.  Blank lines stay.
    Every row is returned, with its other columns; texts that lose all lines are
    empty, null texts stay null, and rows equal in id and text count as one
    document and lose the same lines.
    """
    kept = [c for c in docs.columns if c.lower() != "n_removed"]
    text = F.col(f"`{text_col}`").cast("string")
    doc, body = identity(id_col, text_col)
    keyed = docs.select(doc, body, text.alias("text"))
    words = F.size(F.split("line", " "))
    lines = stored(
        keyed.select("doc", "body", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .where(F.col("line").rlike(r"\S")).withColumn("words", words)
        .select(*FIRST, F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit("b"), "line").alias("line_b"), "words",
                F.when(words >= edit_words, _halves(F.col("line"), words)).alias("halves")), "places")
    groups = lines.groupBy("line_a", "line_b").agg(F.min(F.struct(*FIRST)).alias("first"), F.count(F.lit(1)).alias("n"))
    repeats = (lines.join(groups.where("n > 1").drop("n"), ["line_a", "line_b"])
               .where(F.struct(*FIRST) != F.col("first")).select(*FIRST))
    gone = (repeats.union(_near_lines(keyed, lines, edit_words)).groupBy("doc", "body")
            .agg(F.collect_set("pos").alias("_gone")))
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], doc.alias("_doc"), body.alias("_body"))
    rows = rows.join(gone, (F.col("_doc") == F.col("doc")) & (F.col("_body") == F.col("body")), "left")
    split = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_gone"))
    cleaned = F.when(F.col("_gone").isNull(), text).otherwise(F.array_join(F.transform(left, lambda i: split[i]), "\n"))
    return rows.select(*[cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in kept],
                       F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that an earlier line repeats."""
    return dedup_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
