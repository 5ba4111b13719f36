"""Word tokenisation as column expressions (JVM regex, no Python)."""

from __future__ import annotations

from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (L*) or numbers (N*); a run of
# anything else separates words.
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def explode_words(df, text: str = "text", out: str = "word"):
    """One row per word of ``text``, lower-cased after splitting (NULL text: no rows).

    Splitting on separator runs and lower-casing the exploded column keeps
    every step in generated code (no per-element lambda).
    """
    parts = df.select(F.explode(F.split(F.col(text), SEPARATOR_PATTERN)).alias(out))
    return parts.where(F.col(out) != "").select(F.lower(F.col(out)).alias(out))
