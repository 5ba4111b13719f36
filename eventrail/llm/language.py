"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over
hashed byte n-grams tells the languages with that bit set from the others, and
a text is given the language whose codeword loses least against all the bits'
scores.  A text with hardly any lead over the runner-up is flagged ambiguous.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (1, 2, 3, 4)
# The bounded training sample: texts per language, and characters of each.
SAMPLE_TEXTS = 1_000
SAMPLE_CHARS = 1_000
# Scores count as evidence of so many n-grams at most, so long texts don't saturate.
EVIDENCE = 60.0
AMBIGUOUS = 0.55
BLOCK = 1 << 16
NOT_LETTERS = re.compile(r"[\W\d_]+")


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: all splits of up to 6 languages, seeded ones beyond."""
    if languages <= 6:
        splits = np.arange(1, max(2, 1 << max(0, languages - 1)))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(max(1, languages))], np.float32)
    bits = 10 * int(np.ceil(np.log2(languages)))
    return np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (languages, bits))


def grams(text: str) -> np.ndarray | None:
    """Hashed n-grams of the text's letters in lower case; None without a letter."""
    letters = NOT_LETTERS.sub(" ", text.lower())
    if not any(map(str.isalpha, letters)):
        return None
    data = np.frombuffer(f" {letters.strip()} ".encode(), np.uint8).astype(np.uint32)
    found, mixed = [], np.zeros(len(data), np.uint32)
    for size in range(1, max(SIZES) + 1):
        mixed = (mixed[:len(data) - size + 1] + data[size - 1:] + np.uint32(size)) * np.uint32(0x9E3779B1)
        if size in SIZES:
            found.append(mixed >> np.uint32(17))
        mixed = mixed[:-1] if size < len(data) else mixed[:0]
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """Learned languages, their codewords and a weight per n-gram bucket and bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether the text is ambiguous."""
        found = grams(text or "") if self.languages else None
        if found is None:
            return UNKNOWN, 0.0, True
        total = np.zeros(self.weights.shape[1])
        for at in range(0, len(found), BLOCK):
            total += self.weights.take(found[at:at + BLOCK], axis=0).sum(0, dtype=np.float64)
        margins = total / len(found) * min(len(found), EVIDENCE)
        losses = np.logaddexp(0, -self.codes * margins).sum(1)
        chance = np.exp(losses.min() - losses)
        score = float(1 / chance.sum())
        return self.languages[int(losses.argmin())], score, score < AMBIGUOUS and len(self.languages) > 1


def fit(samples: list[tuple[str, str]]) -> LanguageModel:
    """Fit on (text, language) pairs: smoothed log-odds of every n-gram for every bit."""
    languages = sorted({lang for _, lang in samples})
    shares = np.ones((len(languages), BUCKETS), np.float64)
    for text, lang in samples:
        found = grams(text)
        if found is not None:
            shares[languages.index(lang)] += np.bincount(found, minlength=BUCKETS)
    shares /= shares.sum(1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    for bit, side in enumerate(codes.T[:, :len(languages)]):
        if (side > 0).any() and (side < 0).any():
            weights[:, bit] = np.log(shares[side > 0].mean(0)) - np.log(shares[side < 0].mean(0))
    return LanguageModel(languages, codes, weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by its id; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Fit on a seeded sample of about ``texts`` texts per language.

    One window of ``chars`` characters is cut from anywhere in each sampled text,
    and a text counts once in its language however many copies it has, so the sample
    is bounded whatever the table holds.  Rows without text or language teach
    nothing; without any others the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    # One entry per language, as in the model itself; the texts are never shuffled.
    place = F.xxhash64("text")
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(place).alias("n")).collect()
    shares = [F.lit(x) for r in sizes for x in (r.lang, texts / r.n)]
    if not shares:
        return fit([])
    start = F.pmod(F.xxhash64(place), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    sample = (rows.where(F.pmod(place, F.lit(1_000_003)) / F.lit(1_000_003.0) < F.create_map(*shares)[F.col("lang")])
              .select(F.substring("text", start.cast("int"), F.lit(chars)).alias("text"), "lang").distinct())
    return fit([(r.text, r.lang) for r in sample.collect()])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` from each whole text.

    A null text or one without a letter is ``und`` with score 0.  Other columns
    pass through; those that bear one of the new names are replaced.
    """
    new = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}
    known = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]
    place = [f.name for f in kept].index(text_col)

    def run(batches):
        for batch in batches:
            found = [known.value.predict(t.as_py()) for t in batch.column(place)]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.record_batch(
                [*batch.columns, *[pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.float64(), pa.bool_()))]],
                [*batch.schema.names, *new])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], *[f"{k} {v}" for k, v in new.items()]])
    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
