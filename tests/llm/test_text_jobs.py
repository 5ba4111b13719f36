"""Jobs on documents against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventrail.llm import bpe, language, line_dedup, mixing, sharding, simhash, wavelet
from eventrail.llm.components import connected_components
from eventrail.llm.words import SPLIT, split_words
from eventrail.session import new_run_dir


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, None)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_shards_match_the_mixture(spark):
    rows = spark.range(1000).select(F.col("id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"))
    found = sharding.interleaved_shards(rows, F.col("source"), ["id"], 7).collect()
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in found:
        slots[r.shard].append(r.slot)
        sources[r.source][r.shard] += 1
    assert sorted(map(len, slots.values())) == [142, 143, 143, 143, 143, 143, 143]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(c) == 7 and max(c.values()) - min(c.values()) <= 2 for c in sources.values())
    assert sharding.interleaved_shards(rows.limit(0), F.col("source"), ["id"], 7).count() == 0


def test_budget_is_met_exactly_where_lengths_allow():
    assert sum(n * k for n, k in zip([3, 7, 50], mixing.fit_lengths([3, 7, 50], [9, 9, 9], 101))) == 101
    assert mixing.fit_lengths([5], [4], 12) == [2]
    assert mixing.fit_lengths([5, 6], [1, 1], 99) == [1, 1]
    rng = np.random.default_rng(0)
    for _ in range(50):
        sizes = sorted(set(rng.integers(1, 200, 20).tolist()))
        counts = rng.integers(1, 30, len(sizes)).tolist()
        budget = int(rng.integers(0, sum(n * c for n, c in zip(sizes, counts))))
        take = mixing.fit_lengths(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(take, counts))
        gap = budget - sum(n * t for n, t in zip(sizes, take))
        assert gap >= 0 and all(t == c or n > gap for n, t, c in zip(sizes, take, counts))


def test_mix_meets_targets(spark, documents):
    rows = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.mix_sources(rows, ["doc_id", "size"]).collect()
    total = sum(r["size"] for r in found)
    taken, targets = Counter(), {}
    for r in found:
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = (r.target, r.source_size)
        assert 0 <= r.copies <= 3
    assert len(found) == documents.count() and abs(sum(t for t, _ in targets.values()) - total) < 1e-6
    assert all(t <= 3 * n + 1e-9 for t, n in targets.values())


def test_simhash_groups_match_brute_force(spark, documents):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
    rows = [(r.doc_id, bits(r.text)) for r in documents.collect()]
    group = {p: p for _, p in rows}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 4)
    names = {g: min((i for i, p in rows if group[p] == g and i is not None), default=None) for g in group.values()}
    found = simhash.near_duplicate_groups(documents).collect()
    assert Counter((r.id, r.fingerprint % (1 << 64), r.component) for r in found) == Counter(
        (i, p, names[group[p]]) for i, p in rows)
    kept = simhash.drop_near_duplicates(documents)
    assert kept.count() == len(names) and kept.columns == documents.columns
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0


def test_anchors_find_every_near_pair(spark):
    rng = np.random.default_rng(1)
    values = {int(v) for v in rng.integers(-(1 << 63), 1 << 63, 60)}
    for v in list(values):
        for n in range(1, 7):
            flips = sum(1 << int(b) for b in rng.choice(63, n, replace=False))
            values.add(v ^ flips)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {tuple(r) for r in simhash.linked_fingerprints(table).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}


def test_fast_split_equals_the_published_pattern():
    characters = [chr(i) for i in range(0x11000) if not 0xD800 <= i < 0xE000]
    pick = random.Random(1).choices
    odd = [*" '\n\tst. 1²_\x1c\x85\xa0\u2003", *characters[0x300:0x370]]
    texts = ["", "".join(characters), "".join(characters[:0xF000])]
    for pool in (characters[:128], characters[:800], characters[:0xF000], characters):
        texts += ["".join(pick(pool, k=2000) + pick(odd, k=2000) + [c for pair in zip(pick(pool, k=2000), pick(odd, k=2000))
                                                                   for c in pair]) for _ in range(5)]
    assert all(split_words(t) == SPLIT.findall(t) for t in texts)


def test_tokens_equal_the_library_and_decode(spark, documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, bpe.RANK_FILE)
    library = tiktoken.Encoding("test", pat_str=SPLIT.pattern, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    clashing = documents.withColumn("ids", F.lit("x"))
    found = bpe.encode_documents(clashing, path).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.n_tokens) for r in found) == Counter(
        (r.doc_id, tuple(ids), len(ids)) for r in documents.collect() for ids in [library.encode_ordinary(r.text or "")])
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in found)


def test_long_runs_without_a_break_are_encoded(tokenizers_dir):
    # Made-up sequence data.
    run = "".join(random.Random(1).choices("ACGT", k=6000))
    ranks = bpe.read_ranks(os.path.join(tokenizers_dir, bpe.RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    found = next(bpe.Encoder(ranks).encode_batch([f"{run} and more"]))
    assert found.tolist() == library.encode_ordinary(f"{run} and more")


def test_token_files_round_trip(spark, documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, wavelet.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    folder = f"{new_run_dir(spark, 'tokens')}/files"
    wavelet.write_token_files(documents, folder, path)
    found = wavelet.token_spans(wavelet.read_token_files(spark, folder)).collect()
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    want, start = Counter(), 0
    for r in rows:
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        want[r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))] += 1
        start += len(ids)
    assert Counter(map(tuple, found)) == want


def test_wavelet_matrix_answers_from_its_planes():
    values = np.random.default_rng(0).integers(0, 40, 2500)
    matrix = wavelet.WaveletMatrix.build(values, 16)
    assert (matrix.to_array() == values).all()
    assert [matrix[i] for i in range(0, 2500, 111)] == values[::111].tolist()
    assert [matrix.count(v, 1700) for v in range(41)] == [(values[:1700] == v).sum() for v in range(41)]
    assert [matrix.find(3, k) for k in range(matrix.count(3))] == np.nonzero(values == 3)[0].tolist()
    assert wavelet.WaveletMatrix.build(values[:0], 16).to_array().size == 0


def test_languages_on_held_out_texts(spark):
    # Made-up sentences from small word lists.
    words = {"en": "the of and that with this from which have their", "de": "der die und nicht mit eine werden auch nach wird",
             "fr": "les des une dans pour avec sur est pas qui", "es": "los las una para con por como pero más este"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 12)), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify(docs, model).where(language.held_out(F.col("doc_id"))).collect()
    assert len(found) > 30 and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    assert language.fit([]).predict("the text")[0] == "und"


def test_lines_repeat_within_one_word(spark):
    line = " ".join(f"w{i}" for i in range(12))
    texts = [(3, f"{line}\nkeep me"), (1, f"{line}\n\nshort one"), (2, f"{line} more\nshort two\nshort one"),
             (4, line.replace("w5", "x5")), (5, line.replace("w5", "x5").replace("w9", "x9")), (6, None), (7, ""),
             (1, f"{line}\n\nshort one"), (None, "first of all"), (8, "first of all"), (9, line.replace("w0 ", ""))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_removed", F.lit("x"))
    found = Counter((r.doc_id, r.text, r.n_removed) for r in line_dedup.dedup_lines(docs).collect())
    # Document 5 is one word from document 4, which itself is removed for document 1.
    assert found == Counter([(3, "keep me", 1), (1, f"{line}\n\nshort one", 0), (1, f"{line}\n\nshort one", 0),
                             (2, "short two", 2), (4, "", 1), (5, "", 1), (6, None, 0), (7, "", 0),
                             (None, "first of all", 0), (8, "", 1), (9, "", 1)])


def test_lines_of_the_same_word_pairs_keep_their_own_partners(spark):
    # Made-up lines; the first two have equal word pairs in another order, and two words differ.
    lines = ["we sell the red and the blue and the green shoes today", "we sell the blue and the red and the green shoes today",
             "we sell the blue and the red and the green shoes tomorrow"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in line_dedup.dedup_lines(docs).collect()} == {0: 0, 1: 0, 2: 1}


def test_copies_teach_a_language_once(spark, monkeypatch):
    """A made-up text with 5,000 copies sends one row to the driver."""
    from eventrail.llm import language

    taught = []
    monkeypatch.setattr(language, "fit", taught.extend)
    rows = [("the very same sentence", "en")] * 5_000 + [(f"eine Zeile {i}", "de") for i in range(50)]
    language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(taught).count(("the very same sentence", "en")) == 1 and len(taught) == 51
