"""Texts split into words, each encoded once per worker and remembered."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

# The split pattern published with the byte-level vocabulary.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CHARACTER_CLASSES = (r"\p{L}", r"\p{N}", r"\s")
# Words a worker remembers before it starts afresh.
KNOWN_WORDS = 500_000


BEYOND_BASIC = re.compile("[\U00010000-\U0010ffff]")


@lru_cache(maxsize=1)
def basic_split() -> re.Pattern:
    """``SPLIT`` for the standard library's faster matcher, for texts of characters up to U+FFFF.

    That matcher knows no Unicode properties, so the characters of each class are
    written out as ranges, as ``regex`` finds them.
    """
    basic = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, spaces = (
        "".join(f"\\u{ord(m[0][0]):04x}-\\u{ord(m[0][-1]):04x}" for m in regex.finditer(f"{kind}+", basic))
        for kind in CHARACTER_CLASSES)
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def split_words(text: str) -> list[str]:
    """The matches of ``SPLIT``."""
    return (SPLIT if BEYOND_BASIC.search(text) else basic_split()).findall(text)


class WordEncoder:
    """Encodes texts word by word; subclasses encode words not met before."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Put each word's ids, as little-endian unsigned 32-bit integers, in ``known``."""
        raise NotImplementedError

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each whole text."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = [split_words(text) for text in texts]
        self.learn(set().union(*words).difference(self.known))
        for found in words:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, found)), "<u4")


def text_groups(column: pa.Array, letters: int = 2_000_000) -> Iterator[list[str]]:
    """A column's texts (null: empty) in lists of about ``letters`` characters at most."""
    group, size = [], 0
    for value in column:
        text = value.as_py() or ""
        if group and size + len(text) > letters:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
