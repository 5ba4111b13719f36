"""Text decoding and encoding of record keys and values.

Bytes are read as UTF-8.  Each maximal ill-formed byte sequence becomes one
U+FFFD, everything else is kept exactly (no trimming, no normalisation).
All of it runs in the JVM, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c) -> Column:
    """Binary to string, replacing bytes that are not UTF-8; NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8(c) -> Column:
    """True when the bytes are valid UTF-8, NULL for NULL input."""
    return F.is_valid_utf8(_col(c).cast("string"))


def encode_text(c) -> Column:
    """String to its UTF-8 bytes; NULL stays NULL."""
    return F.encode(_col(c), "UTF-8")


def octets(c) -> Column:
    """UTF-8 length in bytes of a string column, NULL counting as 0."""
    return F.coalesce(F.octet_length(_col(c)), F.lit(0)).cast("long")
