"""Schemaless JSON payload decoding.

A payload is classified as

* ``blank``   - NULL, empty, or only JSON white space (space, tab, CR, LF);
* ``corrupt`` - not UTF-8, or not beginning (after white space) with one
  complete strict JSON value: double-quoted names and strings, no trailing
  commas, no comments, no NaN, no leading zeros;
* ``ok``      - otherwise.  Text after the first complete value is ignored; a
  number, ``true``, ``false`` or ``null`` is complete unless a letter, digit or
  one of ``_$.+-`` follows it directly (``1,2`` is ok, ``12abc`` is corrupt).

For ``ok`` payloads the decoder also yields the kind of the root value, the
compact text of the first value (white space outside string literals removed,
everything else exactly as written: member order, repeated names, escapes and
number spellings) and the text of a few top-level members with the router's
coercions: a string gives its unescaped content, JSON null gives ``'null'``, an
object or array gives ``''``, other scalars their JSON text; a repeated member
takes its last value; an absent member, or a root that is not an object, gives
NULL.

Almost every payload is decided in the JVM with Spark's strict Variant parser.
Wrapping the text as ``[v]`` and as ``{"k":v}`` and requiring both to parse
proves that nothing but white space follows the first value, because no
trailing text is a valid continuation of both an array and an object.  Only
payloads failing that test (repeated member names, trailing text, real
corruption, or a routing field that is a number beyond 38 digits) reach a small Arrow-batched Python helper built on
the standard library's strict JSON scanner; all other rows pass it a NULL.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrail.functions.text import is_utf8

# Top-level members the router reads, and their output column names.
ROUTING_FIELDS = {"applId": "appl_id", "subAppId": "sub_app_id"}
EVENT_ID_FIELD = "eventId"

JSON_WS = " \t\n\r"
# What continues a number, true, false or null, which is then not complete.
_RUNS_ON = re.compile(r"[\w$.+-]")

# A JSON string literal, then JSON white space; used to drop white space that
# lies outside string literals.  Possessive quantifiers keep the Java matcher
# from backtracking on long payloads.
_JAVA_COMPACT = r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]+'
_PY_COMPACT = re.compile(r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]+')



def compact_json_text(c: Column) -> Column:
    """Remove JSON white space outside string literals (JVM regex)."""
    return F.regexp_replace(c, _JAVA_COMPACT, "$1")


def root_type_of(text: Column) -> Column:
    """Kind of a valid JSON value, from its first character after white space."""
    first = F.substring(F.ltrim(text, F.lit(JSON_WS)), 1, 1)
    return (F.when(first == "{", "object").when(first == "[", "array")
            .when(first == '"', "string").when(first.isin("t", "f"), "boolean")
            .when(first == "n", "null").otherwise("number"))


def _path(name: str) -> str:
    """Variant path of top-level member ``name`` inside the ``{"k": ...}`` wrapper."""
    return "$.k['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _member_text(parsed: Column, name: str) -> Column:
    """Text of top-level member ``name`` under the router's coercions."""
    v = F.variant_get(parsed, _path(name), "variant")
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
            .otherwise(F.variant_get(v, "$", "string")))


def _is_double(parsed: Column, name: str) -> Column:
    """Whether the member is a number too long for a decimal, whose digits only its text holds."""
    return F.coalesce(F.schema_of_variant(F.variant_get(parsed, _path(name), "variant")) == "DOUBLE", F.lit(False))


def _member_string(parsed: Column, name: str) -> Column:
    """Top-level member ``name`` when it is a JSON string, else NULL."""
    v = F.variant_get(parsed, _path(name), "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


# ---------------------------------------------------------------- Python helper


class _Obj(list):
    """A JSON object as its ordered (name, value) pairs."""


class _Num(str):
    """A JSON number as written."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


_DECODER = json.JSONDecoder(object_pairs_hook=_Obj, parse_int=_Num, parse_float=_Num,
                            parse_constant=_reject_constant)


def _utf8_safe(s: str) -> str:
    """Replace each unpaired surrogate (from a lone \\uD8xx escape) by '?', as the JVM does."""
    return s.encode("utf-8", "replace").decode("utf-8")


def _text_of(v) -> str:
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, list):  # objects and arrays
        return ""
    return _utf8_safe(str(v))


def _last_member(root, name):
    """(found, value) of the last member ``name`` of an object root."""
    found, value = False, None
    for k, v in root:
        if k == name:
            found, value = True, v
    return found, value


def scan_payload(text: str | None, text_fields=tuple(ROUTING_FIELDS),
                 string_fields=(EVENT_ID_FIELD,)) -> tuple | None:
    """Classify one payload text exactly.

    Returns (parse_status, root_type, compact, *member texts of ``text_fields``,
    *string members of ``string_fields``).  The text is already known to be
    valid UTF-8 and not blank.
    """
    if text is None:
        return None
    empty = (None,) * (2 + len(text_fields) + len(string_fields))
    s = text.lstrip(JSON_WS)
    try:
        root, end = _DECODER.raw_decode(s)
    except (ValueError, RecursionError):
        return ("corrupt", *empty)
    if not isinstance(root, (_Obj, list)) and s[end - 1] != '"' and _RUNS_ON.match(s, end):
        return ("corrupt", *empty)
    compact = _PY_COMPACT.sub(lambda m: m.group(1) or "", s[:end])
    if isinstance(root, _Obj):
        kind = "object"
    elif isinstance(root, list):
        kind = "array"
    elif isinstance(root, _Num):
        kind = "number"
    elif isinstance(root, str):
        kind = "string"
    elif root is None:
        kind = "null"
    else:
        kind = "boolean"
    fields = []
    for name in text_fields:
        found, v = _last_member(root, name) if kind == "object" else (False, None)
        fields.append(_text_of(v) if found else None)
    for name in string_fields:
        found, v = _last_member(root, name) if kind == "object" else (False, None)
        fields.append(_utf8_safe(v) if found and isinstance(v, str) and not isinstance(v, _Num)
                      else None)
    return ("ok", kind, compact, *fields)


def payload_schema(text_fields: dict[str, str], string_fields: dict[str, str]) -> T.StructType:
    return T.StructType(
        [T.StructField(n, T.StringType()) for n in ("parse_status", "root_type", "compact")]
        + [T.StructField(c, T.StringType()) for c in text_fields.values()]
        + [T.StructField(c, T.StringType()) for c in string_fields.values()])


_SCANNERS: dict = {}


def _scanner(text_fields: dict[str, str], string_fields: dict[str, str]):
    """The Arrow-batched helper for one choice of member names (built once)."""
    key = (tuple(text_fields.items()), tuple(string_fields.items()))
    if key not in _SCANNERS:
        schema = payload_schema(text_fields, string_fields)
        names = schema.fieldNames()
        tnames, snames = tuple(text_fields), tuple(string_fields)

        def scan_batch(texts: pd.Series) -> pd.DataFrame:
            n = len(texts)
            cols = {c: [None] * n for c in names}
            values = texts.to_numpy(dtype=object)
            for i in pd.notna(values).nonzero()[0]:
                for c, v in zip(names, scan_payload(values[i], tnames, snames)):
                    cols[c][i] = v
            return pd.DataFrame(cols)

        _SCANNERS[key] = F.pandas_udf(scan_batch, schema).asNondeterministic()
    return _SCANNERS[key]


# ---------------------------------------------------------------- public API


def with_payload(df: DataFrame, value: str = "value", text_fields: dict[str, str] = ROUTING_FIELDS,
                 string_fields: dict[str, str] = {EVENT_ID_FIELD: "event_id"}) -> DataFrame:
    """Add parse_status, root_type, compact and the requested member columns to ``df``.

    ``value`` names a binary (raw bytes) or string column.  ``text_fields``
    maps top-level member names to output columns holding their text under
    the router's coercions; ``string_fields`` maps member names to columns
    holding the member only when it is a JSON string.  Each payload is
    parsed once; the Python helper is marked non-deterministic so that filters
    on the decoded columns are not pushed below it (which would parse and scan
    twice).
    """
    raw = F.col(value)
    is_binary = isinstance(df.schema[value].dataType, T.BinaryType)
    text = raw.cast("string")
    valid = is_utf8(raw) if is_binary else F.lit(True)
    blank = raw.isNull() | (valid & text.rlike(r"\A[ \t\n\r]*\z"))
    staged = df.withColumns({"_pl_blank": blank, "_pl_valid": valid})
    candidate = ~F.col("_pl_blank") & F.col("_pl_valid")
    staged = staged.withColumn("_pl_wrapped", F.when(
        candidate, F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))))
    whole = (F.col("_pl_wrapped").isNotNull()
             & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull())
    for name in text_fields:
        whole = whole & ~_is_double(F.col("_pl_wrapped"), name)
    staged = staged.withColumn("_pl_whole", F.coalesce(whole, F.lit(False)))
    staged = staged.withColumn("_pl_compact", F.when(F.col("_pl_whole"), compact_json_text(text)))
    wrapped, compact = F.col("_pl_wrapped"), F.col("_pl_compact")
    # The JVM results are materialised below the Python helper, so filters on
    # decoded columns read them instead of recomputing them.
    staged = staged.withColumn("_pl_jvm", F.when(F.col("_pl_whole"), F.struct(
        root_type_of(text).alias("root_type"),
        *[_member_text(wrapped, n).alias(c) for n, c in text_fields.items()],
        *[_member_string(wrapped, n).alias(c) for n, c in string_fields.items()],
    )))
    # Referencing _pl_jvm in the helper's argument (it is NULL exactly when the
    # payload is not whole) keeps its projection below the Python node, where
    # pushed-down filters cannot reach and re-inline it.
    staged = staged.withColumn("_pl_rest", _scanner(text_fields, string_fields)(F.when(
        candidate & ~F.col("_pl_whole") & F.col("_pl_jvm").isNull(), text)))
    status = (F.when(F.col("_pl_blank"), F.lit("blank"))
              .when(~F.col("_pl_valid"), F.lit("corrupt"))
              .when(F.col("_pl_whole"), F.lit("ok"))
              .otherwise(F.col("_pl_rest.parse_status")))
    pick = {"parse_status": status,
            "compact": F.when(F.col("_pl_whole"), compact).otherwise(F.col("_pl_rest.compact"))}
    for name in payload_schema(text_fields, string_fields).fieldNames():
        if name not in pick:
            pick[name] = F.when(F.col("_pl_whole"), F.col(f"_pl_jvm.{name}")).otherwise(
                F.col(f"_pl_rest.{name}"))
    return staged.withColumns(pick).drop("_pl_blank", "_pl_valid", "_pl_wrapped", "_pl_whole",
                                         "_pl_compact", "_pl_jvm", "_pl_rest")
