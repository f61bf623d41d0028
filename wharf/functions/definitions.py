"""Item definition helpers.

Spark's JSON functions are lenient (they stop after the first value and
accept some non-standard input), so the strict well-formedness test runs
Python's parser in an Arrow-batched pandas UDF, rejecting the non-standard
constants it would otherwise accept (``NaN``, ``Infinity``).  The UDF parses
each definition once and returns everything the jobs need from it, so a
plan never parses the same text twice.
"""

from __future__ import annotations

import json
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1

DEFINITION_FACTS = T.StructType([
    T.StructField("is_object", T.BooleanType()),
    T.StructField("key_is_int", T.BooleanType()),
    T.StructField("key", T.LongType()),
    T.StructField("name_is_str", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("has_parts", T.BooleanType()),
    T.StructField("part_paths", T.ArrayType(T.StringType())),
    T.StructField("part_bytes", T.ArrayType(T.LongType())),
])


def reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _parse_int(digits: str) -> int:
    """An integer; one with more digits than 64 bits hold is only known to be
    out of that range, so its length costs nothing."""
    return int(digits) if len(digits) <= 20 else 1 << 64


def _loads(text: str):
    return json.loads(text, parse_constant=reject_constant, parse_int=_parse_int)


_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]', re.S)
_DEEPEST = 50


def _fold_nested(text: str) -> str:
    """The text with every array and object below level ``_DEEPEST`` checked
    on its own and replaced by 0, for nesting beyond the parser's limit."""
    open_parts, done = [[]], 0
    for found in _STRING_OR_BRACKET.finditer(text):
        mark = found[0]
        if mark[0] == '"':
            continue
        open_parts[-1].append(text[done : found.start()])
        done = found.end()
        if mark in "[{":
            open_parts.append([mark])
        elif len(open_parts) == 1:
            raise ValueError("closing bracket without an opening one")
        else:
            inner = "".join(open_parts.pop()) + mark
            if len(open_parts) > _DEEPEST:
                _loads(inner)
                inner = "0"
            open_parts[-1].append(inner)
    if len(open_parts) > 1:
        raise ValueError("unclosed bracket")
    return "".join(open_parts[0]) + text[done:]


def parse_object(text):
    """The parsed object when ``text`` is exactly one JSON object, else None.

    Integers of any length and any depth of nesting are valid."""
    if text is None:
        return None
    try:
        try:
            value = _loads(text)
        except RecursionError:
            value = _loads(_fold_nested(text))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def storable(value: str) -> str:
    """A string as a column can hold it: half of a surrogate pair, which JSON
    allows, is shown as its escape."""
    return value.encode("utf-8", "backslashreplace").decode()


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _facts(text):
    obj = parse_object(text)
    if obj is None:
        return (False, False, None, False, None, False, None, None)
    key = obj.get("key")
    key_is_int = _is_int(key)
    key_value = key if key_is_int and INT64_MIN <= key <= INT64_MAX else None
    name = obj.get("displayName")
    name_is_str = isinstance(name, str)
    parts = obj.get("parts")
    if isinstance(parts, list):
        paths, sizes = [], []
        for part in parts:
            p = part.get("path") if isinstance(part, dict) else None
            b = part.get("bytes") if isinstance(part, dict) else None
            paths.append(storable(p) if isinstance(p, str) else None)
            sizes.append(b if _is_int(b) and INT64_MIN <= b <= INT64_MAX else None)
        return (True, key_is_int, key_value, name_is_str, storable(name) if name_is_str else None, True, paths, sizes)
    return (True, key_is_int, key_value, name_is_str, storable(name) if name_is_str else None, False, None, None)


@pandas_udf(DEFINITION_FACTS)
def definition_facts(texts: pd.Series) -> pd.DataFrame:
    """Parse each definition once: object?, key, displayName, parts."""
    rows = [_facts(t) for t in texts]
    cols = list(zip(*rows)) if rows else [[] for _ in DEFINITION_FACTS.fields]
    return pd.DataFrame({f.name: pd.Series(list(c), dtype=object) for f, c in zip(DEFINITION_FACTS.fields, cols)})


@pandas_udf(T.BooleanType())
def is_json_object(texts: pd.Series) -> pd.Series:
    """True when the text is exactly one well-formed JSON object (RFC 8259)."""
    return pd.Series([parse_object(t) is not None for t in texts], dtype=bool)


def name_key_py(name):
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Display name compared ignoring Unicode form, outer white space and case:
    NFC, then stripped, then fully lower-cased."""
    return pd.Series([name_key_py(n) for n in names], dtype=object)


# A client secret written into a definition: the quoted member name
# clientSecret in any ASCII case, a colon, and a quoted value of at least 16
# characters without quotes or backslashes (group 1).
CLIENT_SECRET_PATTERN = r'"(?i:clientsecret)"\s*:\s*"([^"\\]{16,})"'


def client_secrets(c: Column) -> Column:
    """Array of secret values found in a definition text."""
    return F.regexp_extract_all(c, F.lit(CLIENT_SECRET_PATTERN), 1)
