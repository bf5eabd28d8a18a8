"""Names of people and clients inside job-posting bodies, replaced in place.

A body is walked token by token, so everything but the replaced texts stays as
it was written: numbers, escapes, white space and the order of keys.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys of the posting's first section that hold a name, with the kind of name.
SECTION = "informacoes_basicas"
NAMED_KEYS = {"cliente": "client", "analista_responsavel": "name"}
NAMES_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("original", T.StringType()),
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

TOKEN = re.compile(r'''"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[{}\[\]:,]''', re.DOTALL)


def string_value(token: str) -> str:
    """The text of a JSON string; single quotes are accepted as Spark accepts them, half surrogates become U+FFFD."""
    if token[0] == "'":
        inner = re.sub(r"""\\(.)|(")""", lambda m: '\\"' if m[2] else "'" if m[1] == "'" else m[0], token[1:-1], flags=re.DOTALL)
        token = f'"{inner}"'
    return json.loads(token, strict=False).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def names_in_body(body: str) -> list[tuple[str, str, int, int]]:
    """Kind, text, start and end of every name in a valid body; values that aren't text are passed over."""
    found, depth, last, keys = [], 0, "", {}
    is_value = False
    for match in TOKEN.finditer(body):
        token = match[0]
        if token in "{[":
            depth += 1
        elif token in "}]":
            depth -= 1
        elif token == ":":
            if depth <= 2:
                keys[depth] = string_value(last)
        elif token != ",":
            last = token
            if is_value and depth == 2 and keys[1] == SECTION and keys[2] in NAMED_KEYS:
                found.append((NAMED_KEYS[keys[2]], string_value(token), match.start(), match.end()))
        is_value = token == ":"
    return found


@F.pandas_udf(NAMES_TYPE)
def names_in_bodies(bodies: pd.Series) -> pd.Series:
    return bodies.map(names_in_body)


@F.pandas_udf(T.StringType())
def with_names(bodies: pd.Series, names: pd.Series, replacements: pd.Series) -> pd.Series:
    """Bodies with their names replaced; a null replacement leaves the text alone."""
    def replaced(body, found, new):
        parts, end = [], 0
        for name, text in zip(found, new if new is not None else []):
            if text is not None:
                parts += [body[end:name["start"]], json.dumps(text, ensure_ascii=False)]
                end = name["end"]
        return "".join([*parts, body[end:]])
    return pd.Series([replaced(*row) for row in zip(bodies, names, replacements)], dtype=object)
