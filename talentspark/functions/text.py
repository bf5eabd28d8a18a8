"""Text expressions: white-space collapsing, tokenisation and skill matching."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentspark.functions.vocab import SKILLS, STOP_WORDS

# One run of Unicode white space or of the separator controls U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# A token: two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def blank_if_null(col: Column | str) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def join_parts(parts: Sequence[Column | str]) -> Column:
    """Join parts with single spaces, NULL parts counting as empty strings."""
    return F.concat_ws(" ", *[blank_if_null(p) for p in parts])


def collapse_whitespace(col: Column) -> Column:
    """Every white-space run becomes one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def combined_text(parts: Sequence[Column | str]) -> Column:
    return collapse_whitespace(join_parts(parts))


def tokenize(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Lower-case word tokens in text order, repeats kept, stop words removed."""
    tokens = F.regexp_extract_all(F.lower(blank_if_null(text)), F.lit(TOKEN_PATTERN), 0)
    return F.filter(tokens, lambda t: ~t.isin(sorted(set(stop_words))))


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def term_counts(text: Column) -> Column:
    """The distinct tokens of a text with their numbers: an array of ``term, tf``, in order of the terms."""
    def counted(tokens: Column) -> Column:
        # Equal tokens stand together; a run ends where the next one starts, the last one after the last token.
        bounds = F.filter(F.sequence(F.lit(0), F.size(tokens)), lambda i: ~F.get(tokens, i - 1).eqNullSafe(F.get(tokens, i)))
        return _with_value(bounds, lambda runs: F.transform(
            F.slice(runs, F.lit(1), F.greatest(F.size(runs) - 1, F.lit(0))), lambda start, place: F.struct(
                F.get(tokens, start).alias("term"), (F.get(runs, place + 1) - start).cast("long").alias("tf"))))

    return _with_value(F.sort_array(tokenize(text)), counted)


def skills_array(skills: Sequence[str] = SKILLS) -> Column:
    return F.array(*[F.lit(s) for s in skills])


def find_skills(text: Column, skills: Sequence[str] = SKILLS) -> Column:
    """Skills occurring as substrings of the lower-cased text, in list order.

    One byte-level ``contains`` per skill over the same lower-cased text:
    whole-stage codegen evaluates the lower-casing once per row as a common
    subexpression.
    """
    lowered = F.lower(blank_if_null(text))
    return F.array_compact(F.array(*[F.when(lowered.contains(s), F.lit(s)) for s in skills]))


def contains_keyword(text: Column, keyword: str) -> Column:
    return F.lower(blank_if_null(text)).contains(keyword.lower())
