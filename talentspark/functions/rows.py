"""Turning one aggregated row into several named rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def inline_rows(fields: Sequence[str], rows: Sequence[Sequence]) -> Column:
    """A generator expanding each row, given as values in ``fields`` order, into its own row."""
    return F.inline(F.array(*[F.struct(*[_value(v).alias(n) for n, v in zip(fields, row)]) for row in rows]))
