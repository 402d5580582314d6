"""Text canonicalisation: values equal ignoring case and trailing spaces.

The source system compares text case-insensitively and ignores trailing
spaces.  Rather than a special collation, comparisons and grouping keys go
through one canonical form built from JVM string functions (codegen-friendly).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon(c: str | Column) -> Column:
    """Upper-cased text without trailing spaces: the comparison key."""
    return F.upper(F.rtrim(_col(c)))


def lower_key(c: str | Column) -> Column:
    """Lower-cased text without trailing spaces: the grouping key shown to users."""
    return F.lower(F.rtrim(_col(c)))


def text_eq(c: str | Column, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing spaces."""
    return canon(c) == F.lit(value.rstrip(" ").upper())


def text_in(c: str | Column, values: Iterable[str]) -> Column:
    """``c`` is one of ``values`` ignoring case and trailing spaces."""
    return canon(c).isin([v.rstrip(" ").upper() for v in values])


def enum_rank(c: str | Column, order: list[str]) -> Column:
    """1-based position of ``c`` in a declared enum list (0 when absent).

    Enum columns sort by declaration order, not alphabetically.
    """
    return F.array_position(F.array(*[F.lit(v.upper()) for v in order]), canon(c))


def canonical_enum(c: str | Column, order: list[str]) -> Column:
    """Map a case/space variant of an enum value to its declared spelling."""
    expr = None
    for value in order:
        cond = text_eq(c, value)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(_col(c))
