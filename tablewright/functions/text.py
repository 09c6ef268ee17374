"""Text expressions with the comparison rules the tables were designed under.

Keys and lookups compare text without regard to case and to trailing
spaces.  ``text_key`` is the normal form used for equality, grouping and
joins; ``like_ci`` is the matching form for ``%``/``_`` patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: What counts as outer white space: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c) -> Column:
    """Normal form of a text key: lower-cased, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def trimmed(c) -> Column:
    """Text without outer white space."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def equals_ci(c, value) -> Column:
    """``c = value`` ignoring case and trailing spaces; NULL on either side gives NULL."""
    v = value if isinstance(value, Column) else F.lit(value)
    return text_key(c) == text_key(v)


def like_ci(c, pattern) -> Column:
    """SQL ``LIKE`` with ``%`` and ``_`` that ignores case and trailing spaces.

    Both sides lose their trailing spaces first, so ``'Mr.'`` matches a
    stored ``'MR. '``.  A NULL value never matches.
    """
    p = pattern if isinstance(pattern, Column) else F.lit(pattern)
    return F.ilike(F.rtrim(_col(c)), F.rtrim(p))


def split_first_space(c) -> tuple[Column, Column]:
    """Split a name at its first space into (before, after).

    With no space the first part is '' and the second the whole text;
    a NULL name gives NULL for both.
    """
    s = _col(c)
    pos = F.locate(" ", s)
    first = F.when(pos == 0, F.lit("")).otherwise(F.substring_index(s, " ", 1))
    rest = F.when(pos == 0, s).otherwise(s.substr(pos + 1, F.length(s)))
    return F.when(s.isNotNull(), first), F.when(s.isNotNull(), rest)


def sql_substring(c, start: int, length: int) -> Column:
    """``SUBSTRING(c, start, length)`` counting from 1, where a start of 0
    or below eats into the length instead of shifting the window."""
    first = max(start, 1)
    n = max(length + min(start, 1) - 1, 0)
    return F.substring(_col(c), first, n)


def join_or_null(parts: list, sep: str) -> Column:
    """Concatenate parts with a separator; any NULL part makes the result NULL."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


def render_value(c) -> Column:
    """A value as text for reports of keys: NULL is rendered as 'NULL'."""
    return F.coalesce(_col(c).cast("string"), F.lit("NULL"))
