"""Keyword sets of typed search lines.

A query does not go through the analyzer: it is split on ASCII whitespace,
each piece is trimmed of space and control characters (everything at or below
U+0020), empty pieces are dropped and repeats removed, keeping the first
occurrence.  Case, punctuation and stop words stay, so matching against the
lower-cased index is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from versedex.functions.text import WHITESPACE_RUN

_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def extract_keywords(query: Column | str) -> Column:
    """Ordered, de-duplicated keywords of a query string column (null as empty)."""
    q = F.col(query) if isinstance(query, str) else query
    pieces = F.split(F.coalesce(q, F.lit("")), WHITESPACE_RUN)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, _EDGE_CONTROL, ""))
    return F.array_distinct(F.array_remove(trimmed, ""))


def query_key(keywords: Column | str) -> Column:
    """Canonical text of a keyword set: distinct keywords sorted by code point,
    joined by one space.  Two queries with the same key have the same answer."""
    k = F.col(keywords) if isinstance(keywords, str) else keywords
    return F.array_join(F.array_sort(F.array_distinct(k)), " ")
