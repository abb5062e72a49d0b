"""Text matching rules.

All grouping, matching and joining of text in the warehouse ignores case and
accents but not spaces: ``Pune`` equals ``PUNE`` and ``Puné``, while ``Pune ``
is a different value. Spark's ``UNICODE_CI_AI`` collation implements exactly
this, so match keys are collated views of the stored plain strings. Stored
columns stay uncollated so that filters on them still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_COLLATION = "UNICODE_CI_AI"

# Texts of printable ASCII characters only. For them the collation's
# comparison is plain lower-case comparison (no accents to ignore, no
# ignorable characters), so the cheaper test gives the same answer.
PRINTABLE_ASCII = r"^[\x20-\x7E]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """The value compared ignoring case and accents, spaces significant."""
    return F.collate(_col(c), MATCH_COLLATION)


def blank_if_null(c: Column | str) -> Column:
    """NULL read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def folded_match_key(c: Column | str) -> Column:
    """Match key with NULL read as empty, so NULL and '' are one value."""
    return match_key(blank_if_null(c))


def is_missing(c: Column | str) -> Column:
    """NULL or exactly empty; a value of spaces is present."""
    return blank_if_null(c) == F.lit("")


def is_present(c: Column | str) -> Column:
    """Neither NULL nor empty."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def _either(c: Column, fast, slow) -> Column:
    """``fast`` on lower-cased printable-ASCII text, ``slow`` on the collated text otherwise."""
    return F.when(c.rlike(PRINTABLE_ASCII), fast(F.lower(c))).otherwise(slow(match_key(c)))


def _any(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """True when the text contains any of ``words`` by the match rule; NULL stays NULL."""
    words = list(words)
    return _either(_col(c), lambda low: _any([low.contains(F.lit(w.lower())) for w in words]),
                   lambda key: _any([key.contains(F.lit(w)) for w in words]))


def starts_with(c: Column | str, prefix: str) -> Column:
    """True when the text starts with ``prefix`` by the match rule."""
    return _either(_col(c), lambda low: low.startswith(F.lit(prefix.lower())),
                   lambda key: key.startswith(F.lit(prefix)))


def equals_any(c: Column | str, values: Iterable[str]) -> Column:
    """True when the text equals one of ``values`` by the match rule."""
    values = list(values)
    return _either(_col(c), lambda low: low.isin(*[v.lower() for v in values]), lambda key: key.isin(*values))
