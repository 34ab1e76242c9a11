"""Text cleaning expressions shared by every typing job.

Staged values are raw strings. Before anything is parsed, each value is
stripped of surrounding white space and null-like placeholders are turned
into real NULLs. Everything here is a native Spark expression, so it runs
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping: the set Python's
# str.isspace() accepts (ASCII controls 9-13 and 28-31, space, NEL, NBSP and
# the Unicode space separators).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Upper-cased stripped values that cleaning turns into NULL ('' is an empty
# or blank value).
NULL_TOKENS = ("", "NULL", "NONE", "NA", "N/A", "-")

# Exact, case-sensitive tokens the registry loader reads as missing.
REGISTRY_NA_TOKENS = ("NA", "N/A", "null", "")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``)."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def null_token(c: str | Column) -> Column:
    """The null token a value matches after stripping, upper-cased, else NULL."""
    token = F.upper(strip(c))
    return F.when(token.isin(*NULL_TOKENS), token)


def clean(c: str | Column) -> Column:
    """Stripped text, or NULL when it is empty or a null token (any case).

    ``'--'``, ``'NaN'`` and ``'s/i'`` are kept: only the listed placeholders
    mean "missing".
    """
    s = strip(c)
    is_token = (F.length(s) <= max(len(t) for t in NULL_TOKENS)) & F.upper(s).isin(*NULL_TOKENS)
    return F.when(~is_token, s)


def registry_na(c: str | Column) -> Column:
    """Exact-token NULL mapping used when loading registry text files."""
    col = as_col(c)
    return F.when(~col.isin(*REGISTRY_NA_TOKENS), col)


def upper_clean(c: str | Column) -> Column:
    return F.upper(clean(c))


def collapse_spaces(c: str | Column) -> Column:
    """Upper-case, strip and collapse inner white-space runs to one space."""
    return F.regexp_replace(F.upper(strip(c)), r"(?U)\s+", " ")
