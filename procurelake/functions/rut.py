"""Chilean tax id (RUT) expressions.

A RUT is a numeric body plus a check character (``0-9`` or ``K``) computed
modulo 11. Raw spellings vary (dots, hyphen or none, spaces, lower-case
``k``, zero padding), so parsing keeps only digits and ``K`` after
upper-casing: the last character is the check character, the rest the body.

All functions return native Spark expressions, safe under ANSI mode: bad
input gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procurelake.functions.text import as_col

# Longest decimal text of a non-negative long.
_LONG_DIGITS = 19

# Check-digit weights, applied to body digits from the right, repeating.
WEIGHTS = (2, 3, 4, 5, 6, 7)


def rut_chars(raw: str | Column) -> Column:
    """Upper-cased raw text reduced to its digits and ``K``."""
    return F.regexp_replace(F.upper(as_col(raw)), "[^0-9K]", "")


def _body_text(chars: Column) -> Column:
    return F.substring(chars, F.lit(1), F.length(chars) - 1)


def rut_body(raw: str | Column) -> Column:
    """Body as a long; NULL for fewer than 2 characters, a ``K`` inside the
    body, or a body that does not fit a long."""
    chars = rut_chars(raw)
    body = _body_text(chars)
    return F.when(
        (F.length(chars) >= 2) & ~body.contains("K"), body.try_cast("long")
    )


def rut_dv(raw: str | Column) -> Column:
    """Check character; a lone character is a check character with no body."""
    chars = rut_chars(raw)
    last = F.substring(chars, -1, 1)
    return (
        F.when(F.length(chars) == 1, chars)
        .when(rut_body(raw).isNotNull(), last)
    )


def format_rut(body: str | Column, dv: str | Column) -> Column:
    """``body-dv`` with the body zero-padded to at least 5 digits."""
    b, d = as_col(body), as_col(dv)
    return F.when(b.isNotNull() & d.isNotNull(), F.format_string("%05d-%s", b, d))


def expected_dv(body: str | Column) -> Column:
    """Modulo-11 check character of a non-negative body.

    Digits are weighted 2, 3, 4, 5, 6, 7, 2, ... from the right;
    ``r = 11 - sum % 11`` gives ``'0'`` for 11, ``'K'`` for 10, else ``r``.
    The digits are read from the zero-padded decimal text, which is exact for
    every long (floating-point division is not).
    """
    padded = F.lpad(as_col(body).cast("string"), _LONG_DIGITS, "0")
    total = None
    for i in range(_LONG_DIGITS):
        digit = F.substring(padded, _LONG_DIGITS - i, 1).cast("int")
        term = digit * F.lit(WEIGHTS[i % len(WEIGHTS)])
        total = term if total is None else total + term
    r = F.lit(11) - F.pmod(total, F.lit(11))
    return (
        F.when(as_col(body).isNull(), None)
        .when(r == 11, F.lit("0"))
        .when(r == 10, F.lit("K"))
        .otherwise(r.cast("string"))
    )


def is_valid_rut(body: str | Column, dv: str | Column) -> Column:
    """True when ``dv`` equals the expected check character; false when
    either part is NULL."""
    return F.coalesce(expected_dv(body) == as_col(dv), F.lit(False))


def rut_join_key(raw: str | Column) -> Column:
    """Text before the first ``-`` with dots removed, untrimmed. A RUT
    written without a hyphen keeps its check character."""
    return F.replace(F.split_part(as_col(raw), F.lit("-"), F.lit(1)), F.lit("."), F.lit(""))


def digits_key_to_long(key: str | Column) -> Column:
    """A supplier key as a long when, with dots removed and surrounding
    spaces ignored, it is all digits; otherwise NULL."""
    k = F.trim(F.replace(as_col(key), F.lit("."), F.lit("")))
    return F.when(k.rlike("^[0-9]+$"), k.try_cast("long"))
