"""Locale-aware number parsing expressions.

Amount rule: strip, remove ``$`` and spaces. An optional ``-``, digits,
optional ``.digits``, then ``e``/``E``, an optional sign and digits is read
in scientific notation. Otherwise, with a comma the comma is the decimal
mark and dots are grouping; without one, two or more dots are grouping and
a single dot is the decimal mark. What remains must be an optional ``-``,
digits and optional ``.digits``; else NULL.

Examples: ``'596061,6'`` -> 596061.6, ``'$ 1.234.567'`` -> 1234567,
``'1.234,56'`` -> 1234.56, ``'1.234'`` -> 1.234, ``'6e+05'`` -> 600000,
``'1-2'``, ``'NaN'``, ``'s/i'`` -> NULL.

Integer rule (counts and bands): a value made of an optional ``-``, digits,
``.`` and one or two digits is first cut at the ``.``; then every non-digit
is removed and the digits are read as a long, so ``'-5'`` -> 5,
``'1.234'`` -> 1234, ``'12.0'`` -> 12; no digits gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procurelake.functions.text import clean, strip

SCIENTIFIC_FORM = r"^-?[0-9]+(\.[0-9]+)?[eE][-+]?[0-9]+$"
DECIMAL_FORM = r"^-?[0-9]+(\.[0-9]+)?$"
SHORT_DECIMAL_FORM = r"^-?[0-9]+\.[0-9]{1,2}$"


def _dots(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit("."), F.lit("")))


def parse_amount(c: str | Column) -> Column:
    """Double of a raw amount under the amount rule, or NULL."""
    t = F.translate(strip(c), "$ ", "")
    normal = (
        F.when(F.instr(t, ",") > 0,
               F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
        .when(_dots(t) >= 2, F.replace(t, F.lit("."), F.lit("")))
        .otherwise(t)
    )
    return (
        F.when(t.rlike(SCIENTIFIC_FORM), t.try_cast("double"))
        .when(normal.rlike(DECIMAL_FORM), normal.try_cast("double"))
    )


def parse_integer(c: str | Column) -> Column:
    """Long of a cleaned count under the integer rule, or NULL."""
    v = clean(c)
    cut = F.when(v.rlike(SHORT_DECIMAL_FORM), F.substring_index(v, ".", 1)).otherwise(v)
    digits = F.regexp_replace(cut, "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("long"))


def parse_plain_long(c: str | Column) -> Column:
    """Long of a cleaned value made only of digits (leading zeros allowed)."""
    v = clean(c)
    return F.when(v.rlike("^[0-9]+$"), v.try_cast("long"))
