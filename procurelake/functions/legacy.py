"""The original pipeline's literal rules, kept to reproduce its outputs.

The standard expressions of this package fix several defects of the rules
the warehouse was first built with. When older outputs must be reproduced
exactly, these expressions apply the old rules instead:

* check digit: weights 2, 3, 4, 5, 6, 7, 2, ... applied to the body digits
  from the left (the standard rule applies them from the right);
* amounts: text keeps only digits, ``.`` and ``-`` and is read as a number,
  so ``'596061,6'`` becomes 5960616 and ``'6e+05'`` becomes 605;
* integers: text keeps only its digits, so ``'-5'`` is 5 and ``'12.0'`` 120;
* dates: date-times written with a space instead of ``T`` are not parsed;
* regions: matching a key against either the alias or the canonical name
  returns one row per matching alias entry, so a canonical name such as
  ``METROPOLITANA`` yields one row per alias of it.

All are native expressions; the region rule uses a literal map from key to
its matching canonical names and ``explode_outer``, so it needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.dates import parse_date
from procurelake.functions.regions import region_aliases, region_key
from procurelake.functions.rut import WEIGHTS
from procurelake.functions.text import as_col, clean, strip

_LONG_DIGITS = 19


def expected_dv_left_to_right(body: str | Column) -> Column:
    """Check character with the weights applied from the leftmost digit."""
    text = as_col(body).cast("string")
    total = None
    for i in range(_LONG_DIGITS):
        digit = F.coalesce(F.substring(text, i + 1, 1).try_cast("int"), F.lit(0))
        term = digit * F.lit(WEIGHTS[i % len(WEIGHTS)])
        total = term if total is None else total + term
    r = F.lit(11) - F.pmod(total, F.lit(11))
    return (F.when(as_col(body).isNull(), None)
            .when(r == 11, F.lit("0")).when(r == 10, F.lit("K")).otherwise(r.cast("string")))


def is_valid_rut_left_to_right(body: str | Column, dv: str | Column) -> Column:
    return F.coalesce(expected_dv_left_to_right(body) == as_col(dv), F.lit(False))


def parse_amount_digits(c: str | Column) -> Column:
    """Amount read after removing every character but digits, '.' and '-'."""
    kept = F.regexp_replace(strip(c), "[^0-9.-]", "")
    return F.when(kept.rlike(r"^-?[0-9]*\.?[0-9]+$|^-?[0-9]+\.$"), kept.try_cast("double"))


def parse_integer_digits(c: str | Column) -> Column:
    """Integer read from the digits of the cleaned text alone."""
    digits = F.regexp_replace(clean(c), "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("long"))


def parse_date_without_space_times(c: str | Column) -> Column:
    """The standard date rule, except that 'Y-M-D h:m:s' is not a date."""
    t = strip(c)
    return F.when(~t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} "), parse_date(t))


def _matches_map() -> Column:
    entries = region_aliases()
    keys = sorted({a for a, _ in entries} | {c for _, c in entries})
    items = []
    for key in keys:
        hits = [c for a, c in entries if a == key or c == key]
        items += [F.lit(key), F.array(*[F.lit(h) for h in hits])]
    return F.create_map(*items)


def standardize_region_rows(df: DataFrame, column: str, output: str = "region") -> DataFrame:
    """One output row per alias entry the key matches by alias or by
    canonical name; a key matching nothing keeps one row with its own text
    and a NULL region stays one NULL row."""
    key = region_key(F.col(f"`{column}`"))
    hits = F.try_element_at(_matches_map(), key)
    exploded = df.withColumn("_key", key).withColumn("_hit", F.explode_outer(hits))
    return exploded.withColumn(output, F.coalesce(F.col("_hit"), F.col("_key"))).drop("_key", "_hit")
