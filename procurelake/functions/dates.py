"""Date parsing expression.

Raw dates come in several shapes. After stripping white space the first
whole-string match of these forms is taken:

* ``Y-M-D``, optionally followed by ``T`` or a space and ``h:m:s`` with an
  optional ``.`` and 1-6 fraction digits,
* ``D-M-Y`` and ``D/M/Y``,
* ``Y/M/D``.

``Y`` has 4 digits, ``M`` and ``D`` 1 or 2, ``h``, ``m`` and ``s`` exactly 2
(h <= 23, m and s <= 59) and the day must exist. Anything else is NULL. The
result is a timestamp without time zone, so the session time zone (and its
daylight-saving gaps) never shifts a value.

The text is first rewritten to one canonical ``Y-M-D[ h:m:s[.f]]`` shape
with a single regex test per form, split once, and assembled with
``try_make_timestamp_ntz``, which returns NULL for impossible days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procurelake.functions.text import strip

ISO_FORM = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
)
DAY_FIRST_FORM = r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})$"
YEAR_SLASH_FORM = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"


def _part(parts: Column, i: int) -> Column:
    return F.get(parts, F.lit(i))


def parse_date(c: str | Column) -> Column:
    """Timestamp (no zone) of a raw date string, or NULL."""
    t = strip(c)
    canon = (
        F.when(t.rlike(ISO_FORM), t)
        .when(t.rlike(DAY_FIRST_FORM), F.regexp_replace(t, DAY_FIRST_FORM, "$4-$3-$1"))
        .when(t.rlike(YEAR_SLASH_FORM), F.translate(t, "/", "-"))
    )
    parts = F.split(canon, "[-T :.]")
    hour = F.coalesce(_part(parts, 3), F.lit("0")).cast("int")
    minute = F.coalesce(_part(parts, 4), F.lit("0")).cast("int")
    sec = F.coalesce(_part(parts, 5), F.lit("0"))
    frac = F.coalesce(_part(parts, 6), F.lit("0"))
    seconds = F.concat(sec, F.lit("."), frac).cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(
        _part(parts, 0).cast("int"),
        _part(parts, 1).cast("int"),
        _part(parts, 2).cast("int"),
        hour,
        minute,
        seconds,
    )
    return F.when(
        canon.isNotNull() & (hour <= 23) & (minute <= 59) & (sec.cast("int") <= 59), ts
    )
