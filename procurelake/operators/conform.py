"""Header conformance for staged files whose layouts drift.

Monthly exports spell the same column differently (spaces, case, accents)
and add or drop columns over the years. ``conform_headers`` renames each
column whose folded spelling (accents removed, lower case, spaces and
underscores dropped) equals a canonical name; ``union_by_name`` combines
the monthly tables by name, a column missing from a month being NULL.
Renaming works on column names only (driver-side metadata), never on rows.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain(name: str) -> str:
    """The name without accents."""
    return "".join(ch for ch in unicodedata.normalize("NFD", name) if not unicodedata.combining(ch))


def fold(name: str) -> str:
    return plain(name).lower().replace(" ", "").replace("_", "")


def conform_headers(df: DataFrame, canonical: tuple[str, ...] | list[str]) -> DataFrame:
    """Rename columns to their canonical spelling; others keep their name.
    When two columns fold to the same canonical name, the first one wins."""
    by_fold = {fold(c): c for c in canonical}
    taken: set[str] = set()
    cols = []
    for name in df.columns:
        target = by_fold.get(fold(name))
        if target is None or target in taken:
            cols.append(F.col(f"`{name}`"))
        else:
            taken.add(target)
            cols.append(F.col(f"`{name}`").alias(target))
    return df.select(*cols)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing from a frame is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
