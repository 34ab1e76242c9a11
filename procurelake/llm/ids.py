"""Row identity for tables whose id may be missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers from here on stand for rows without an id.
_UNNAMED = 2**62


def node_of(doc_id: Column, text: Column) -> Column:
    """The id, or for rows without one a number made of their text, above
    any id in use."""
    return F.coalesce(doc_id.cast("long"), F.lit(_UNNAMED) + F.pmod(F.xxhash64(text), F.lit(2**61)))


def row_node(*columns: str) -> Column:
    """A number made of the columns' values, below those for rows without an
    id. Filters tell rows apart by it, as sources may number theirs alike."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def id_of(node: Column) -> Column:
    """The id behind a node; NULL for rows without one."""
    return F.when(node < F.lit(_UNNAMED), node)
