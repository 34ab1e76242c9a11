"""Standard Chilean region names.

Region text arrives as canonical names, official long names, abbreviations
and free spellings. Cleaned, upper-cased text is looked up in a fixed alias
table; a match gives the canonical name and anything else keeps its own
upper-cased text. Matching is exact and accent-sensitive.

The table has 35 fixed entries, so the lookup is compiled into the
expression as a literal map: it runs inside the scan's code-generated stage
with no join and no shuffle, whatever the size of the table being
standardized. ``alias_table`` exposes the same entries as a DataFrame for
reports and for publishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.text import as_col, clean

# The 16 canonical region names; each is its own alias.
CANONICAL_REGIONS = (
    "ARICA Y PARINACOTA",
    "TARAPACA",
    "ANTOFAGASTA",
    "ATACAMA",
    "COQUIMBO",
    "VALPARAISO",
    "BIOBIO",
    "LA ARAUCANIA",
    "LOS LAGOS",
    "AYSEN",
    "MAGALLANES",
    "METROPOLITANA",
    "OHIGGINS",
    "MAULE",
    "NUBLE",
    "LOS RIOS",
)

# The 19 variant spellings and the canonical name each stands for.
REGION_VARIANTS = (
    ("REGIÓN METROPOLITANA", "METROPOLITANA"),
    ("METROPOLITANA DE SANTIAGO", "METROPOLITANA"),
    ("RM", "METROPOLITANA"),
    ("SANTIAGO", "METROPOLITANA"),
    ("REGIÓN DE TARAPACÁ", "TARAPACA"),
    ("REGIÓN DE ANTOFAGASTA", "ANTOFAGASTA"),
    ("REGIÓN DE ATACAMA", "ATACAMA"),
    ("REGIÓN DE COQUIMBO", "COQUIMBO"),
    ("REGIÓN DE VALPARAÍSO", "VALPARAISO"),
    ("REGIÓN DEL BIOBÍO", "BIOBIO"),
    ("REGIÓN DE LA ARAUCANÍA", "LA ARAUCANIA"),
    ("REGIÓN DE LOS LAGOS", "LOS LAGOS"),
    ("REGIÓN DE AYSÉN", "AYSEN"),
    ("REGIÓN DE MAGALLANES Y LA ANTÁRTICA CHILENA", "MAGALLANES"),
    ("REGIÓN METROPOLITANA DE SANTIAGO", "METROPOLITANA"),
    ("REGIÓN DEL LIBERTADOR GENERAL BERNARDO OHIGGINS", "OHIGGINS"),
    ("REGIÓN DEL MAULE", "MAULE"),
    ("REGIÓN DE ÑUBLE", "NUBLE"),
    ("REGIÓN DE LOS RIOS", "LOS RIOS"),
)


def region_aliases() -> list[tuple[str, str]]:
    """All (alias, canonical) pairs: canonical names first, then variants."""
    return [(name, name) for name in CANONICAL_REGIONS] + list(REGION_VARIANTS)


def _alias_map() -> Column:
    items = []
    for alias, canonical in region_aliases():
        items += [F.lit(alias), F.lit(canonical)]
    return F.create_map(*items)


def region_key(c: str | Column) -> Column:
    """Cleaned, upper-cased region text: the lookup key."""
    return F.upper(clean(c))


def lookup_region(key: str | Column) -> Column:
    """Canonical name for an upper-cased key, or NULL when it is no alias."""
    return F.try_element_at(_alias_map(), as_col(key))


def standardize_upper(key: str | Column) -> Column:
    """Standard name of an already upper-cased key (NULL stays NULL)."""
    k = as_col(key)
    return F.coalesce(lookup_region(k), k)


def standardize_region(c: str | Column) -> Column:
    """Standard name of raw region text: clean, upper-case, look up."""
    return standardize_upper(region_key(c))


def alias_table(spark: SparkSession) -> DataFrame:
    """The alias table as ``(nombre_original, nombre_estandarizado)``."""
    return spark.createDataFrame(
        region_aliases(), "nombre_original string, nombre_estandarizado string"
    )


# Alias tables up to this many rows are broadcast; larger ones are joined
# with a shuffle on the key.
BROADCAST_ALIAS_ROWS = 100_000


def standardize_with_table(df: DataFrame, column: str, aliases: DataFrame,
                           output: str = "region",
                           broadcast_rows: int = BROADCAST_ALIAS_ROWS) -> DataFrame:
    """Standardize ``column`` through an alias table of
    ``(nombre_original, nombre_estandarizado)`` that may change or grow.

    Keys are the cleaned, upper-cased text; unmatched keys keep their own
    text. The alias table is reduced to one row per alias first, so the
    join never multiplies rows. It is broadcast only when its row count is
    within ``broadcast_rows``; beyond that both sides are shuffled on the key.
    """
    one_per_alias = aliases.groupBy(F.col("nombre_original").alias("_alias")).agg(
        F.min("nombre_estandarizado").alias("_standard"))
    small = one_per_alias.limit(broadcast_rows + 1).count() <= broadcast_rows
    right = F.broadcast(one_per_alias) if small else one_per_alias
    keyed = df.withColumn("_key", region_key(F.col(f"`{column}`")))
    joined = keyed.join(right, keyed["_key"] == right["_alias"], "left")
    return joined.withColumn(output, F.coalesce(F.col("_standard"), F.col("_key"))).drop(
        "_key", "_alias", "_standard")
