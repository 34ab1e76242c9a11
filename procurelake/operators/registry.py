"""Current state of each registered company.

The registry lists a company once per commercial year. ``upsert_companies``
merges a batch of yearly listings into a current-state table keyed by
``rut_cuerpo``: existing companies are updated when the batch has a later
year, new companies are inserted, and ``listings`` accumulates. Applying
batches one after another gives the same state as applying them at once.

The merge is one grouped aggregation over the union of state and batch:
each task keeps only its best row per company before the shuffle, so a
company listed many times costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ("rut_cuerpo", "rut_dv", "anio_comercial", "razon_social", "region",
                 "actividad_economica", "listings")
_VALUE_COLUMNS = ("rut_dv", "anio_comercial", "razon_social", "region", "actividad_economica")


def _rank(year_text: Column) -> Column:
    """Ordering of a listing: numeric year first (missing years lose), then
    the values, each with a present-first flag so the choice is repeatable."""
    year = year_text.try_cast("long")
    fields = [year.isNotNull().alias("has_year"), year.alias("year")]
    for name in _VALUE_COLUMNS:
        fields += [F.col(name).isNotNull().alias(f"has_{name}"), F.col(name).alias(name)]
    return F.struct(*fields)


def listings_as_state(silver_registry: DataFrame) -> DataFrame:
    """Registry rows with a body, shaped as state rows of one listing each."""
    return silver_registry.filter(F.col("rut_cuerpo").isNotNull()).select(
        *[F.col(c) for c in STATE_COLUMNS[:-1]], F.lit(1).cast("long").alias("listings"))


def upsert_companies(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` (silver registry rows) into ``state`` (current rows)."""
    incoming = listings_as_state(batch)
    rows = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    best = F.max(_rank(F.col("anio_comercial"))).alias("best")
    merged = rows.groupBy("rut_cuerpo").agg(best, F.sum("listings").alias("listings"))
    return merged.select(
        "rut_cuerpo", *[F.col(f"best.{c}").alias(c) for c in _VALUE_COLUMNS], "listings")
