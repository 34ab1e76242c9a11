"""Supplier consolidation, registry enrichment and key matching.

Suppliers appear in two facts under many spellings. Consolidation keeps
one row per (key, raw spelling, name, source); enrichment fills names and
adds region and activity from the company registry without adding rows;
the match rate measures how many fact rows find their key in a supplier
dimension.

Plans are built so that a supplier holding a third of all fact rows costs
no more than any other: facts are reduced to one row per key (with a
partial aggregate inside each task) before any join, and the registry is
reduced to one row per company before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions.rut import digits_key_to_long, rut_join_key

SUPPLIER_COLUMNS = ("rut_cuerpo_normalizado", "rut_original", "razon_social", "fuente",
                    "region", "actividad_economica")


def consolidate_suppliers(fact_tenders: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Distinct supplier spellings from both facts, tagged by source."""
    rut = F.col("rut_proveedor")
    tenders = (
        fact_tenders.filter(rut.isNotNull() & (rut != ""))
        .select(
            rut_join_key(rut).alias("rut_cuerpo_normalizado"),
            rut.alias("rut_original"),
            F.col("nombre_proveedor").alias("razon_social"),
        )
        .distinct()
        .withColumn("fuente", F.lit("licitaciones"))
    )
    body = F.col("RutSucursal_cuerpo")
    orders = (
        fact_orders.filter(body.isNotNull())
        .select(
            body.cast("string").alias("rut_cuerpo_normalizado"),
            F.concat(body.cast("string"), F.lit("-"), F.col("RutSucursal_dv")).alias("rut_original"),
            F.col("nombre_proveedor").alias("razon_social"),
        )
        .distinct()
        .withColumn("fuente", F.lit("ordenes"))
    )
    empty = F.lit(None).cast("string")
    return tenders.unionByName(orders).select(
        "rut_cuerpo_normalizado", "rut_original", "razon_social", "fuente",
        empty.alias("region"), empty.alias("actividad_economica"),
    )


def one_company_per_key(dim_companies: DataFrame) -> DataFrame:
    """One registry row per ``rut_cuerpo``: the smallest (name, region,
    activity) triple with missing values ordered last, so the three values
    always come from one row and the choice is repeatable. The group-by
    combines partially inside each task, so a company listed on many rows
    never gathers its rows in one place."""
    fields = ("nombre_empresa", "region", "actividad_economica")
    ordered = []
    for name in fields:
        ordered += [F.col(name).isNull().alias(f"{name}_missing"), F.col(name)]
    picked = F.min(F.struct(*ordered)).alias("pick")
    return (
        dim_companies.filter(F.col("rut_cuerpo").isNotNull())
        .groupBy("rut_cuerpo")
        .agg(picked)
        .select(
            "rut_cuerpo",
            F.col("pick.nombre_empresa").alias("reg_nombre"),
            F.col("pick.region").alias("reg_region"),
            F.col("pick.actividad_economica").alias("reg_actividad"),
        )
    )


def merge_registry(suppliers: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Update-only merge of the registry into the supplier list.

    A supplier matches when its key, dots removed and surrounding spaces
    ignored, is all digits and equals a registry ``rut_cuerpo``. Matched
    suppliers keep their name (or take the registry's when missing) and take
    the registry's region and activity; unmatched rows are unchanged. The
    row count never changes.
    """
    registry = one_company_per_key(dim_companies)
    keyed = suppliers.withColumn("_key", digits_key_to_long("rut_cuerpo_normalizado"))
    joined = keyed.join(registry, keyed["_key"] == registry["rut_cuerpo"], "left")
    matched = F.col("rut_cuerpo").isNotNull()
    return joined.select(
        "rut_cuerpo_normalizado",
        "rut_original",
        F.coalesce(F.col("razon_social"), F.when(matched, F.col("reg_nombre"))).alias("razon_social"),
        "fuente",
        F.when(matched, F.col("reg_region")).otherwise(F.col("region")).alias("region"),
        F.when(matched, F.col("reg_actividad")).otherwise(F.col("actividad_economica"))
        .alias("actividad_economica"),
    )


def _rate(fact_keys: DataFrame, dim_keys: DataFrame, table_name: str) -> DataFrame:
    per_key = fact_keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    keys = dim_keys.select(F.col("key").alias("dim_key")).distinct()
    joined = per_key.join(keys, per_key["key"] == keys["dim_key"], "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("eligible"),
        F.coalesce(F.sum(F.when(F.col("dim_key").isNotNull(), F.col("n"))), F.lit(0))
        .cast("long").alias("matched"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "eligible",
        "matched",
        F.when(F.col("eligible") > 0,
               F.round(F.col("matched") * 100.0 / F.col("eligible"), 2).cast("double"))
        .alias("match_pct"),
    )


def key_match_rate(fact_tenders: DataFrame, fact_orders: DataFrame,
                   supplier_dim: DataFrame, key_column: str = "rut_cuerpo_normalizado") -> DataFrame:
    """Share of fact rows with a supplier tax id whose key is in ``supplier_dim``.

    Each fact is first counted per key, so the join sees one row per
    distinct key however the rows are spread over suppliers.
    """
    dim_keys = supplier_dim.select(F.col(key_column).alias("key")).filter(F.col("key").isNotNull())
    rut = F.col("rut_proveedor")
    tender_keys = fact_tenders.filter(rut.isNotNull() & (rut != "")).select(
        rut_join_key(rut).alias("key"))
    body = F.col("RutSucursal_cuerpo")
    order_keys = fact_orders.filter(body.isNotNull()).select(body.cast("string").alias("key"))
    return _rate(tender_keys, dim_keys, "fact_licitaciones").unionByName(
        _rate(order_keys, dim_keys, "fact_ordenes_compra"))
