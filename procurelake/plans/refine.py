"""Refined layer: consolidated suppliers, clean and dated views, match rates.

``refine_warehouse`` publishes the supplier dimension and three views and
reports each published object's rows; the other jobs each return one of
those objects or reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelake import sinks
from procurelake.lake import GOLD_SOURCES, Lake
from procurelake.operators import reports, suppliers
from procurelake.plans import sql_rules as _s

SUPPLIER_DIMENSION = "dim_proveedores_consolidada"
VIEWS = {
    "v_fact_licitaciones_clean": "tender_amount_clean",
    "v_fact_ordenes_compra_clean": "order_amount_clean",
    "v_fact_licitaciones_dated": "tender_dated",
}


def consolidated_suppliers(lake: Lake) -> DataFrame:
    return suppliers.consolidate_suppliers(lake.fact_tenders(), lake.fact_orders())


def enriched_suppliers(lake: Lake) -> DataFrame:
    return suppliers.merge_registry(consolidated_suppliers(lake), lake.dim_companies())


def supplier_consolidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct supplier spellings of both facts, tagged by source."""
    return consolidated_suppliers(Lake.open(spark, source_dir))


def supplier_registry_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers enriched from the registry, published as the supplier dimension."""
    lake = Lake.open(spark, source_dir)
    return sinks.publish_table(spark, enriched_suppliers(lake), SUPPLIER_DIMENSION,
                               lake.path("refined", SUPPLIER_DIMENSION))


def supplier_key_match_rate(spark: SparkSession, source_dir: str,
                            supplier_dim: DataFrame | None = None) -> DataFrame:
    """Share of fact rows whose supplier key is in ``supplier_dim`` (by
    default the enriched supplier list)."""
    lake = Lake.open(spark, source_dir)
    dim = supplier_dim if supplier_dim is not None else enriched_suppliers(lake)
    return suppliers.key_match_rate(lake.fact_tenders(), lake.fact_orders(), dim)


def tender_amount_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tender fact without amount outliers, published as a view."""
    df = reports.tender_amount_clean(Lake.open(spark, source_dir).fact_tenders())
    return sinks.publish_view(df, "v_fact_licitaciones_clean")


def order_amount_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact without amount outliers, published as a view."""
    df = reports.order_amount_clean(Lake.open(spark, source_dir).fact_orders())
    return sinks.publish_view(df, "v_fact_ordenes_compra_clean")


def tender_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tender fact with a creation-date label, published as a view."""
    df = reports.tender_dated(Lake.open(spark, source_dir).fact_tenders())
    return sinks.publish_view(df, "v_fact_licitaciones_dated")


def refine_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the refined layer and report each published object's rows.

    The gold facts are read from their published folders when complete
    (built and published otherwise), so the views and the supplier
    dimension share one materialized fact instead of re-deriving it. The
    outlier, null-date and match-rate reports are written next to the
    refined objects.
    """
    lake = Lake.open(spark, source_dir)
    from procurelake.plans import warehouse

    facts = {}
    for table in ("tenders", "orders", "companies"):
        path = lake.path("gold", warehouse.GOLD_TABLES[table])
        if lake.is_current(GOLD_SOURCES[table], path):
            facts[table] = sinks.register_table(spark, warehouse.GOLD_TABLES[table], path)
        else:
            facts[table] = warehouse.publish_gold(lake, table)
    tenders, orders, companies = facts["tenders"], facts["orders"], facts["companies"]

    merged = suppliers.merge_registry(suppliers.consolidate_suppliers(tenders, orders), companies)
    dim = sinks.publish_table(spark, merged, SUPPLIER_DIMENSION,
                              lake.path("refined", SUPPLIER_DIMENSION))
    views = {
        "v_fact_licitaciones_clean": reports.tender_amount_clean(tenders),
        "v_fact_ordenes_compra_clean": reports.order_amount_clean(orders),
        "v_fact_licitaciones_dated": reports.tender_dated(tenders),
    }
    rows = [(SUPPLIER_DIMENSION, "table", dim.count())]
    for name, df in views.items():
        rows.append((name, "view", sinks.publish_view(df, name).count()))

    report_dir = lake.path("refined", "reports")
    sinks.write_parquet(reports.outlier_counts(tenders, orders), f"{report_dir}/outlier_counts")
    sinks.write_parquet(reports.null_dates_by_status(tenders), f"{report_dir}/null_dates_by_status")
    sinks.write_parquet(suppliers.key_match_rate(tenders, orders, dim),
                        f"{report_dir}/supplier_key_match_rate")
    return spark.createDataFrame(rows, "object_name string, kind string, rows bigint")


def catalog_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing check of a build: publish the warehouse and the refined layer,
    then count the rows of every published table and view."""
    from procurelake.plans import warehouse

    tables = [r["table_name"] for r in warehouse.warehouse_build(spark, source_dir).collect()]
    objects = [(name, "table") for name in tables] + [
        (r["object_name"], r["kind"]) for r in refine_warehouse(spark, source_dir).collect()]
    rows = [(name, kind, spark.table(name).count()) for name, kind in objects]
    return spark.createDataFrame(rows, "object_name string, kind string, rows bigint")


# DuckDB statements of what the jobs above return, over the staged tables.
SUPPLIER_CONSOLIDATE_SQL = f"""
SELECT rut_cuerpo_normalizado, rut_original, razon_social, fuente,
 CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS actividad_economica FROM (
 SELECT DISTINCT {_s.rut_join_key('rut_proveedor')} AS rut_cuerpo_normalizado,
  rut_proveedor AS rut_original, nombre_proveedor AS razon_social, 'licitaciones' AS fuente
 FROM ({_s.GOLD_TENDERS}) WHERE rut_proveedor IS NOT NULL AND rut_proveedor <> ''
 UNION ALL
 SELECT DISTINCT CAST(RutSucursal_cuerpo AS VARCHAR), CAST(RutSucursal_cuerpo AS VARCHAR) || '-' || RutSucursal_dv,
  nombre_proveedor, 'ordenes'
 FROM ({_s.GOLD_ORDERS}) WHERE RutSucursal_cuerpo IS NOT NULL)"""

_REGISTRY_ONE_PER_KEY = f"""SELECT rut_cuerpo,
 min({{'nm': nombre_empresa IS NULL, 'n': nombre_empresa, 'rm': region IS NULL, 'r': region,
      'am': actividad_economica IS NULL, 'a': actividad_economica}}) AS pick
 FROM ({_s.GOLD_COMPANIES}) WHERE rut_cuerpo IS NOT NULL GROUP BY rut_cuerpo"""

SUPPLIER_REGISTRY_MERGE_SQL = f"""
SELECT s.rut_cuerpo_normalizado, s.rut_original,
 coalesce(s.razon_social, CASE WHEN r.rut_cuerpo IS NOT NULL THEN r.pick.n END) AS razon_social,
 s.fuente,
 CASE WHEN r.rut_cuerpo IS NOT NULL THEN r.pick.r ELSE s.region END AS region,
 CASE WHEN r.rut_cuerpo IS NOT NULL THEN r.pick.a ELSE s.actividad_economica END AS actividad_economica
FROM ({SUPPLIER_CONSOLIDATE_SQL}) s
LEFT JOIN ({_REGISTRY_ONE_PER_KEY}) r
 ON (CASE WHEN regexp_full_match(trim(replace(s.rut_cuerpo_normalizado, '.', '')), '^[0-9]+$')
      THEN try_cast(trim(replace(s.rut_cuerpo_normalizado, '.', '')) AS BIGINT) END) = r.rut_cuerpo"""


def _match_sql(keys_sql: str, name: str) -> str:
    return f"""SELECT '{name}' AS table_name, count(*) AS eligible,
 count(*) FILTER (WHERE key IN (SELECT rut_cuerpo_normalizado FROM dim)) AS matched,
 CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (
   WHERE key IN (SELECT rut_cuerpo_normalizado FROM dim)) / count(*), 2) END AS match_pct
 FROM ({keys_sql})"""


SUPPLIER_KEY_MATCH_RATE_SQL = (
    f"WITH dim AS ({SUPPLIER_REGISTRY_MERGE_SQL}) "
    + _match_sql(f"SELECT {_s.rut_join_key('rut_proveedor')} AS key FROM ({_s.GOLD_TENDERS}) "
                 "WHERE rut_proveedor IS NOT NULL AND rut_proveedor <> ''", "fact_licitaciones")
    + " UNION ALL "
    + _match_sql(f"SELECT CAST(RutSucursal_cuerpo AS VARCHAR) AS key FROM ({_s.GOLD_ORDERS}) "
                 "WHERE RutSucursal_cuerpo IS NOT NULL", "fact_ordenes_compra")
)

TENDER_AMOUNT_CLEAN_SQL = f"""SELECT *, MontoEstimado AS monto_estimado_limpio
 FROM ({_s.GOLD_TENDERS}) WHERE MontoEstimado IS NULL OR MontoEstimado <= 10000000000"""

ORDER_AMOUNT_CLEAN_SQL = f"""SELECT *, monto_total AS monto_total_limpio
 FROM ({_s.GOLD_ORDERS}) WHERE monto_total IS NULL OR monto_total <= 10000000000"""

TENDER_DATED_SQL = f"""SELECT *, coalesce(CAST(FechaCreacion AS VARCHAR), 'Sin Fecha (No Adjudicada)')
 AS fecha_creacion_gestionada FROM ({_s.GOLD_TENDERS})"""

REFINE_WAREHOUSE_SQL = f"""
SELECT 'dim_proveedores_consolidada' AS object_name, 'table' AS kind, count(*) AS rows
 FROM ({SUPPLIER_REGISTRY_MERGE_SQL})
UNION ALL SELECT 'v_fact_licitaciones_clean', 'view', count(*) FROM ({TENDER_AMOUNT_CLEAN_SQL})
UNION ALL SELECT 'v_fact_ordenes_compra_clean', 'view', count(*) FROM ({ORDER_AMOUNT_CLEAN_SQL})
UNION ALL SELECT 'v_fact_licitaciones_dated', 'view', count(*) FROM ({TENDER_DATED_SQL})"""
