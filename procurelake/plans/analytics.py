"""Analytical jobs over the warehouse: order and tender headers, duplicate
and late lines, monthly counts, spend, competition, registry checks,
approximate statistics, the current company state and bidder sampling."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake import sinks
from procurelake.lake import Lake
from procurelake.operators import analytics, entities, registry, reports, sampling, silver
from procurelake.plans import sql_rules as _s
from procurelake.session import shared_root
from procurelake.sources import tables


def order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per purchase order with its header amounts taken once."""
    return analytics.order_headers(Lake.open(spark, source_dir).fact_orders())


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines delivered more than once, in one file or several."""
    return analytics.duplicate_order_lines(Lake.open(spark, source_dir).staged("order_lines"))


def order_lines_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order lines without delivered copies, written to the silver layer."""
    lake = Lake.open(spark, source_dir)
    return sinks.write_and_read(spark, analytics.dedup_lines(lake.silver_orders()),
                                lake.path("silver", "orders_dedup"))


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per lag between creation month and delivering file's month."""
    return analytics.late_order_lines(Lake.open(spark, source_dir).silver_orders())


def orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and lines per calendar month, with working-day lines."""
    lake = Lake.open(spark, source_dir)
    return analytics.orders_by_month(lake.fact_orders(), lake.dim_calendar())


def buyer_spend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net line amount per buying unit and creation month."""
    return analytics.buyer_spend_by_month(Lake.open(spark, source_dir).fact_orders())


def supplier_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and amount per supplier, with registry membership."""
    lake = Lake.open(spark, source_dir)
    return analytics.supplier_spend(lake.fact_orders(), lake.dim_companies())


def tender_competition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, offers, bidders and awarded rows per tender."""
    return analytics.tender_competition(Lake.open(spark, source_dir).fact_tenders())


def tender_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per tender with its header values taken once."""
    return analytics.tender_headers(Lake.open(spark, source_dir).fact_tenders())


def registry_duplicate_ruts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry tax ids on more than one row."""
    return analytics.registry_duplicate_ruts(Lake.open(spark, source_dir).silver_registry())


def bidder_tender_link_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of bidder rows whose tender exists in the tender fact."""
    lake = Lake.open(spark, source_dir)
    return analytics.bidder_tender_link_rate(lake.dim_bidders(), lake.fact_tenders())


def supplier_award_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bids, tenders, awards and award rate per bidding company."""
    return analytics.supplier_award_summary(Lake.open(spark, source_dir).dim_bidders())


def approx_distinct_suppliers_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct suppliers per buying-unit region."""
    return analytics.approx_distinct_suppliers_by_region(Lake.open(spark, source_dir).fact_orders())


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per region."""
    return analytics.approx_amount_quantiles(Lake.open(spark, source_dir).fact_orders())


CURRENT_STATE_TABLE = "empresas_estado_actual"


def merge_company_state(lake: Lake) -> str:
    """Merge registry files that no earlier run merged into the current state
    of the companies and return its folder.

    Each merge writes a new state next to the list of the files in it, the
    state last, so a stopped run leaves the one before in force and no file
    counts twice. When a merged file has changed or gone, the state is built
    anew from all files.
    """
    spark, base = lake.spark, lake.path("refined", CURRENT_STATE_TABLE)
    states = sorted(p for p in sinks.list_children(spark, base) if sinks.is_complete(spark, f"{p}/companies"))
    present = sinks.source_files(spark, tables.source_path(lake.source_dir, "registry_rows"))
    new = f"{base}/state-{time.time_ns():020d}"
    sinks.write_parquet(present, f"{new}/files")
    pending, state = spark.read.parquet(f"{new}/files"), None
    if states:
        merged = spark.read.parquet(f"{states[-1]}/files")
        if merged.join(pending, pending.columns, "left_anti").isEmpty():
            pending = pending.join(merged, pending.columns, "left_anti")
            if pending.isEmpty():
                return f"{states[-1]}/companies"
            state = spark.read.parquet(f"{states[-1]}/companies")
    rows = lake.staged("registry_rows").withColumn("file", F.col("_metadata.file_path"))
    batch = silver.silver_registry(rows.join(pending.select("file"), "file", "left_semi").drop("file"))
    sinks.write_parquet(registry.upsert_companies(state, batch), f"{new}/companies")
    return f"{new}/companies"


def company_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row per company: new registry files are merged into the state
    that earlier runs left, which is published as a table."""
    return sinks.register_table(spark, CURRENT_STATE_TABLE, merge_company_state(Lake.open(spark, source_dir)))


def bidder_unpack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bidder lines split into their sixteen fields."""
    return Lake.open(spark, source_dir).bidders_unpacked()


def bidder_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                  seed: int = 42) -> DataFrame:
    """Repeatable seeded sample of bidder rows, without replacement."""
    staged = Lake.open(spark, source_dir).staged("bidder_packed")
    with_id = staged.select("*", sampling.row_identity(staged).alias("_row_id"))
    unpacked = silver.unpack_bidders(with_id)
    sample = sampling.exact_sample(unpacked, F.col("_row_id"), fraction, seed)
    return sample.drop("_row_id")


def supplier_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier tax ids grouped into entities linked by shared company names."""
    shared_root(spark)  # makes sure a checkpoint folder is set
    lake = Lake.open(spark, source_dir)
    edges = entities.name_edges([
        lake.silver_tenders().select("RutProveedor_cuerpo", "NombreProveedor"),
        lake.silver_orders().select("RutSucursal_cuerpo", "NombreProveedor"),
        lake.silver_bidders().select("rut_cuerpo", "razon_social"),
    ])
    return entities.resolve_entities(edges)


def amount_anomaly_detection(spark: SparkSession, source_dir: str,
                             cap: float = reports.OUTLIER_CAP) -> DataFrame:
    """Fact rows whose amount is beyond the outlier cap, one row per flagged
    row: which fact, its key, the amount and how many times the cap it is."""
    lake = Lake.open(spark, source_dir)
    return reports.amount_anomalies(lake.fact_tenders(), lake.fact_orders(), cap)


# DuckDB statements of what the jobs above return, over the staged tables.
ORDER_HEADERS_SQL = f"""
WITH f AS ({_s.GOLD_ORDERS}),
t AS (SELECT id_oc, monto_total AS v, count(*) AS c FROM f WHERE monto_total IS NOT NULL GROUP BY ALL),
tm AS (SELECT id_oc, arg_max(v, (c, v)) AS v FROM t GROUP BY id_oc),
n AS (SELECT id_oc, monto_neto AS v, count(*) AS c FROM f WHERE monto_neto IS NOT NULL GROUP BY ALL),
nm AS (SELECT id_oc, arg_max(v, (c, v)) AS v FROM n GROUP BY id_oc),
g AS (SELECT id_oc, count(*) AS lines, count(DISTINCT IDItem) AS items,
  coalesce(count(DISTINCT monto_total) > 1 OR count(DISTINCT monto_neto) > 1, false) AS amounts_conflict
  FROM f GROUP BY id_oc)
SELECT g.id_oc, g.lines, g.items, tm.v AS monto_total, nm.v AS monto_neto, g.amounts_conflict
FROM g LEFT JOIN tm ON g.id_oc IS NOT DISTINCT FROM tm.id_oc LEFT JOIN nm ON g.id_oc IS NOT DISTINCT FROM nm.id_oc"""

_ORDER_LINE_COLUMNS = ", ".join(_s.q(c) for c in (
    "ID", "Codigo", "Link", "Nombre", "Estado", "Tipo", "codigoEstado", "EstadoProveedor",
    "FechaCreacion", "FechaEnvio", "FechaAceptacion", "FechaCancelacion",
    "MontoTotalOC", "MontoTotalOC_PesosChilenos", "TotalNetoOC",
    "UnidadCompra", "RutUnidadCompra", "RegionUnidadCompra", "CiudadUnidadCompra",
    "PaisUnidadCompra", "NombreProveedor", "RutSucursal", "RegionProveedor",
    "IDItem", "codigoProductoONU", "UnidadMedida", "cantidad", "precioNeto", "totalLineaNeto"))

DUPLICATE_ORDER_LINES_SQL = f"""SELECT ID, IDItem, count(*) AS copies,
 count(DISTINCT source_file) AS files FROM order_lines
 GROUP BY {_ORDER_LINE_COLUMNS} HAVING count(*) >= 2"""

ORDER_LINES_DEDUP_SQL = f"""SELECT {_ORDER_LINE_COLUMNS}, min(source_file) AS source_file,
 RutUnidadCompra_cuerpo, RutUnidadCompra_dv, RutSucursal_cuerpo, RutSucursal_dv
 FROM ({_s.SILVER_ORDERS})
 GROUP BY {_ORDER_LINE_COLUMNS}, RutUnidadCompra_cuerpo, RutUnidadCompra_dv, RutSucursal_cuerpo, RutSucursal_dv"""

LATE_ORDER_LINES_SQL = f"""SELECT CAST(
 CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([0-9]{{4}})-([0-9]{{2}})', 1) AS INT) * 12
 + CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([0-9]{{4}})-([0-9]{{2}})', 2) AS INT)
 - (year(FechaCreacion) * 12 + month(FechaCreacion)) AS INT) AS lag_months, count(*) AS lines
 FROM ({_s.SILVER_ORDERS}) GROUP BY 1"""

ORDERS_BY_MONTH_SQL = f"""SELECT CAST(year(FechaCreacion) AS INT) AS anno, CAST(month(FechaCreacion) AS INT) AS mes,
 (['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
   'Noviembre','Diciembre'])[month(FechaCreacion)] AS nombre_mes,
 count(DISTINCT id_oc) AS orders, count(*) AS lines,
 count(*) FILTER (WHERE dayofweek(FechaCreacion) NOT IN (0, 6)) AS working_day_lines
 FROM ({_s.GOLD_ORDERS})
 WHERE CAST(FechaCreacion AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
 GROUP BY 1, 2, 3"""

BUYER_SPEND_BY_MONTH_SQL = f"""SELECT RutUnidadCompra_cuerpo AS buyer, CAST(year(FechaCreacion) AS INT) AS year,
 CAST(month(FechaCreacion) AS INT) AS month, count(*) AS lines, sum(monto_linea) AS spend
 FROM ({_s.GOLD_ORDERS}) WHERE RutUnidadCompra_cuerpo IS NOT NULL AND FechaCreacion IS NOT NULL
 GROUP BY 1, 2, 3"""

SUPPLIER_SPEND_SQL = f"""SELECT RutSucursal_cuerpo AS supplier, count(DISTINCT id_oc) AS orders,
 count(*) AS lines, sum(monto_linea) AS spend,
 RutSucursal_cuerpo IN (SELECT rut_cuerpo FROM ({_s.GOLD_COMPANIES}) WHERE rut_cuerpo IS NOT NULL) AS registered
 FROM ({_s.GOLD_ORDERS}) WHERE RutSucursal_cuerpo IS NOT NULL GROUP BY 1"""

TENDER_COMPETITION_SQL = f"""SELECT codigo_externo, count(*) AS rows, count(RutProveedor_cuerpo) AS offers,
 count(DISTINCT RutProveedor_cuerpo) AS bidders,
 count(*) FILTER (WHERE cantidad_adjudicada > 0) AS awarded_rows
 FROM ({_s.GOLD_TENDERS}) GROUP BY codigo_externo"""


def _mode_cte(col: str, larger: bool) -> str:
    """Most frequent non-NULL value per tender; ties to the larger value when
    ``larger``, else to the smaller one."""
    tie = "v" if larger else "dense_rank() OVER (PARTITION BY codigo_externo ORDER BY v DESC)"
    return (f"(SELECT codigo_externo, arg_max(v, (c, tie)) AS v FROM (SELECT *, {tie} AS tie FROM ("
            f"SELECT codigo_externo, {col} AS v, count(*) AS c FROM f WHERE {col} IS NOT NULL "
            f"GROUP BY ALL)) GROUP BY codigo_externo)")


TENDER_HEADERS_SQL = f"""
WITH f AS ({_s.GOLD_TENDERS}),
g AS (SELECT codigo_externo, count(*) AS rows, min(FechaCreacion) AS FechaCreacion,
  min(FechaPublicacion) AS FechaPublicacion FROM f GROUP BY codigo_externo)
SELECT g.codigo_externo, g.rows, e.v AS estado, r.v AS region, o.v AS organismo,
 m.v AS MontoEstimado, g.FechaCreacion, g.FechaPublicacion
FROM g
LEFT JOIN {_mode_cte('estado', False)} e ON g.codigo_externo IS NOT DISTINCT FROM e.codigo_externo
LEFT JOIN {_mode_cte('region', False)} r ON g.codigo_externo IS NOT DISTINCT FROM r.codigo_externo
LEFT JOIN {_mode_cte('organismo', False)} o ON g.codigo_externo IS NOT DISTINCT FROM o.codigo_externo
LEFT JOIN {_mode_cte('MontoEstimado', True)} m ON g.codigo_externo IS NOT DISTINCT FROM m.codigo_externo"""

REGISTRY_DUPLICATE_RUTS_SQL = f"""SELECT rut_cuerpo, count(*) AS rows,
 count(DISTINCT (rut, dv, razon_social, tramo_segun_ventas, numero_de_trabajadores_dependie,
  fecha_inicio_de_actividades_vige, fecha_termino_de_giro, fecha_primera_inscripcion_de_ac,
  tipo_termino_de_giro, tipo_de_contribuyente, subtipo_de_contribuyente, region, provincia, comuna,
  actividad_economica, rubro_economico, anio_comercial, rut_cuerpo, rut_dv, tramo_ventas,
  n_trabajadores)) AS distinct_rows,
 count(DISTINCT anio_comercial) AS years, count(DISTINCT razon_social) AS names
 FROM ({_s.SILVER_REGISTRY}) WHERE rut_cuerpo IS NOT NULL GROUP BY rut_cuerpo HAVING count(*) >= 2"""

BIDDER_TENDER_LINK_RATE_SQL = f"""SELECT count(*) AS bidder_rows,
 count(*) FILTER (WHERE id_licitacion IN (SELECT codigo_externo FROM ({_s.GOLD_TENDERS}) WHERE codigo_externo IS NOT NULL)) AS linked,
 CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE id_licitacion IN
   (SELECT codigo_externo FROM ({_s.GOLD_TENDERS}) WHERE codigo_externo IS NOT NULL)) / count(*), 2) END AS link_pct
 FROM ({_s.GOLD_BIDDERS})"""

SUPPLIER_AWARD_SUMMARY_SQL = f"""SELECT rut_cuerpo, count(*) AS bids,
 count(DISTINCT id_licitacion) AS tenders,
 count(*) FILTER (WHERE upper(trim(adjudicado)) IN ('SI', '1', 'TRUE')) AS awards,
 count(*) FILTER (WHERE upper(trim(adjudicado)) IN ('SI', '1', 'TRUE')) / count(*) AS award_rate
 FROM ({_s.GOLD_BIDDERS}) WHERE rut_cuerpo IS NOT NULL GROUP BY rut_cuerpo"""

BIDDER_UNPACK_SQL = f"SELECT * FROM {_s.BIDDER_UNPACK_SQL_FROM}"

COMPANY_CURRENT_STATE_SQL = f"""SELECT rut_cuerpo, best.rut_dv AS rut_dv, best.anio_comercial AS anio_comercial,
 best.razon_social AS razon_social, best.region AS region,
 best.actividad_economica AS actividad_economica, listings FROM (
 SELECT rut_cuerpo, count(*) AS listings, max({{
   'hy': try_cast(anio_comercial AS BIGINT) IS NOT NULL, 'y': try_cast(anio_comercial AS BIGINT),
   'h1': rut_dv IS NOT NULL, 'rut_dv': rut_dv,
   'h2': anio_comercial IS NOT NULL, 'anio_comercial': anio_comercial,
   'h3': razon_social IS NOT NULL, 'razon_social': razon_social,
   'h4': region IS NOT NULL, 'region': region,
   'h5': actividad_economica IS NOT NULL, 'actividad_economica': actividad_economica}}) AS best
 FROM ({_s.SILVER_REGISTRY}) WHERE rut_cuerpo IS NOT NULL GROUP BY rut_cuerpo)"""

AMOUNT_ANOMALY_DETECTION_SQL = f"""
SELECT 'fact_licitaciones' AS table_name, codigo_externo AS record_key, 'MontoEstimado' AS amount_column,
 MontoEstimado AS amount, MontoEstimado / 10000000000 AS times_cap
 FROM ({_s.GOLD_TENDERS}) WHERE MontoEstimado > 10000000000
UNION ALL
SELECT 'fact_ordenes_compra', id_oc, 'monto_total', monto_total, monto_total / 10000000000
 FROM ({_s.GOLD_ORDERS}) WHERE monto_total > 10000000000"""
