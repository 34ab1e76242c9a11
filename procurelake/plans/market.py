"""Market analysis jobs over order lines, tenders and the company registry.
A line or row that was delivered more than once counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelake import sinks
from procurelake.lake import Lake
from procurelake.operators import market, scoring
from procurelake.operators.analytics import distinct_lines
from procurelake.plans import sql_rules as _s
from procurelake.plans.analytics import ORDER_LINES_DEDUP_SQL

SPEND_CUBE_TABLE = "spend_cube"


def order_header_line_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header net amount of each purchase order against the sum of its lines."""
    return market.order_header_line_gap(
        distinct_lines(Lake.open(spark, source_dir).silver_orders(), ["ID", "TotalNetoOC", "totalLineaNeto"]))


def tender_award_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Awarded quantity and value of each tender against its estimate."""
    return market.tender_award_amounts(
        distinct_lines(Lake.open(spark, source_dir).silver_tenders(), ["CodigoExterno", "CantidadAdjudicada", "ValorTotalOfertado", "MontoEstimado"]))


def supplier_registry_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current registry state of each supplier with purchase orders."""
    lake = Lake.open(spark, source_dir)
    return market.supplier_registry_status(lake.fact_orders(), lake.silver_registry())


def market_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concentration of purchases on suppliers per year and product segment."""
    return market.market_concentration(
        distinct_lines(Lake.open(spark, source_dir).silver_orders(), ["FechaCreacion", "RutSucursal_cuerpo", "codigoProductoONU", "totalLineaNeto"]))


def spend_by_company_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public spending per year and sales band of the suppliers."""
    lake = Lake.open(spark, source_dir)
    return market.spend_by_company_size(
        distinct_lines(lake.silver_orders(), ["FechaCreacion", "RutSucursal_cuerpo", "ID", "totalLineaNeto"]), lake.silver_registry())


def tender_award_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from closing to award, and late awards, per buying organisation."""
    return market.tender_award_delays(Lake.open(spark, source_dir).fact_tenders())


def co_bidding_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies that meet in the same tenders, and how often each wins."""
    return market.co_bidding_pairs(Lake.open(spark, source_dir).dim_bidders())


def procurement_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly indicators of purchases, tenders and competition."""
    lake = Lake.open(spark, source_dir)
    return market.procurement_kpis(
        distinct_lines(lake.silver_orders(), ["FechaCreacion", "ID", "RutUnidadCompra_cuerpo", "RutSucursal_cuerpo", "totalLineaNeto"]),
        lake.fact_tenders(), lake.dim_bidders())


def spend_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending by month, region and order type with all subtotals, published
    as table ``spend_cube``."""
    lake = Lake.open(spark, source_dir)
    cube = market.spend_cube(distinct_lines(lake.silver_orders(), market.CUBE_COLUMNS))
    return sinks.publish_version(spark, cube, SPEND_CUBE_TABLE, lake.path("refined", SPEND_CUBE_TABLE))


def order_supplier_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the registry's state of the supplier at that time."""
    lake = Lake.open(spark, source_dir)
    lines = distinct_lines(lake.silver_orders(), ["ID", "IDItem", "FechaCreacion", "totalLineaNeto", "RutSucursal_cuerpo"])
    return market.order_supplier_as_of(lines, lake.silver_registry())


def supplier_segments(spark: SparkSession, source_dir: str, segments: int = 5) -> DataFrame:
    """Suppliers in segments of similar size and reach."""
    lake = Lake.open(spark, source_dir)
    lines = distinct_lines(lake.silver_orders(), ["ID", "RutUnidadCompra_cuerpo", "RutSucursal_cuerpo", "totalLineaNeto"])
    sizes = sinks.write_and_read(spark, market.supplier_sizes(lines).orderBy("supplier"), lake.path("refined", "_supplier_sizes"))
    return sinks.write_and_read(spark, market.supplier_segments(sizes, segments), lake.path("refined", "supplier_segments"))


def supplier_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers scored by participation, awards, orders and registry state."""
    lake = Lake.open(spark, source_dir)
    lines = distinct_lines(lake.silver_orders(), ["ID", "RutUnidadCompra_cuerpo", "RutSucursal_cuerpo", "totalLineaNeto"])
    return scoring.supplier_scores(lake.silver_bidders(), market.supplier_sizes(lines), market.latest_listings(lake.silver_registry()))


def award_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each bid is awarded, from what was known beforehand."""
    lake = Lake.open(spark, source_dir)
    bids = scoring.bid_features(lake.silver_bidders(), market.latest_listings(lake.silver_registry()))
    return scoring.award_chances(sinks.write_and_read(spark, bids, lake.path("refined", "_bid_features")))


# DuckDB statements of what the jobs above return, over the staged tables.
SPEND_DASHBOARD_CUBE_SQL = f"""WITH lines AS (SELECT CAST(year(FechaCreacion) AS INT) AS year,
 CAST(month(FechaCreacion) AS INT) AS month, {_s.standardize_upper("upper(RegionUnidadCompra)")} AS region,
 upper(Tipo) AS tipo, * FROM ({ORDER_LINES_DEDUP_SQL}))
SELECT CASE grouping(year, month, region, tipo) WHEN 15 THEN 'total' ELSE concat_ws(',',
 CASE grouping(year) WHEN 0 THEN 'year' END, CASE grouping(month) WHEN 0 THEN 'month' END,
 CASE grouping(region) WHEN 0 THEN 'region' END, CASE grouping(tipo) WHEN 0 THEN 'tipo' END) END AS level,
 year, month, region, tipo, count(DISTINCT ID) AS orders, count(DISTINCT RutUnidadCompra_cuerpo) AS buyers,
 count(DISTINCT RutSucursal_cuerpo) AS suppliers, sum(totalLineaNeto) AS spend
FROM lines GROUP BY GROUPING SETS ({", ".join(f"({', '.join(keys)})" for keys in market.CUBE_LEVELS)})"""

ORDER_SUPPLIER_AS_OF_SQL = f"""WITH lines AS (SELECT row_number() OVER () AS line, * FROM ({ORDER_LINES_DEDUP_SQL})),
listings AS (SELECT *, CAST(anio_comercial AS INT) AS year FROM ({_s.SILVER_REGISTRY})
 WHERE rut_cuerpo IS NOT NULL AND regexp_full_match(anio_comercial, '[0-9]{{4}}')),
latest AS (SELECT line, max(r.year) AS year FROM lines JOIN listings r
 ON rut_cuerpo = RutSucursal_cuerpo AND r.year <= year(FechaCreacion) GROUP BY line)
SELECT any_value(l.ID) AS ID, any_value(l.IDItem) AS IDItem, any_value(l.FechaCreacion) AS FechaCreacion,
 any_value(l.totalLineaNeto) AS totalLineaNeto, any_value(l.RutSucursal_cuerpo) AS supplier,
 any_value(t.year) AS registry_year, max(r.tramo_ventas) AS sales_band, max(r.n_trabajadores) AS workers,
 max(r.actividad_economica) AS activity,
 CASE WHEN any_value(t.year) IS NOT NULL THEN count(*) FILTER (r.fecha_termino_de_giro <= l.FechaCreacion) > 0 END AS closed
FROM lines l LEFT JOIN latest t ON t.line = l.line
LEFT JOIN listings r ON r.rut_cuerpo = l.RutSucursal_cuerpo AND r.year = t.year GROUP BY l.line"""
