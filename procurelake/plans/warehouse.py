"""Silver and gold jobs, and the warehouse reports built on them.

Each job takes a Spark session and the folder holding the staged source
tables and returns a DataFrame. Jobs that publish write under the lake
folder of that source (see ``procurelake.session``) and return what they
published; report jobs stay lazy so Catalyst can prune every column the
report does not need, down to the Parquet scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake import sinks
from procurelake.lake import GOLD_SOURCES, Lake
from procurelake.operators import gold, reports
from procurelake.plans import sql_rules as _s

SILVER_SOURCES = ("registry", "bidders", "orders", "tenders")

# Catalog names of the published gold tables.
GOLD_TABLES = {
    "calendar": "dim_calendario",
    "companies": "dim_sii_empresas",
    "bidders": "dim_oferentes",
    "tenders": "fact_licitaciones",
    "orders": "fact_ordenes_compra",
}


def write_silver(lake: Lake, source: str) -> DataFrame:
    """Write one silver table as snappy Parquet and return it."""
    path = lake.path("silver", source)
    lake.write_layer(source, path, lambda: lake.silver_from_staged(source))
    return lake.spark.read.parquet(path)


def silver_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed company registry, written to the silver layer."""
    return write_silver(Lake.open(spark, source_dir), "registry")


def silver_bidders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpacked and typed bidder rows, written to the silver layer."""
    return write_silver(Lake.open(spark, source_dir), "bidders")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed purchase-order lines, written to the silver layer."""
    return write_silver(Lake.open(spark, source_dir), "orders")


def silver_tenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed tender rows, written to the silver layer."""
    return write_silver(Lake.open(spark, source_dir), "tenders")


def publish_gold(lake: Lake, table: str) -> DataFrame:
    """Publish one gold table, replacing any earlier one."""
    name = GOLD_TABLES[table]
    lake.write_layer(GOLD_SOURCES.get(table), lake.path("gold", name), lambda: lake.derive_gold(table),
                     lambda df, path: sinks.publish_table(lake.spark, df, name, path))
    return lake.spark.table(name)


def gold_dim_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company dimension, published as ``dim_sii_empresas``."""
    return publish_gold(Lake.open(spark, source_dir), "companies")


def gold_dim_bidders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bidder dimension, published as ``dim_oferentes``."""
    return publish_gold(Lake.open(spark, source_dir), "bidders")


def gold_fact_tenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tender fact, published as ``fact_licitaciones``."""
    return publish_gold(Lake.open(spark, source_dir), "tenders")


def gold_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact, published as ``fact_ordenes_compra``."""
    return publish_gold(Lake.open(spark, source_dir), "orders")


def gold_dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension 2022-2026, published as ``dim_calendario``."""
    return publish_gold(Lake.open(spark, source_dir), "calendar")


def warehouse_build(spark: SparkSession, source_dir: str, force: bool = False) -> DataFrame:
    """Publish the five gold tables from the silver layer and report rows.

    The silver tables are materialized first (complete ones are kept), so
    each gold table is a projection over typed Parquet instead of a fresh
    typing pass over the staged text. A gold table whose folder holds a
    complete write of the present data is re-registered instead of rebuilt,
    unless ``force``; the order fact is always rebuilt. Counts come from the
    published files' metadata.
    """
    from procurelake.plans.loads import build_silver_output

    lake = Lake.open(spark, source_dir)

    def build(table: str) -> None:
        source, path = GOLD_SOURCES.get(table), lake.path("gold", GOLD_TABLES[table])
        if source is not None:
            build_silver_output(lake, source, force)
        if force or table == "orders" or not lake.is_current(source, path):
            lake.write_layer(source, path, lambda: lake.derive_gold(table))

    # Each gold table needs only its own silver table, so it is written as soon
    # as that one is there, while others are still being typed. Then each is
    # registered in the catalog one after another.
    with ThreadPoolExecutor(max_workers=len(GOLD_TABLES)) as pool:
        list(pool.map(build, GOLD_TABLES))
    rows = []
    for table, name in GOLD_TABLES.items():
        published = sinks.register_table(spark, name, lake.path("gold", name))
        rows.append((name, published.count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def top_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five regions by registered company rows: raw registry -> silver ->
    company dimension -> grouped count."""
    return reports.top_regions(Lake.open(spark, source_dir).dim_companies())


def top_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five tender statuses by fact rows."""
    return reports.top_statuses(Lake.open(spark, source_dir).fact_tenders())


def null_dates_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five tender statuses among fact rows with no creation date."""
    return reports.null_dates_by_status(Lake.open(spark, source_dir).fact_tenders())


def null_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or empty keys per dimension before bad keys are removed."""
    lake = Lake.open(spark, source_dir)
    return reports.null_key_counts(
        gold.conform_companies(lake.silver_registry()),
        gold.conform_bidders(lake.silver_bidders()),
    )


def outlier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows above the ten-billion amount cap, per fact."""
    lake = Lake.open(spark, source_dir)
    return reports.outlier_counts(lake.fact_tenders(), lake.fact_orders())


def tender_status_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenders and rows per standard unit region and tender status."""
    return reports.tender_status_by_region(Lake.open(spark, source_dir).fact_tenders())


def staging_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each staged source table (repeats and all-NULL rows included)."""
    lake = Lake.open(spark, source_dir)
    counts = None
    for name in ("order_lines", "tender_lines", "registry_rows", "bidder_packed"):
        one = lake.staged(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# DuckDB statements of what the jobs above return, over the staged tables.

SILVER_ORDERS_SQL = _s.SILVER_ORDERS
SILVER_TENDERS_SQL = _s.SILVER_TENDERS
SILVER_REGISTRY_SQL = _s.SILVER_REGISTRY
SILVER_BIDDERS_SQL = _s.SILVER_BIDDERS
GOLD_DIM_COMPANIES_SQL = _s.GOLD_COMPANIES
GOLD_DIM_BIDDERS_SQL = _s.GOLD_BIDDERS
GOLD_FACT_TENDERS_SQL = _s.GOLD_TENDERS
GOLD_FACT_ORDERS_SQL = _s.GOLD_ORDERS

TOP_REGIONS_SQL = f"""SELECT region, count(*) AS empresas FROM ({_s.GOLD_COMPANIES})
 WHERE region IS NOT NULL AND region <> '' GROUP BY region
 ORDER BY empresas DESC, region ASC LIMIT 5"""

TOP_STATUSES_SQL = f"""SELECT estado, count(*) AS total FROM ({_s.GOLD_TENDERS})
 GROUP BY estado ORDER BY total DESC, estado ASC NULLS LAST LIMIT 5"""

NULL_DATES_BY_STATUS_SQL = f"""SELECT estado, count(*) AS total FROM ({_s.GOLD_TENDERS})
 WHERE FechaCreacion IS NULL GROUP BY estado ORDER BY total DESC, estado ASC NULLS LAST LIMIT 5"""

NULL_KEY_COUNTS_SQL = f"""SELECT 'dim_sii_empresas' AS table_name,
 count(*) FILTER (WHERE rut IS NULL OR trim(rut) = '') AS null_keys FROM ({_s.CONFORM_COMPANIES})
 UNION ALL SELECT 'dim_oferentes', count(*) FILTER (WHERE rut_oferente IS NULL OR trim(rut_oferente) = '')
 FROM ({_s.CONFORM_BIDDERS})"""

OUTLIER_COUNTS_SQL = f"""SELECT 'fact_licitaciones' AS table_name,
 count(*) FILTER (WHERE MontoEstimado > 10000000000) AS outliers FROM ({_s.GOLD_TENDERS})
 UNION ALL SELECT 'fact_ordenes_compra', count(*) FILTER (WHERE monto_total > 10000000000)
 FROM ({_s.GOLD_ORDERS})"""

TENDER_STATUS_BY_REGION_SQL = f"""SELECT region, estado, count(DISTINCT codigo_externo) AS tenders,
 count(*) AS rows FROM ({_s.GOLD_TENDERS}) GROUP BY region, estado"""

STAGING_ROW_COUNTS_SQL = """SELECT 'order_lines' AS source, count(*) AS rows FROM order_lines
 UNION ALL SELECT 'tender_lines', count(*) FROM tender_lines
 UNION ALL SELECT 'registry_rows', count(*) FROM registry_rows
 UNION ALL SELECT 'bidder_packed', count(*) FROM bidder_packed"""
