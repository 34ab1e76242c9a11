"""Data-quality audit jobs over the staged and silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from procurelake.lake import Lake
from procurelake.operators import audits, silver
from procurelake.plans import sql_rules as _s
from procurelake.sources import tables

# Tax-id columns audited, as (staged table, column, reported source name).
RUT_SOURCES = (
    ("order_lines", "RutUnidadCompra", "order_lines.RutUnidadCompra"),
    ("order_lines", "RutSucursal", "order_lines.RutSucursal"),
    ("tender_lines", "RutUnidad", "tender_lines.RutUnidad"),
    ("tender_lines", "RutProveedor", "tender_lines.RutProveedor"),
    ("bidders", "rut_raw", "bidders.rut_raw"),
)

# Region columns mapped through the alias table, as (staged table, column).
REGION_SOURCES = (
    ("order_lines", "RegionUnidadCompra"),
    ("order_lines", "RegionProveedor"),
    ("tender_lines", "RegionUnidad"),
    ("registry_rows", "region"),
    ("bidders", "region_empresa"),
    ("bidders", "region_organismo"),
)


def _frame(lake: Lake, table: str) -> DataFrame:
    if table == "bidders":
        return lake.bidders_unpacked()
    return lake.staged(table)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rut_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw tax-id spelling, split, formatted, validated and keyed."""
    lake = Lake.open(spark, source_dir)
    # The distinct shuffles the spellings over all cores before they are parsed.
    spellings = audits.rut_spellings([_frame(lake, t).select(c)
                                      for t, c, _ in RUT_SOURCES])
    return audits.rut_parse(spellings)


def rut_check_digit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank, valid and invalid tax ids per source column."""
    lake = Lake.open(spark, source_dir)
    return _union([audits.rut_check_audit(_frame(lake, t), c, name) for t, c, name in RUT_SOURCES])


def registry_check_digit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid, wrong and unusable check characters in the registry."""
    return audits.registry_check_digit_audit(Lake.open(spark, source_dir).silver_registry())


def date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, parsed and failed values of every raw date column."""
    lake = Lake.open(spark, source_dir)
    return _union([
        audits.date_audit(lake.staged("order_lines"), "order_lines", silver.ORDERS.dates),
        audits.date_audit(lake.staged("tender_lines"), "tender_lines", silver.TENDERS.dates),
        audits.date_audit(lake.staged("registry_rows"), "registry_rows",
                          silver.REGISTRY.dates),
        audits.date_audit(lake.bidders_unpacked(), "bidders", silver.BIDDERS.dates),
    ])


def amount_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, parsed and failed values, range and sum of every raw amount
    and quantity column."""
    lake = Lake.open(spark, source_dir)
    return _union([
        audits.amount_audit(lake.staged("order_lines"), "order_lines",
                            silver.ORDERS.amounts),
        audits.amount_audit(lake.staged("tender_lines"), "tender_lines",
                            silver.TENDERS.amounts),
        audits.amount_audit(lake.bidders_unpacked(), "bidders", silver.BIDDERS.amounts),
    ])


def null_token_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that cleaning turns into NULL, per table, column and token."""
    lake = Lake.open(spark, source_dir)
    return _union([audits.null_token_audit(lake.staged(t), t)
                   for t in tables.SOURCE_TABLES])


def region_alias_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct region spelling mapped to its standard name."""
    lake = Lake.open(spark, source_dir)
    return audits.region_alias_mapping([_frame(lake, t).select(c)
                                        for t, c in REGION_SOURCES])


STAGED_COLUMNS = {
    "registry": tables.REGISTRY_COLUMNS,
    "bidders": silver.BIDDER_FIELDS + ("source_file",),
    "orders": tables.ORDER_LINE_COLUMNS,
    "tenders": tables.TENDER_LINE_COLUMNS,
}


def silver_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types before and after typing and NULL percentage per silver column."""
    lake = Lake.open(spark, source_dir)
    return _union([audits.null_profile(lake.silver(src), STAGED_COLUMNS[src], src)
                   for src in ("registry", "bidders", "orders", "tenders")])


# DuckDB statements of what the jobs above return, over the staged tables.
def _rut_frame_sql(table: str) -> str:
    return _s.BIDDER_UNPACK_SQL_FROM if table == "bidders" else table


RUT_PARSE_SQL = (
    "SELECT raw, " + _s.rut_body("raw") + " AS body, " + _s.rut_dv("raw") + " AS dv, "
    + "CASE WHEN " + _s.rut_body("raw") + " IS NOT NULL AND " + _s.rut_dv("raw")
    + " IS NOT NULL THEN printf('%05d', " + _s.rut_body("raw") + ") || '-' || "
    + _s.rut_dv("raw") + " END AS formatted, "
    + _s.rut_valid(_s.rut_body("raw"), _s.rut_dv("raw")) + " AS valid, "
    + _s.rut_join_key("raw") + " AS join_key FROM (SELECT DISTINCT raw FROM ("
    + " UNION ALL ".join(f"SELECT {_s.q(c)} AS raw FROM {_rut_frame_sql(t)}" for t, c, _ in RUT_SOURCES)
    + ") WHERE raw IS NOT NULL)"
)

RUT_CHECK_DIGIT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, count(*) AS rows,
 count(*) FILTER (WHERE NOT ({_s.rut_body(_s.q(c))} IS NOT NULL AND {_s.rut_dv(_s.q(c))} IS NOT NULL)) AS blank,
 count(*) FILTER (WHERE {_s.rut_body(_s.q(c))} IS NOT NULL AND {_s.rut_dv(_s.q(c))} IS NOT NULL
   AND {_s.rut_valid(_s.rut_body(_s.q(c)), _s.rut_dv(_s.q(c)))}) AS valid,
 count(*) FILTER (WHERE {_s.rut_body(_s.q(c))} IS NOT NULL AND {_s.rut_dv(_s.q(c))} IS NOT NULL
   AND NOT {_s.rut_valid(_s.rut_body(_s.q(c)), _s.rut_dv(_s.q(c)))}) AS invalid
 FROM {_rut_frame_sql(t)}""" for t, c, name in RUT_SOURCES)

REGISTRY_CHECK_DIGIT_AUDIT_SQL = f"""SELECT count(*) AS rows,
 count(*) FILTER (WHERE NOT usable) AS unusable,
 count(*) FILTER (WHERE usable AND {_s.expected_dv('rut_cuerpo')} = upper(rut_dv)) AS valid,
 count(*) FILTER (WHERE usable AND {_s.expected_dv('rut_cuerpo')} <> upper(rut_dv)) AS wrong
 FROM (SELECT *, coalesce(rut_cuerpo IS NOT NULL AND rut_dv IS NOT NULL
   AND regexp_full_match(upper(rut_dv), '^[0-9K]$'), false) AS usable FROM ({_s.SILVER_REGISTRY}))"""


def _audit_sql(table_sql: str, table_name: str, columns, parser, kind: str) -> str:
    parts = []
    for c in columns:
        extra = (", min(_p) AS min_value, max(_p) AS max_value, sum(_p) AS sum_value"
                 if kind == "amount" else ", min(_p) AS min_ts, max(_p) AS max_ts")
        parts.append(
            f"SELECT '{table_name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE _c IS NULL) AS null_in, "
            f"count(*) FILTER (WHERE _p IS NOT NULL) AS parsed, "
            f"count(*) FILTER (WHERE _c IS NOT NULL AND _p IS NULL) AS failed{extra} "
            f"FROM (SELECT _c, {parser('_c')} AS _p FROM (SELECT {_s.clean(_s.q(c))} AS _c FROM {table_sql}))")
    return " UNION ALL ".join(parts)


DATE_PARSE_AUDIT_SQL = " UNION ALL ".join([
    _audit_sql("order_lines", "order_lines", silver.ORDERS.dates, _s.parse_date, "date"),
    _audit_sql("tender_lines", "tender_lines", silver.TENDERS.dates, _s.parse_date, "date"),
    _audit_sql("registry_rows", "registry_rows", silver.REGISTRY.dates, _s.parse_date, "date"),
    _audit_sql(_s.BIDDER_UNPACK_SQL_FROM, "bidders", silver.BIDDERS.dates, _s.parse_date, "date"),
])

AMOUNT_PARSE_AUDIT_SQL = " UNION ALL ".join([
    _audit_sql("order_lines", "order_lines", silver.ORDERS.amounts, _s.parse_amount, "amount"),
    _audit_sql("tender_lines", "tender_lines", silver.TENDERS.amounts, _s.parse_amount, "amount"),
    _audit_sql(_s.BIDDER_UNPACK_SQL_FROM, "bidders", silver.BIDDERS.amounts, _s.parse_amount, "amount"),
])


def _token_sql(table: str, columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {_s.token(_s.q(c))} AS token, "
        f"count(*) AS hits FROM {table} WHERE {_s.token(_s.q(c))} IS NOT NULL GROUP BY 3"
        for c in columns)


NULL_TOKEN_AUDIT_SQL = " UNION ALL ".join([
    _token_sql("order_lines", tables.ORDER_LINE_COLUMNS),
    _token_sql("tender_lines", tables.TENDER_LINE_COLUMNS),
    _token_sql("registry_rows", tables.REGISTRY_COLUMNS),
    _token_sql("bidder_packed", tables.BIDDER_PACKED_COLUMNS),
])

REGION_ALIAS_MAPPING_SQL = (
    "SELECT region_key, " + _s.standardize_upper("region_key") + " AS standardized, "
    + _s.region_matched("region_key") + " AS matched, count(*) AS rows FROM ("
    + " UNION ALL ".join(f"SELECT upper({_s.clean(_s.q(c))}) AS region_key FROM {_rut_frame_sql(t)}"
                         for t, c in REGION_SOURCES)
    + ") WHERE region_key IS NOT NULL GROUP BY region_key"
)


def _profile_sql(source: str, silver_sql: str, columns_types) -> str:
    return " UNION ALL ".join(
        f"SELECT '{source}' AS source, '{c}' AS column_name, 'string' AS type_before, "
        f"'{t}' AS type_after, CASE WHEN count(*) = 0 THEN 0.0 ELSE "
        f"CAST(round(CAST(count(*) FILTER (WHERE {_s.q(c)} IS NULL) AS DECIMAL(38,6)) * 100 / count(*), 2) AS DOUBLE) END AS null_pct "
        f"FROM ({silver_sql})" for c, t in columns_types)


def _types(spec, columns) -> list[tuple[str, str]]:
    out = []
    for c in columns:
        if c in spec.dates:
            out.append((c, "timestamp_ntz"))
        elif c in spec.amounts:
            out.append((c, "double"))
        elif c in spec.integers:
            out.append((c, "bigint"))
        else:
            out.append((c, "string"))
    return out


SILVER_NULL_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("registry", _s.SILVER_REGISTRY, _types(silver.REGISTRY, tables.REGISTRY_COLUMNS)),
    _profile_sql("bidders", _s.SILVER_BIDDERS, _types(silver.BIDDERS, STAGED_COLUMNS["bidders"])),
    _profile_sql("orders", _s.SILVER_ORDERS, _types(silver.ORDERS, tables.ORDER_LINE_COLUMNS)),
    _profile_sql("tenders", _s.SILVER_TENDERS, _types(silver.TENDERS, tables.TENDER_LINE_COLUMNS)),
])
