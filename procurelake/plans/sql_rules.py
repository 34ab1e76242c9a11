"""The cleaning and parsing rules written as DuckDB SQL expressions.

These state, in plain SQL over the staged tables, what the Spark jobs
compute, so tests can compare a job's output with an independent
statement of its result. Each function takes a SQL expression (usually a
quoted column name) and returns a SQL expression.
"""

from __future__ import annotations

# Written out here rather than taken from the jobs, so that a wrong value there
# shows. Code points of white space; values that mean nothing.
_SPACES = [*range(9, 14), *range(28, 33), 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
WS = " || ".join(f"chr({c})" for c in _SPACES)
TOKENS = "'', 'NULL', 'NONE', 'NA', 'N/A', '-'"

# Standard region names, and the other spellings of each.
_REGIONS = {
    "ARICA Y PARINACOTA": [],
    "TARAPACA": ["REGIÓN DE TARAPACÁ"],
    "ANTOFAGASTA": ["REGIÓN DE ANTOFAGASTA"],
    "ATACAMA": ["REGIÓN DE ATACAMA"],
    "COQUIMBO": ["REGIÓN DE COQUIMBO"],
    "VALPARAISO": ["REGIÓN DE VALPARAÍSO"],
    "METROPOLITANA": ["RM", "SANTIAGO", "METROPOLITANA DE SANTIAGO", "REGIÓN METROPOLITANA", "REGIÓN METROPOLITANA DE SANTIAGO"],
    "OHIGGINS": ["REGIÓN DEL LIBERTADOR GENERAL BERNARDO OHIGGINS"],
    "MAULE": ["REGIÓN DEL MAULE"],
    "NUBLE": ["REGIÓN DE ÑUBLE"],
    "BIOBIO": ["REGIÓN DEL BIOBÍO"],
    "LA ARAUCANIA": ["REGIÓN DE LA ARAUCANÍA"],
    "LOS RIOS": ["REGIÓN DE LOS RIOS"],
    "LOS LAGOS": ["REGIÓN DE LOS LAGOS"],
    "AYSEN": ["REGIÓN DE AYSÉN"],
    "MAGALLANES": ["REGIÓN DE MAGALLANES Y LA ANTÁRTICA CHILENA"],
}
_ALIASES = [(alias, name) for name, others in _REGIONS.items() for alias in [name, *others]]


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def clean(x: str) -> str:
    return f"(CASE WHEN upper({strip(x)}) IN ({TOKENS}) THEN NULL ELSE {strip(x)} END)"


def token(x: str) -> str:
    return f"(CASE WHEN upper({strip(x)}) IN ({TOKENS}) THEN upper({strip(x)}) END)"


_ISO = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
        r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?$")
_DMY_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_DMY_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"


def _ts(t: str, pattern: str, y: str, m: str, d: str, time: bool) -> str:
    names = "['a', 'b', 'c', 'h', 'mi', 's', 'f']" if time else "['a', 'b', 'c']"
    g = f"regexp_extract({t}, '{pattern}', {names})"
    day = (f"try_cast(lpad({g}.{y}, 4, '0') || '-' || lpad({g}.{m}, 2, '0') || '-' || "
           f"lpad({g}.{d}, 2, '0') AS DATE)")
    if not time:
        return f"CAST({day} AS TIMESTAMP)"
    h, mi, s, f = f"{g}.h", f"{g}.mi", f"{g}.s", f"{g}.f"
    micros = (f"(CASE WHEN {h} = '' THEN 0 ELSE CAST({h} AS BIGINT) * 3600000000 "
              f"+ CAST({mi} AS BIGINT) * 60000000 + CAST({s} AS BIGINT) * 1000000 "
              f"+ CAST(rpad(CASE WHEN {f} = '' THEN '0' ELSE {f} END, 6, '0') AS BIGINT) END)")
    valid = f"({h} = '' OR (CAST({h} AS INT) <= 23 AND CAST({mi} AS INT) <= 59 AND CAST({s} AS INT) <= 59))"
    return f"(CASE WHEN {valid} THEN CAST({day} AS TIMESTAMP) + to_microseconds({micros}) END)"


def parse_date(x: str) -> str:
    t = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_ISO}') THEN {_ts(t, _ISO, 'a', 'b', 'c', True)} "
        f"WHEN regexp_full_match({t}, '{_DMY_DASH}') THEN {_ts(t, _DMY_DASH, 'c', 'b', 'a', False)} "
        f"WHEN regexp_full_match({t}, '{_DMY_SLASH}') THEN {_ts(t, _DMY_SLASH, 'c', 'b', 'a', False)} "
        f"WHEN regexp_full_match({t}, '{_YMD_SLASH}') THEN {_ts(t, _YMD_SLASH, 'a', 'b', 'c', False)} END)"
    )


_SCI = r"^-?[0-9]+(\.[0-9]+)?[eE][-+]?[0-9]+$"
_DEC = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_amount(x: str) -> str:
    t = f"replace(replace({strip(x)}, '$', ''), ' ', '')"
    dots = f"(length({t}) - length(replace({t}, '.', '')))"
    normal = (f"(CASE WHEN strpos({t}, ',') > 0 THEN replace(replace({t}, '.', ''), ',', '.') "
              f"WHEN {dots} >= 2 THEN replace({t}, '.', '') ELSE {t} END)")
    return (f"(CASE WHEN regexp_full_match({t}, '{_SCI}') THEN try_cast({t} AS DOUBLE) "
            f"WHEN regexp_full_match({normal}, '{_DEC}') THEN try_cast({normal} AS DOUBLE) END)")


def parse_integer(x: str) -> str:
    v = clean(x)
    cut = (f"(CASE WHEN regexp_full_match({v}, '^-?[0-9]+\\.[0-9]{{1,2}}$') "
           f"THEN split_part({v}, '.', 1) ELSE {v} END)")
    digits = f"regexp_replace({cut}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({digits}) > 0 THEN try_cast({digits} AS BIGINT) END)"


def parse_plain_long(x: str) -> str:
    v = clean(x)
    return f"(CASE WHEN regexp_full_match({v}, '^[0-9]+$') THEN try_cast({v} AS BIGINT) END)"


def _chars(x: str) -> str:
    return f"regexp_replace(upper({x}), '[^0-9K]', '', 'g')"


def rut_body(x: str) -> str:
    c = _chars(x)
    body = f"left({c}, length({c}) - 1)"
    return (f"(CASE WHEN length({c}) >= 2 AND NOT contains({body}, 'K') "
            f"THEN try_cast({body} AS BIGINT) END)")


def rut_dv(x: str) -> str:
    c = _chars(x)
    return (f"(CASE WHEN length({c}) = 1 THEN {c} "
            f"WHEN {rut_body(x)} IS NOT NULL THEN right({c}, 1) END)")


def expected_dv(body: str) -> str:
    digits = f"reverse(CAST({body} AS VARCHAR))"
    total = (f"list_sum([CAST(substr({digits}, i, 1) AS INTEGER) * (2 + (i - 1) % 6) "
             f"FOR i IN range(1, length({digits}) + 1)])")
    r = f"(11 - ({total}) % 11)"
    return f"(CASE WHEN {body} IS NULL THEN NULL WHEN {r} = 11 THEN '0' WHEN {r} = 10 THEN 'K' ELSE CAST({r} AS VARCHAR) END)"


def rut_valid(body: str, dv: str) -> str:
    return f"coalesce({expected_dv(body)} = {dv}, false)"


def rut_join_key(x: str) -> str:
    return f"replace(split_part({x}, '-', 1), '.', '')"


def standardize_upper(key: str) -> str:
    whens = " ".join(f"WHEN {lit(a)} THEN {lit(c)}" for a, c in _ALIASES)
    return f"(CASE {key} {whens} ELSE {key} END)"


def region_matched(key: str) -> str:
    keys = ", ".join(lit(a) for a, _ in _ALIASES)
    return f"({key} IN ({keys}))"


BIDDER_FIELDS_SQL = (
    "id_licitacion", "rut_raw", "razon_social", "region_empresa", "comuna_empresa",
    "adjudicado", "monto_contrato", "monto_estimado", "n_competidores",
    "fecha_publicacion", "fecha_adjudicacion", "fecha_extraccion",
    "status_adjudicacion", "nombre_organismo", "region_organismo", "rubro_licitacion",
)


def _unquote(field: str) -> str:
    inner = f"replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"')"
    value = f"(CASE WHEN left({field}, 1) = '\"' AND length({field}) >= 2 AND right({field}, 1) = '\"' THEN {inner} ELSE {field} END)"
    return f"nullif({value}, '')"


# A CSV field (quoted, with "" as a literal quote, or bare) and its comma.
_CSV_FIELD = r'("(?:[^"]|"")*"|[^,"]*),'

BIDDER_UNPACK_SQL_FROM = (
    "(SELECT "
    + ", ".join(
        f"{_unquote(f'_f[{i + 1}]')} AS {name}" for i, name in enumerate(BIDDER_FIELDS_SQL)
    )
    + ", source_file FROM (SELECT regexp_extract_all(raw_line || ',', '"
    + _CSV_FIELD
    + "', 1) AS _f, source_file FROM bidder_packed))"
)


def silver_select(table: str, columns, dates=(), amounts=(), integers=(), ruts=(),
                  derived=()) -> str:
    """DuckDB SELECT typing ``table`` the way the silver jobs do: an inner
    SELECT cleans every column (and keeps raw tax ids), the outer one parses."""
    inner = [f"{clean(q(c))} AS {q(c)}" for c in columns]
    inner += [f"{q(c)} AS {q('_raw_' + c)}" for c, _ in ruts]
    inner += [f"{q(src)} AS {q('_src_' + new)}" for new, src, _ in derived]
    exprs = []
    for c in columns:
        if c in dates:
            exprs.append(f"{parse_date(q(c))} AS {q(c)}")
        elif c in amounts:
            exprs.append(f"{parse_amount(q(c))} AS {q(c)}")
        elif c in integers:
            exprs.append(f"{parse_integer(q('_raw_int_' + c))} AS {q(c)}")
            inner.append(f"{q(c)} AS {q('_raw_int_' + c)}")
        else:
            exprs.append(q(c))
    for c, prefix in ruts:
        exprs.append(f"{rut_body(q('_raw_' + c))} AS {q(prefix + '_cuerpo')}")
        exprs.append(f"{rut_dv(q('_raw_' + c))} AS {q(prefix + '_dv')}")
    rules = {"plain_long": parse_plain_long, "integer": parse_integer, "clean": clean}
    for new, source, rule in derived:
        exprs.append(f"{rules[rule](q('_src_' + new))} AS {q(new)}")
    return f"SELECT {', '.join(exprs)} FROM (SELECT {', '.join(inner)} FROM {table})"


# Silver and gold layers as DuckDB SELECTs over the staged tables; query
# oracles use them as common table expressions.
def _silver(table: str, spec_name: str) -> str:
    from procurelake.operators.silver import SPECS
    from procurelake.sources import tables

    columns = {
        "orders": tables.ORDER_LINE_COLUMNS,
        "tenders": tables.TENDER_LINE_COLUMNS,
        "registry": tables.REGISTRY_COLUMNS,
        "bidders": BIDDER_FIELDS_SQL + ("source_file",),
    }[spec_name]
    s = SPECS[spec_name]
    return silver_select(table, columns, s.dates, s.amounts, s.integers, s.ruts, s.derived)


SILVER_ORDERS = _silver("order_lines", "orders")
SILVER_TENDERS = _silver("tender_lines", "tenders")
SILVER_REGISTRY = _silver("registry_rows", "registry")
SILVER_BIDDERS = _silver(BIDDER_UNPACK_SQL_FROM, "bidders")


def _std(x: str) -> str:
    return standardize_upper(f"upper({x})")


CONFORM_COMPANIES = f"""SELECT upper(razon_social) AS nombre_empresa, trim(rut) AS rut,
 rut_cuerpo, rut_dv, {_std('region')} AS region, upper(comuna) AS comuna,
 upper(provincia) AS provincia, upper(actividad_economica) AS actividad_economica,
 upper(rubro_economico) AS rubro, fecha_inicio_de_actividades_vige AS fecha_inicio,
 fecha_termino_de_giro AS fecha_termino, n_trabajadores, tramo_ventas
 FROM ({SILVER_REGISTRY})"""

GOLD_COMPANIES = f"SELECT * FROM ({CONFORM_COMPANIES}) WHERE length(trim(rut)) >= 3"

CONFORM_BIDDERS = f"""SELECT trim(id_licitacion) AS id_licitacion, trim(upper(rut_raw)) AS rut_oferente,
 rut_cuerpo, rut_dv, upper(razon_social) AS razon_social, {_std('region_empresa')} AS region,
 upper(comuna_empresa) AS comuna, adjudicado, monto_contrato, monto_estimado, n_competidores,
 fecha_publicacion, fecha_adjudicacion, fecha_extraccion,
 upper(status_adjudicacion) AS status_adjudicacion, upper(nombre_organismo) AS nombre_organismo,
 upper(region_organismo) AS region_organismo, upper(rubro_licitacion) AS rubro
 FROM ({SILVER_BIDDERS})"""

GOLD_BIDDERS = f"SELECT * FROM ({CONFORM_BIDDERS}) WHERE length(trim(rut_oferente)) >= 3"

GOLD_TENDERS = f"""SELECT trim(CodigoExterno) AS codigo_externo, trim(Codigo) AS codigo,
 trim(Link) AS link, trim(Nombre) AS nombre, trim(Descripcion) AS descripcion,
 upper(Estado) AS estado, upper(CodigoEstado) AS codigo_estado, upper(Tipo) AS tipo,
 upper(TipoConvocatoria) AS tipo_convocatoria, upper(NombreOrganismo) AS organismo,
 upper(NombreUnidad) AS unidad, upper(DireccionUnidad) AS direccion,
 upper(ComunaUnidad) AS comuna, {_std('RegionUnidad')} AS region, upper(sector) AS sector,
 FechaCreacion, FechaCierre, FechaPublicacion, FechaAdjudicacion, FechaEstimadaAdjudicacion,
 FechaActoAperturaTecnica, FechaActoAperturaEconomica, MontoEstimado,
 MontoEstimadoAdjudicado AS monto_adjudicado, ValorTotalOfertado AS monto_ofertado,
 MontoUnitarioOferta AS monto_unitario, Cantidad AS cantidad,
 CantidadAdjudicada AS cantidad_adjudicada, RutUnidad_cuerpo, RutUnidad_dv,
 RutProveedor_cuerpo, RutProveedor_dv, trim(NombreProveedor) AS nombre_proveedor,
 trim(RutProveedor) AS rut_proveedor, trim(MonedaAdquisicion) AS moneda,
 trim(Modalidad) AS modalidad, trim(FuenteFinanciamiento) AS fuente_financiamiento
 FROM ({SILVER_TENDERS}) WHERE length(trim(CodigoExterno)) >= 1"""

GOLD_ORDERS = f"""SELECT trim(ID) AS id_oc, trim(Codigo) AS codigo, trim(Link) AS link,
 trim(Nombre) AS nombre, upper(Estado) AS estado, upper(Tipo) AS tipo,
 upper(codigoEstado) AS codigo_estado, upper(EstadoProveedor) AS estado_proveedor,
 FechaCreacion, FechaEnvio, FechaAceptacion, FechaCancelacion,
 MontoTotalOC AS monto_total, TotalNetoOC AS monto_neto, upper(UnidadCompra) AS nombre_unidad,
 {_std('RegionUnidadCompra')} AS region, upper(CiudadUnidadCompra) AS ciudad,
 upper(PaisUnidadCompra) AS pais, trim(NombreProveedor) AS nombre_proveedor,
 upper(RegionProveedor) AS region_proveedor, RutUnidadCompra_cuerpo, RutUnidadCompra_dv,
 RutSucursal_cuerpo, RutSucursal_dv, trim(IDItem) AS IDItem,
 trim(codigoProductoONU) AS codigoProductoONU, cantidad, trim(UnidadMedida) AS unidad_medida,
 precioNeto AS precio_neto, totalLineaNeto AS monto_linea
 FROM ({SILVER_ORDERS}) WHERE length(trim(ID)) >= 1"""
