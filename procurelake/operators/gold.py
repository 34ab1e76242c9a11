"""Gold conformance: silver tables -> dimensions and facts.

Each builder is one projection plus a key filter over a silver table:
columns are renamed, categories upper-cased, regions standardized through
the fixed alias lookup, typed values carried over, and rows with an unusable
key removed before publishing. Silver text is already stripped, so trimming
is implied. Monthly inputs whose columns drift are combined by name before
conforming; an absent column becomes NULL of its gold type.

None of these shuffle: they are ``Scan -> Filter -> Project`` stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.regions import standardize_upper

# Spanish month names, January first.
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
    "Septiembre", "Octubre", "Noviembre", "Diciembre",
)
# Spanish weekday names without accents, Sunday first.
WEEKDAY_NAMES = ("Domingo", "Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado")

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def _col(df: DataFrame, name: str, dtype: str = "string") -> Column:
    if name in df.columns:
        return F.col(f"`{name}`")
    return F.lit(None).cast(dtype)


def _up(df: DataFrame, name: str) -> Column:
    return F.upper(_col(df, name))


def _region(df: DataFrame, name: str) -> Column:
    return standardize_upper(F.upper(_col(df, name)))


def _trimmed(df: DataFrame):
    def pick(name: str, alias: str) -> Column:
        return F.trim(_col(df, name)).alias(alias)
    return pick


def _upper(df: DataFrame):
    def pick(name: str, alias: str) -> Column:
        return _up(df, name).alias(alias)
    return pick


def _double(df: DataFrame):
    def pick(name: str, alias: str) -> Column:
        return _col(df, name, "double").alias(alias)
    return pick


def key_is_usable(key: Column, min_length: int = 1) -> Column:
    """Key neither NULL nor empty after trimming, and at least ``min_length``."""
    k = F.trim(key)
    return k.isNotNull() & (F.length(k) >= F.lit(max(min_length, 1)))


def dim_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                 end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day between ``start`` and ``end`` inclusive.

    The bounds are parameters, so the table is bounded by them and not by any
    data; generating it is one small task.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("fecha")
    )
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    weekdays = F.array(*[F.lit(d) for d in WEEKDAY_NAMES])
    dow = F.dayofweek("fecha")  # 1 = Sunday
    return days.select(
        "fecha",
        F.year("fecha").alias("anno"),
        F.month("fecha").alias("mes"),
        F.dayofmonth("fecha").alias("dia"),
        F.element_at(months, F.month("fecha")).alias("nombre_mes"),
        F.concat(F.lit("Q"), F.quarter("fecha").cast("string")).alias("trimestre"),
        F.element_at(weekdays, dow).alias("dia_semana"),
        F.when(dow.isin(1, 7), 0).otherwise(1).cast("int").alias("es_dia_laboral"),
    )


def conform_companies(silver_registry: DataFrame, *carried: str) -> DataFrame:
    """Company dimension columns over every silver registry row (no key
    filter). ``carried`` columns come first, as they are, here and below."""
    s = silver_registry
    return s.select(
        *carried,
        _up(s, "razon_social").alias("nombre_empresa"),
        F.trim(_col(s, "rut")).alias("rut"),
        _col(s, "rut_cuerpo", "long").alias("rut_cuerpo"),
        _col(s, "rut_dv").alias("rut_dv"),
        _region(s, "region").alias("region"),
        _up(s, "comuna").alias("comuna"),
        _up(s, "provincia").alias("provincia"),
        _up(s, "actividad_economica").alias("actividad_economica"),
        _up(s, "rubro_economico").alias("rubro"),
        _col(s, "fecha_inicio_de_actividades_vige", "timestamp_ntz").alias("fecha_inicio"),
        _col(s, "fecha_termino_de_giro", "timestamp_ntz").alias("fecha_termino"),
        _col(s, "n_trabajadores", "long").alias("n_trabajadores"),
        _col(s, "tramo_ventas", "long").alias("tramo_ventas"),
    )


def dim_companies(silver_registry: DataFrame, *carried: str) -> DataFrame:
    """Company dimension; rows whose rut is shorter than 3 characters go."""
    c = conform_companies(silver_registry, *carried)
    return c.filter(key_is_usable(F.col("rut"), 3))


def conform_bidders(silver_bidders: DataFrame, *carried: str) -> DataFrame:
    """Bidder dimension columns over every silver bidder row (no key filter)."""
    s = silver_bidders
    return s.select(
        *carried,
        F.trim(_col(s, "id_licitacion")).alias("id_licitacion"),
        F.trim(_up(s, "rut_raw")).alias("rut_oferente"),
        _col(s, "rut_cuerpo", "long").alias("rut_cuerpo"),
        _col(s, "rut_dv").alias("rut_dv"),
        _up(s, "razon_social").alias("razon_social"),
        _region(s, "region_empresa").alias("region"),
        _up(s, "comuna_empresa").alias("comuna"),
        _col(s, "adjudicado").alias("adjudicado"),
        _col(s, "monto_contrato", "double").alias("monto_contrato"),
        _col(s, "monto_estimado", "double").alias("monto_estimado"),
        _col(s, "n_competidores", "long").alias("n_competidores"),
        _col(s, "fecha_publicacion", "timestamp_ntz").alias("fecha_publicacion"),
        _col(s, "fecha_adjudicacion", "timestamp_ntz").alias("fecha_adjudicacion"),
        _col(s, "fecha_extraccion", "timestamp_ntz").alias("fecha_extraccion"),
        _up(s, "status_adjudicacion").alias("status_adjudicacion"),
        _up(s, "nombre_organismo").alias("nombre_organismo"),
        _up(s, "region_organismo").alias("region_organismo"),
        _up(s, "rubro_licitacion").alias("rubro"),
    )


def dim_bidders(silver_bidders: DataFrame, *carried: str) -> DataFrame:
    """Bidder dimension; rows whose bidder tax id is shorter than 3 go."""
    return conform_bidders(silver_bidders, *carried).filter(key_is_usable(F.col("rut_oferente"), 3))


TENDER_DATES = ("FechaCreacion", "FechaCierre", "FechaPublicacion", "FechaAdjudicacion",
                "FechaEstimadaAdjudicacion", "FechaActoAperturaTecnica",
                "FechaActoAperturaEconomica")


def fact_tenders(silver_tenders: DataFrame, *carried: str) -> DataFrame:
    """Tender fact: one row per silver row with a tender code."""
    s = silver_tenders.filter(key_is_usable(F.col("CodigoExterno")))
    t, u, d = _trimmed(s), _upper(s), _double(s)
    return s.select(
        *carried, t("CodigoExterno", "codigo_externo"), t("Codigo", "codigo"), t("Link", "link"),
        t("Nombre", "nombre"), t("Descripcion", "descripcion"),
        u("Estado", "estado"), u("CodigoEstado", "codigo_estado"), u("Tipo", "tipo"),
        u("TipoConvocatoria", "tipo_convocatoria"), u("NombreOrganismo", "organismo"),
        u("NombreUnidad", "unidad"), u("DireccionUnidad", "direccion"),
        u("ComunaUnidad", "comuna"), _region(s, "RegionUnidad").alias("region"),
        u("sector", "sector"),
        *[_col(s, name, "timestamp_ntz").alias(name) for name in TENDER_DATES],
        d("MontoEstimado", "MontoEstimado"), d("MontoEstimadoAdjudicado", "monto_adjudicado"),
        d("ValorTotalOfertado", "monto_ofertado"), d("MontoUnitarioOferta", "monto_unitario"),
        d("Cantidad", "cantidad"), d("CantidadAdjudicada", "cantidad_adjudicada"),
        _col(s, "RutUnidad_cuerpo", "long").alias("RutUnidad_cuerpo"),
        _col(s, "RutUnidad_dv").alias("RutUnidad_dv"),
        _col(s, "RutProveedor_cuerpo", "long").alias("RutProveedor_cuerpo"),
        _col(s, "RutProveedor_dv").alias("RutProveedor_dv"),
        t("NombreProveedor", "nombre_proveedor"), t("RutProveedor", "rut_proveedor"),
        t("MonedaAdquisicion", "moneda"), t("Modalidad", "modalidad"),
        t("FuenteFinanciamiento", "fuente_financiamiento"),
    )


ORDER_DATES = ("FechaCreacion", "FechaEnvio", "FechaAceptacion", "FechaCancelacion")


def fact_orders(silver_orders: DataFrame, *carried: str) -> DataFrame:
    """Order fact: one row per silver order line with an order code."""
    s = silver_orders.filter(key_is_usable(F.col("ID")))
    t, u, d = _trimmed(s), _upper(s), _double(s)
    return s.select(
        *carried, t("ID", "id_oc"), t("Codigo", "codigo"), t("Link", "link"), t("Nombre", "nombre"),
        u("Estado", "estado"), u("Tipo", "tipo"), u("codigoEstado", "codigo_estado"),
        u("EstadoProveedor", "estado_proveedor"),
        *[_col(s, name, "timestamp_ntz").alias(name) for name in ORDER_DATES],
        d("MontoTotalOC", "monto_total"), d("TotalNetoOC", "monto_neto"),
        u("UnidadCompra", "nombre_unidad"), _region(s, "RegionUnidadCompra").alias("region"),
        u("CiudadUnidadCompra", "ciudad"), u("PaisUnidadCompra", "pais"),
        t("NombreProveedor", "nombre_proveedor"), u("RegionProveedor", "region_proveedor"),
        _col(s, "RutUnidadCompra_cuerpo", "long").alias("RutUnidadCompra_cuerpo"),
        _col(s, "RutUnidadCompra_dv").alias("RutUnidadCompra_dv"),
        _col(s, "RutSucursal_cuerpo", "long").alias("RutSucursal_cuerpo"),
        _col(s, "RutSucursal_dv").alias("RutSucursal_dv"),
        t("IDItem", "IDItem"), t("codigoProductoONU", "codigoProductoONU"),
        d("cantidad", "cantidad"), t("UnidadMedida", "unidad_medida"),
        d("precioNeto", "precio_neto"), d("totalLineaNeto", "monto_linea"),
    )
