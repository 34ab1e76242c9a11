"""Readers for the staged source tables.

Staged tables are all-string Parquet, one table per source:

* ``order_lines`` purchase-order lines,
* ``tender_lines`` tender x item x offer rows,
* ``registry_rows`` company tax registry rows,
* ``bidder_packed`` bidder lines packed into one column,
* ``landing_files`` raw files as they land (path, bytes, modified time).

A source is read from ``<dir>/<name>.parquet`` (a file or a folder of
files). Reading is lazy: Catalyst prunes columns and pushes filters into
the scan of whatever job uses it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("order_lines", "tender_lines", "registry_rows", "bidder_packed")


def source_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One file, a folder or a glob as one table."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


# Staged layouts of the source tables, in column order.
ORDER_LINE_COLUMNS = (
    "ID", "Codigo", "Link", "Nombre", "Estado", "Tipo", "codigoEstado", "EstadoProveedor",
    "FechaCreacion", "FechaEnvio", "FechaAceptacion", "FechaCancelacion",
    "MontoTotalOC", "MontoTotalOC_PesosChilenos", "TotalNetoOC",
    "UnidadCompra", "RutUnidadCompra", "RegionUnidadCompra", "CiudadUnidadCompra",
    "PaisUnidadCompra", "NombreProveedor", "RutSucursal", "RegionProveedor",
    "IDItem", "codigoProductoONU", "UnidadMedida", "cantidad", "precioNeto",
    "totalLineaNeto", "source_file",
)
TENDER_LINE_COLUMNS = (
    "CodigoExterno", "Codigo", "Link", "Nombre", "Descripcion", "Estado", "CodigoEstado",
    "Tipo", "TipoConvocatoria", "NombreOrganismo", "RutUnidad", "NombreUnidad",
    "DireccionUnidad", "ComunaUnidad", "RegionUnidad", "sector",
    "FechaCreacion", "FechaCierre", "FechaPublicacion", "FechaAdjudicacion",
    "FechaEstimadaAdjudicacion", "FechaActoAperturaTecnica", "FechaActoAperturaEconomica",
    "MontoEstimado", "MontoEstimadoAdjudicado", "ValorTotalOfertado", "MontoUnitarioOferta",
    "Cantidad", "CantidadAdjudicada", "RutProveedor", "NombreProveedor",
    "MonedaAdquisicion", "Modalidad", "FuenteFinanciamiento", "Correlativo", "source_file",
)
REGISTRY_COLUMNS = (
    "rut", "dv", "razon_social", "tramo_segun_ventas", "numero_de_trabajadores_dependie",
    "fecha_inicio_de_actividades_vige", "fecha_termino_de_giro",
    "fecha_primera_inscripcion_de_ac", "tipo_termino_de_giro", "tipo_de_contribuyente",
    "subtipo_de_contribuyente", "region", "provincia", "comuna", "actividad_economica",
    "rubro_economico", "anio_comercial",
)
BIDDER_PACKED_COLUMNS = ("raw_line", "source_file")
