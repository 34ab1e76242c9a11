"""Silver typing jobs: staged all-string tables -> typed tables.

Each source has a spec naming its date, amount, integer and tax-id columns.
One ``select`` applies the spec: every string column is cleaned, listed
columns are parsed, tax-id columns gain ``<col>_cuerpo`` (body) and
``<col>_dv`` (check character) at the end, and any other column passes
through cleaned. A listed column that is absent is skipped, so monthly
layouts with drifting columns type the same way.

The result is one code-generated ``Scan -> Project`` stage with no shuffle
and no Python; it scales with the number of file splits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from procurelake.functions.typing import type_table

BIDDER_FIELDS = (
    "id_licitacion", "rut_raw", "razon_social", "region_empresa", "comuna_empresa",
    "adjudicado", "monto_contrato", "monto_estimado", "n_competidores",
    "fecha_publicacion", "fecha_adjudicacion", "fecha_extraccion",
    "status_adjudicacion", "nombre_organismo", "region_organismo", "rubro_licitacion",
)


@dataclass(frozen=True)
class SilverSpec:
    name: str
    dates: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    # (tax-id column, prefix of its <prefix>_cuerpo and <prefix>_dv parts)
    ruts: tuple[tuple[str, str], ...] = ()
    # (new column, source column, rule) appended after the tax-id parts
    derived: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)


ORDERS = SilverSpec(
    name="orders",
    dates=("FechaCreacion", "FechaEnvio", "FechaAceptacion", "FechaCancelacion"),
    amounts=("MontoTotalOC", "MontoTotalOC_PesosChilenos", "TotalNetoOC",
             "cantidad", "precioNeto", "totalLineaNeto"),
    ruts=(("RutUnidadCompra", "RutUnidadCompra"), ("RutSucursal", "RutSucursal")),
)

TENDERS = SilverSpec(
    name="tenders",
    dates=("FechaCreacion", "FechaCierre", "FechaPublicacion", "FechaAdjudicacion",
           "FechaEstimadaAdjudicacion", "FechaActoAperturaTecnica",
           "FechaActoAperturaEconomica"),
    amounts=("MontoEstimado", "MontoEstimadoAdjudicado", "ValorTotalOfertado",
             "MontoUnitarioOferta", "Cantidad", "CantidadAdjudicada"),
    ruts=(("RutUnidad", "RutUnidad"), ("RutProveedor", "RutProveedor")),
)

BIDDERS = SilverSpec(
    name="bidders",
    dates=("fecha_publicacion", "fecha_adjudicacion", "fecha_extraccion"),
    amounts=("monto_contrato", "monto_estimado"),
    integers=("n_competidores",),
    ruts=(("rut_raw", "rut"),),
)

REGISTRY = SilverSpec(
    name="registry",
    dates=("fecha_inicio_de_actividades_vige", "fecha_termino_de_giro",
           "fecha_primera_inscripcion_de_ac"),
    derived=(
        ("rut_cuerpo", "rut", "plain_long"),
        ("rut_dv", "dv", "clean"),
        ("tramo_ventas", "tramo_segun_ventas", "integer"),
        ("n_trabajadores", "numero_de_trabajadores_dependie", "integer"),
    ),
)

SPECS = {s.name: s for s in (REGISTRY, BIDDERS, ORDERS, TENDERS)}


_RULE_KINDS = {"plain_long": "plain_long", "integer": "integer", "clean": "text"}


def typing_outputs(df: DataFrame, spec: SilverSpec) -> list[tuple[str, str, str]]:
    """(output, source, kind) for every silver column of ``df`` under ``spec``."""
    outputs = []
    for f in df.schema.fields:
        if f.name in spec.dates:
            kind = "date"
        elif f.name in spec.amounts:
            kind = "amount"
        elif f.name in spec.integers:
            kind = "integer"
        elif isinstance(f.dataType, StringType):
            kind = "text"
        else:
            kind = "keep"
        outputs.append((f.name, f.name, kind))
    present = set(df.columns)
    for rut, prefix in spec.ruts:
        if rut in present:
            outputs += [(f"{prefix}_cuerpo", rut, "rut_body"), (f"{prefix}_dv", rut, "rut_dv")]
    return outputs


def apply_spec(df: DataFrame, spec: SilverSpec) -> DataFrame:
    """Type a staged table: every column cleaned or parsed, tax-id parts and
    derived columns appended; a few narrow projections, no shuffle."""
    present = set(df.columns)
    outputs = typing_outputs(df, spec)
    missing = []
    for new, source, rule in spec.derived:
        if source in present:
            outputs.append((new, source, _RULE_KINDS[rule]))
        else:
            missing.append(F.lit(None).cast("long" if rule != "clean" else "string").alias(new))
    typed = type_table(df, outputs)
    if missing:
        order = [name for name, _, _ in outputs] + [spec_name for spec_name, _, _ in spec.derived
                                                    if spec_name not in {o[0] for o in outputs}]
        typed = typed.select("*", *missing).select(*[F.col(f"`{c}`") for c in order])
    return typed


def silver_orders(order_lines: DataFrame) -> DataFrame:
    """Typed purchase-order lines: input columns, then the tax-id parts."""
    return apply_spec(order_lines, ORDERS)


def silver_tenders(tender_lines: DataFrame) -> DataFrame:
    """Typed tender rows: input columns, then the tax-id parts."""
    return apply_spec(tender_lines, TENDERS)


def silver_registry(registry_rows: DataFrame) -> DataFrame:
    """Typed registry: cleaned text, three dates, ``rut_cuerpo`` (plain
    digits only), ``rut_dv`` (cleaned, case kept), sales band and head count."""
    return apply_spec(registry_rows, REGISTRY)


def unpack_bidders(bidder_packed: DataFrame, packed_col: str = "raw_line") -> DataFrame:
    """Split comma lines that were staged as one column into the 16 bidder
    fields.

    Quoting follows CSV: fields may be double-quoted, ``""`` is a literal
    quote and quoted commas stay inside the field. Missing trailing fields
    and empty fields are NULL, extra fields are dropped, and a NULL line
    gives all fields NULL. Values are neither trimmed nor parsed. Other
    columns (the source file) are kept after the fields.
    """
    ddl = ", ".join(f"{name} string" for name in BIDDER_FIELDS)
    options = {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    parsed = F.from_csv(F.col(packed_col), ddl, options).alias("_fields")
    others = [c for c in bidder_packed.columns if c != packed_col]
    return bidder_packed.select(parsed, *others).select(
        *[F.col(f"_fields.{name}").alias(name) for name in BIDDER_FIELDS], *others
    )


def silver_bidders(bidders: DataFrame) -> DataFrame:
    """Typed bidder rows (from ``unpack_bidders``): cleaned text, three dates,
    two amounts, competitor count, then ``rut_cuerpo`` and ``rut_dv``."""
    return apply_spec(bidders, BIDDERS)


def unpack_packed_column(df: DataFrame) -> DataFrame:
    """Repair a comma file that was staged with ``;``: its first column's
    name is the comma header and its values are comma lines. Field names
    come from the header; other columns are kept."""
    packed = df.columns[0]
    names = [n.strip() for n in packed.split(",")]
    ddl = ", ".join(f"`{n}` string" for n in names)
    options = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    parsed = F.from_csv(F.col(f"`{packed}`"), ddl, options).alias("_fields")
    others = [c for c in df.columns[1:]]
    return df.select(parsed, *[F.col(f"`{c}`") for c in others]).select(
        *[F.col("_fields").getField(n).alias(n) for n in names], *[F.col(f"`{c}`") for c in others])
