"""Histories that follow the landing zone. All landed contents are made up."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from procurelake.lake import Lake
from procurelake.plans import landing

ORDERS = "landing/batch-001/ordenes_compra/2024"
TENDERS = "landing/batch-001/licitaciones/2024"


def zipped(**members):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name.replace("_csv", ".csv"), data)
    return packed.getvalue()


def land(files, folder=None):
    """Files as {path: bytes}, or {path: (bytes, day)} for a modified time."""
    folder = folder or tempfile.mkdtemp(prefix="landed-")
    both = {path: f if isinstance(f, tuple) else (f, 1) for path, f in files.items()}
    pq.write_table(pa.table({
        "path": list(both), "content": pa.array([f for f, _ in both.values()], pa.binary()),
        "modified": pa.array([dt.datetime(2024, 1, day) for _, day in both.values()], pa.timestamp("us"))}),
        os.path.join(folder, "landing_files.parquet"))
    return folder


def ids(df):
    return sorted(r["ID"] for r in df.select("ID").collect())


FILES = {
    f"{ORDERS}/a.zip": zipped(a_csv="Nombre;﻿ID;ID\nx;zip-1;no\ny;zip-2;no\n"),
    f"{ORDERS}/a.csv": b"ID;MontoTotalOC;FechaCreacion\ncsv-1;1.234,5;05/01/2024\n",
    f"{ORDERS}/b.csv": "ID ;Nombre\nb-1;café\nb-1;NULL\n".encode("cp1252"),
    f"{ORDERS}/c.zip": b"PK broken",
    f"{ORDERS}/d.zip": zipped(d_csv="ID\nd-1\n"),
    f"{ORDERS}/d.csv": b"",
    f"{ORDERS}/empty.csv": b"ID;Nombre\n",
}
WHOLE = ["b-1", "b-1", "csv-1", "d-1"]


TENDER_HEADER = ("CodigoExterno;Nombre;Estado;CodigoEstado;RutUnidad;RegionUnidad;FechaCreacion;FechaCierre;"
                 "MontoEstimado;RutProveedor;NombreProveedor;Valor Total Ofertado")


REGISTRY_HEADER = ("RUT|DV|Razón Social|Tramo según ventas|Numero de trabajadores dependie|"
                   "Fecha inicio de actividades vige|Region|Comuna|Actividad economica")


def test_every_csv_in_an_archive_is_staged(spark):
    # Deliberately corrupted data in the second CSV.
    archive = bytearray(zipped(a_csv="x;y\n1;2\n", b_csv="x\n" + "repeated\n" * 300, c_csv="", readme="no", D_csv="007\na\n\n"))
    start = archive.index(b"b.csv") + 7
    archive[start : start + 12] = bytes(12)
    folder = land({f"{TENDERS}/two.zip": bytes(archive), f"{TENDERS}/bad.zip": b"PK", f"{TENDERS}/two.csv": b"x\n1\n"})
    rows = sorted((r["position"], r["member"], r["status"], r["rows"], r["columns"])
                  for r in landing.stage_zip_members(spark, folder).collect())
    assert rows == [(0, "a.csv", "ok", 1, 2), (1, "b.csv", "failed", None, None), (2, "c.csv", "failed", None, None),
                    (3, "D.csv", "ok", 1, 1)]
    staged = landing.staged_member(Lake.open(spark, folder), f"{TENDERS}/two.zip", 3)
    assert [tuple(r) for r in staged.collect()] == [("a", f"{TENDERS}/two.zip", "D.csv")]


def test_headers_of_any_length_are_whole(spark):
    names = [f"field_{i:05}" for i in range(15_000)]
    header = ";".join(names).encode()
    folder = land({f"{TENDERS}/a.csv": header + b"\n1\n", f"{TENDERS}/b.zip": zipped(b_csv=header)})
    assert {r["columns"] for r in landing.raw_file_profile(spark, folder).collect()} == {15_000}
    catalog = landing.raw_schema_catalog(spark, folder)
    assert catalog.where("column_name = 'field_14999' AND column_position = 14999").count() == 2


def test_a_rejected_csv_hides_no_archive(spark):
    folder = land({f"{TENDERS}/l.zip": zipped(l_csv="a;b;c\n1;2;3\n"), f"{TENDERS}/l.csv": b"a;b\n1;2\n"})
    lake = Lake.open(spark, folder)
    found = landing.stage_files(lake, lake.staged("landing_files"), accepted_tender_width=3).collect()
    assert {r["path"][-3:]: r["status"] for r in found} == {"zip": "ok", "csv": "rejected"}
    again = landing.stage_raw_files(spark, folder).collect()
    assert {r["path"][-3:]: r["status"] for r in again} == {"zip": "superseded", "csv": "ok"}
