"""Landing-zone jobs over raw files built here (all contents made up for the test)."""

import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from procurelake.plans import landing

ORDER_HEADER = "ID;Nombre;Estado;FechaCreacion;MontoTotalOC"


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def landed_files():
    quoted = (ORDER_HEADER + "\r\n"
              + '1-1-SE24;"Compra ""urgente""\r\ncon salto";Aceptada;2024-01-05;1.234\r\n'
              + "1-2-SE24;Corta\r\n"
              + "1-3-SE24;Larga;Aceptada;2024-01-06;10;extra;mas\r\n")
    cp1252 = (ORDER_HEADER + "\r\n1-4-SE24;Adquisición café;Enviada;05/01/2024;5\r\n").encode("cp1252")
    tender_a = "CodigoExterno;Nombre;Estado\r\nA-1;Uno;Publicada\r\n"
    tender_b = "CodigoExterno;Nombre;Estado;CodigoBIP\r\nB-1;Dos;Cerrada;77\r\n"
    registry = ("RUT|DV|Razón social|Región\n50000001|1|EMPRESA UNO|RM\n"
                "50000002|2|EMPRESA DOS\n50000003|3|EMPRESA TRES|RM|sobra\n").encode("latin-1")
    registry_pipe_first = "RUT;DV|Nombre\n1;2|X\n".encode("utf-8")
    files = {
        "landing/batch-001/ordenes_compra/2024/oc_2024-01.csv": b"\xef\xbb\xbf" + quoted.encode("utf-8"),
        "landing/batch-001/ordenes_compra/2024/oc_2024-01.zip": zip_bytes([("oc_2024-01.csv", quoted)]),
        "landing/batch-001/ordenes_compra/2024/oc_2024-02.CSV": cp1252,
        "landing/batch-001/ordenes_compra/2024/oc_2024-03.csv": b"",
        "landing/batch-001/licitaciones/2023/lic_2023-01.zip": zip_bytes(
            [("leeme.txt", "hola"), ("lic_2023-01.csv", tender_a), ("otro.csv", tender_b)]),
        "landing/batch-001/licitaciones/2025/lic_2025-01.zip": zip_bytes([("lic_2025-01.csv", tender_b)]),
        "landing/batch-001/licitaciones/2024/roto.zip": zip_bytes([("x.csv", tender_a)])[:40],
        "landing/batch-001/licitaciones/2024/sin_csv.zip": zip_bytes([("LEEME.txt", "nada")]),
        "landing/batch-001/licitaciones/_borrador.csv": "CodigoExterno;Nombre\r\nZ-1;z\r\n".encode(),
        "landing/batch-001/sii/nomina_1.txt": registry,
        "landing/batch-001/sii/nomina_2.txt": registry_pipe_first,
        "landing/batch-001/otros/notas.md": b"no es un export",
    }
    return files


@pytest.fixture(scope="module")
def landing_dir():
    folder = tempfile.mkdtemp(prefix="landing-test-")
    files = landed_files()
    table = pa.table({
        "path": list(files),
        "content": pa.array(list(files.values()), pa.binary()),
        "modified": pa.array([0] * len(files), pa.timestamp("us")),
    })
    pq.write_table(table, os.path.join(folder, "landing_files.parquet"))
    return folder


def by_path(df, key="path"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_profile(spark, landing_dir):
    rows = by_path(landing.raw_file_profile(spark, landing_dir))
    assert "landing/batch-001/otros/notas.md" not in rows
    assert len(rows) == 11
    bom = rows["landing/batch-001/ordenes_compra/2024/oc_2024-01.csv"]
    assert (bom["encoding"], bom["delimiter"], bom["columns"]) == ("utf-8-sig", ";", 5)
    assert bom["sample_columns"] == "ID, Nombre, Estado, FechaCreacion, MontoTotalOC"
    assert bom["file_name"] == "oc_2024-01.csv" and bom["extension"] == ".csv"
    single = rows["landing/batch-001/ordenes_compra/2024/oc_2024-02.CSV"]
    assert single["encoding"] not in ("utf-8", "utf-8-sig") and single["extension"] == ".csv"
    for broken in ("landing/batch-001/ordenes_compra/2024/oc_2024-03.csv",
                   "landing/batch-001/licitaciones/2024/roto.zip",
                   "landing/batch-001/licitaciones/2024/sin_csv.zip"):
        assert rows[broken]["error"] is not None
        assert rows[broken]["encoding"] is None and rows[broken]["columns"] is None
    two = rows["landing/batch-001/licitaciones/2023/lic_2023-01.zip"]
    assert two["columns"] == 3 and two["error"] is None
    assert rows["landing/batch-001/sii/nomina_1.txt"]["delimiter"] == "|"
    assert rows["landing/batch-001/sii/nomina_2.txt"]["delimiter"] == "|"
    assert rows["landing/batch-001/licitaciones/_borrador.csv"]["columns"] == 2


def test_catalog(spark, landing_dir):
    rows = landing.raw_schema_catalog(spark, landing_dir).collect()
    files = {r["file"] for r in rows}
    assert "landing/batch-001/licitaciones/2024/sin_csv.zip" not in files
    errors = {r["file"]: r for r in rows if r["column_position"] == -1}
    assert set(errors) == {"landing/batch-001/ordenes_compra/2024/oc_2024-03.csv",
                           "landing/batch-001/licitaciones/2024/roto.zip"}
    assert all(r["column_name"].startswith("ERROR: ") for r in errors.values())
    registry = sorted((r["column_position"], r["column_name"]) for r in rows
                      if r["file"] == "landing/batch-001/sii/nomina_1.txt")
    assert registry == [(0, "RUT"), (1, "DV"), (2, "Razón social"), (3, "Región")]


def test_drift(spark, landing_dir):
    rows = {(r["dataset"], r["year"]): r for r in landing.raw_schema_drift(spark, landing_dir).collect()}
    assert set(rows) == {("ordenes_compra", 2024), ("licitaciones", 2023), ("licitaciones", 2025)}
    first, later = rows[("licitaciones", 2023)], rows[("licitaciones", 2025)]
    assert (first["n_columns"], first["added"], first["removed"]) == (3, [], [])
    assert (later["n_columns"], later["added"], later["removed"]) == (4, ["CodigoBIP"], [])


def test_gate(spark, landing_dir):
    rows = by_path(landing.tender_schema_gate(spark, landing_dir, expected_columns=3))
    assert rows["landing/batch-001/licitaciones/2023/lic_2023-01.zip"]["accepted"] is True
    assert rows["landing/batch-001/licitaciones/2025/lic_2025-01.zip"]["accepted"] is False
    assert "landing/batch-001/licitaciones/2024/roto.zip" not in rows


def test_stage(spark, landing_dir):
    rows = by_path(landing.stage_raw_files(spark, landing_dir))
    status = {p: r["status"] for p, r in rows.items()}
    assert status["landing/batch-001/ordenes_compra/2024/oc_2024-01.zip"] == "superseded"
    assert status["landing/batch-001/ordenes_compra/2024/oc_2024-01.csv"] == "ok"
    assert status["landing/batch-001/ordenes_compra/2024/oc_2024-03.csv"] == "failed"
    assert status["landing/batch-001/licitaciones/2024/sin_csv.zip"] == "failed"
    assert status["landing/batch-001/licitaciones/2024/roto.zip"] == "failed"
    bom = rows["landing/batch-001/ordenes_compra/2024/oc_2024-01.csv"]
    assert (bom["rows"], bom["columns"]) == (3, 5)
    registry = rows["landing/batch-001/sii/nomina_1.txt"]
    assert (registry["rows"], registry["columns"]) == (2, 4)
    assert rows["landing/batch-001/ordenes_compra/2024/oc_2024-01.zip"]["rows"] is None

    from procurelake.lake import Lake
    lake = Lake.open(spark, landing_dir)
    staged = landing.staged_table(lake, "ordenes_compra", "oc_2024-01")
    assert staged.columns == ["ID", "Nombre", "Estado", "FechaCreacion", "MontoTotalOC", "source_path"]
    got = sorted(tuple(r)[:5] for r in staged.collect())
    assert got == [
        ("1-1-SE24", 'Compra "urgente"\r\ncon salto', "Aceptada", "2024-01-05", "1.234"),
        ("1-2-SE24", "Corta", None, None, None),
        ("1-3-SE24", "Larga", "Aceptada", "2024-01-06", "10"),
    ]
    accented = landing.staged_table(lake, "ordenes_compra", "oc_2024-02").collect()
    assert accented[0]["Nombre"] == "Adquisición café"
    reg = landing.staged_table(lake, "sii", "nomina_1")
    assert reg.columns[:4] == ["rut", "dv", "razón_social", "región"]
    assert sorted(r["rut"] for r in reg.collect()) == ["50000001", "50000002"]


def test_refresh_runs_then_resumes(spark, landing_dir):
    from procurelake.plans import refresh

    first = {(r["step"], r["object_name"]): r for r in
             refresh.raw_to_refined_refresh(spark, landing_dir).collect()}
    assert first[("silver", "orders")]["status"] == "built"
    # oc_2024-01.csv (3 rows) and oc_2024-02.CSV (1 row); the ZIP twin is superseded.
    assert first[("silver", "orders")]["rows"] == 4
    # nomina_1.txt keeps 2 rows (one too long is skipped), nomina_2.txt has 1.
    assert first[("silver", "registry")]["rows"] == 3
    again = {(r["step"], r["object_name"]): r for r in
             refresh.raw_to_refined_refresh(spark, landing_dir).collect()}
    assert again[("silver", "orders")]["status"] == "kept"
    assert again[("gold", "fact_ordenes_compra")]["status"] == "built"
    assert again[("gold", "dim_sii_empresas")]["status"] == "kept"
    assert {k: r["rows"] for k, r in again.items()} == {k: r["rows"] for k, r in first.items()}


def test_registry_null_tokens_on_request(spark):
    from procurelake.lake import Lake
    from procurelake.plans import landing as landing_jobs

    # Made-up registry file for this test.
    text = "RUT;DV;Giro\n1;NA;null\n2;N/A;na\n".encode("utf-8")
    table = pa.table({"path": ["landing/batch-002/sii/nomina_9.txt"],
                      "content": pa.array([text], pa.binary()),
                      "modified": pa.array([0], pa.timestamp("us"))})
    folder = tempfile.mkdtemp(prefix="landing-na-")
    pq.write_table(table, os.path.join(folder, "landing_files.parquet"))
    lake = Lake.open(spark, folder)
    landing_jobs.stage_files(lake, lake.staged("landing_files"), registry_null_tokens=True)
    rows = sorted(tuple(r)[:3] for r in landing_jobs.staged_table(lake, "sii", "nomina_9").collect())
    assert rows == [("1", None, None), ("2", None, "na")]


def _land(files, folder=None):
    """Made-up landed files, {path: bytes}, as a table in a new or given folder."""
    folder = folder or tempfile.mkdtemp(prefix="landing-")
    pq.write_table(pa.table({"path": list(files), "content": pa.array(list(files.values()), pa.binary()),
                             "modified": pa.array([0] * len(files), pa.timestamp("us"))}),
                   os.path.join(folder, "landing_files.parquet"))
    return folder


def test_stage_odd_files(spark):
    from procurelake.lake import Lake

    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", "a;b\n" + "1;2\n" * 500)
    damaged = bytearray(packed.getvalue())
    damaged[45:60] = bytes(15)  # deliberately corrupted data
    first, second = "landing/batch-001/oc/007.csv", "landing/batch-002/oc/007.csv"
    folder = _land({first: b"a_2;A;a;source_path\n1;2;3;4\n", second: b"A;z\n5;6\n",
                    "landing/batch-001/oc/x.zip": bytes(damaged), "landing/batch-001/oc/x.csv": b"",
                    "landing/batch-001/oc/y.zip": packed.getvalue(), "landing/batch-001/oc/y.csv": b""})
    status = {r["path"].split("/", 1)[1]: (r["status"], r["rows"]) for r in landing.stage_raw_files(spark, folder).collect()}
    assert status == {"batch-001/oc/007.csv": ("ok", 1), "batch-002/oc/007.csv": ("ok", 1),
                      "batch-001/oc/x.zip": ("failed", None), "batch-001/oc/x.csv": ("failed", None),
                      "batch-001/oc/y.zip": ("ok", 500), "batch-001/oc/y.csv": ("failed", None)}
    both = {r["source_path"]: r.asDict() for r in landing.staged_table(Lake.open(spark, folder), "oc", "007").collect()}
    assert both[first] == {"a_2": "1", "A": "2", "a_3": "3", "source_path_2": "4", "source_path": first, "z": None}
    assert (both[second]["A"], both[second]["z"], both[second]["a_2"]) == ("5", "6", None)


def test_refresh_takes_new_files_and_rejects_drafts(spark):
    from procurelake.plans import refresh

    def run(**options):
        report = refresh.raw_to_refined_refresh(spark, folder, tender_columns=3, **options).collect()
        return {(r["step"], r["object_name"]): (r["rows"], r["status"]) for r in report}

    files = {"landing/batch-001/ordenes_compra/2024/oc_2024-01.csv": b"ID;Nombre\n1;x\n",
             "landing/batch-001/licitaciones/2024/l.csv": b"CodigoExterno;Codigo;Estado\nt;1;x\n",
             "landing/batch-001/licitaciones/draft.csv": b"CodigoExterno;Codigo\nu;2\n"}
    folder = _land(files)
    first = run()
    assert first["silver", "orders"] == (1, "built") and first["silver", "tenders"] == (1, "built")
    assert first["staging", "rejected files"] == (1, "reported")
    assert run()["silver", "orders"] == (1, "kept")
    _land(files | {"landing/batch-002/ordenes_compra/2024/oc_2024-02.csv": b"ID;Nombre\n2;y\n3;z\n"}, folder)
    later = run()
    assert later["silver", "orders"] == (3, "built") and later["gold", "fact_ordenes_compra"] == (3, "built")


def test_refresh_opens_and_writes_only_new_files(spark):
    from procurelake.lake import Lake
    from procurelake.plans import refresh
    from procurelake.session import lake_root

    def run(**options):
        report = refresh.raw_to_refined_refresh(spark, folder, tender_columns=3, **options).collect()
        return {r["object_name"]: (r["rows"], r["status"]) for r in report}

    def partitions(*layer):
        """Data files of each partition."""
        found = {}
        for base, _, names in os.walk(lake.path(*layer, "rows")):
            if "file_key=" in base:
                found[base] = sorted(n for n in names if n.endswith(".parquet"))
        return found

    year = "landing/batch-001/licitaciones/2024/"
    archive = zip_bytes([("b.csv", "CodigoExterno;Codigo;Estado\nu;1;x\nv;1;x\n")])
    files = {f"{year}a.csv": b"CodigoExterno;Codigo;Estado\nt;1;x\n", f"{year}b.zip": archive}
    folder = _land(files)
    assert run()["tenders"] == (3, "built")
    lake = Lake(spark, folder, lake_root(spark, folder) + "/refresh")
    silver, gold = partitions("silver_files", "tenders"), partitions("gold_files", "fact_licitaciones")
    assert len(silver) == len(gold) == 2

    # A CSV that lands late takes the place of its archive.
    _land(files | {f"{year}b.csv": b"CodigoExterno;Codigo;Estado\nw;1;x\n"}, folder)
    assert run()["tenders"] == (2, "built")
    assert spark.read.parquet(lake.path("staging", "registry_nulls", "_counts_new")).count() == 1
    for before, after in ((silver, partitions("silver_files", "tenders")), (gold, partitions("gold_files", "fact_licitaciones"))):
        assert len(after) == 3 and before.items() <= after.items()
    assert run()["fact_licitaciones"] == (2, "kept")

    # Without the CSV the archive counts again, and nothing is written.
    _land(files, folder)
    assert run()["tenders"] == (3, "kept")
    assert run(force=True)["tenders"] == (3, "built")


def test_reports_follow_a_changed_source(spark, small_dir):
    from procurelake.plans import warehouse

    registry = pq.read_table(os.path.join(small_dir, "registry_rows.parquet"))
    folder = tempfile.mkdtemp(prefix="changed-")
    pq.write_table(registry, os.path.join(folder, "registry_rows.parquet"))
    warehouse.gold_dim_companies(spark, folder)
    before = {r["region"]: r["empresas"] for r in warehouse.top_regions(spark, folder).collect()}
    pq.write_table(pa.concat_tables([registry, registry]), os.path.join(folder, "registry_rows.parquet"))
    after = {r["region"]: r["empresas"] for r in warehouse.top_regions(spark, folder).collect()}
    assert after == {region: 2 * n for region, n in before.items()}
