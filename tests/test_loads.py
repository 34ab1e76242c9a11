"""Resume, rerun and partition behaviour of the loads, and stream restarts."""

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from procurelake import sinks
from procurelake.lake import Lake
from procurelake.operators.silver import ORDERS, apply_spec
from procurelake.plans import analytics, loads, warehouse
from procurelake.sources import tables
from procurelake.streaming import orders as streams


def fresh_lake(spark, source_dir):
    return Lake(spark, source_dir, tempfile.mkdtemp(prefix="lake-test-"))


def bag(df):
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()


def test_resumable_build_reports_and_rebuilds(spark, small_dir):
    lake = fresh_lake(spark, small_dir)
    report = {r["output"]: r for r in loads.silver_report(lake).collect()}
    assert {r["status"] for k, r in report.items() if k != "TOTAL"} == {"MISSING"}
    assert report["TOTAL"]["status"] == "INCOMPLETE"

    loads.build_silver(lake)
    report = {r["output"]: (r["status"], r["rows"]) for r in loads.silver_report(lake).collect()}
    expected = {s: lake.staged(t).count() for s, t in loads.STAGED_FOR.items()}
    for source, rows in expected.items():
        assert report[source] == ("OK", rows)
    assert report["TOTAL"] == ("OK", sum(expected.values()))

    # A stop mid-write leaves no commit marker: reported, then rebuilt whole.
    os.remove(os.path.join(lake.path("silver", "orders"), "_SUCCESS"))
    report = {r["output"]: r["status"] for r in loads.silver_report(lake).collect()}
    assert report["orders"] == "UNREADABLE" and report["TOTAL"] == "INCOMPLETE"
    loads.build_silver(lake)
    assert spark.read.parquet(lake.path("silver", "orders")).count() == expected["orders"]


def test_gold_table_needs_only_its_own_silver_table(spark, small_dir, tmp_path, monkeypatch):
    for name in tables.SOURCE_TABLES:
        shutil.copy(tables.source_path(small_dir, name), tmp_path)
    companies = Lake.open(spark, str(tmp_path)).path("gold", "dim_sii_empresas")
    typed, seen = Lake.silver_from_staged, []

    def slow_orders(lake, source):
        if source == "orders":
            end = time.monotonic() + 60
            while not sinks.is_complete(spark, companies) and time.monotonic() < end:
                time.sleep(0.1)
            seen.append(sinks.is_complete(spark, companies))
        return typed(lake, source)

    monkeypatch.setattr(Lake, "silver_from_staged", slow_orders)
    rows = {r["table_name"]: r["rows"] for r in warehouse.warehouse_build(spark, str(tmp_path)).collect()}
    assert seen == [True]
    assert rows["fact_ordenes_compra"] > 0 and rows["dim_sii_empresas"] > 0


def test_only_short_lists_of_values_get_a_dictionary(spark, tmp_path):
    rows = spark.range(0, 20000, 1, 1).selectExpr("concat('Sociedad Comercial Proveedor ', id % 4000) AS name",
                                                  "concat('Estado ', id % 9) AS status")
    sinks.write_parquet(rows, str(tmp_path / "t"))
    [part] = (tmp_path / "t").glob("*.parquet")
    columns = pq.ParquetFile(part).metadata.row_group(0)
    assert [columns.column(i).has_dictionary_page for i in (0, 1)] == [False, True]


def test_reconciliation_reports_a_lost_row(spark, small_dir):
    lake = fresh_lake(spark, small_dir)
    loads.build_silver(lake)
    rows = {r["source"]: r for r in loads.reconcile(lake).collect()}
    assert {r["status"] for r in rows.values()} == {"Match"}
    # Lose one registry row in a rewritten silver output.
    path = lake.path("silver", "registry")
    short = spark.read.parquet(path).limit(spark.read.parquet(path).count() - 1)
    tmp = path + "_short"
    sinks.write_parquet(short, tmp)
    shutil.rmtree(path)
    shutil.copytree(tmp, path)
    rows = {r["source"]: r for r in loads.reconcile(lake).collect()}
    assert rows["registry"]["status"] == "Mismatch"
    assert rows["registry"]["staging_rows"] - rows["registry"]["silver_rows"] == 1
    assert rows["TOTAL"]["status"] == "Mismatch"
    assert rows["orders"]["status"] == "Match"


def test_incremental_load_resumes_without_duplicates(spark, small_dir):
    lake = fresh_lake(spark, small_dir)
    staged = lake.staged("order_lines")

    def run(max_files=None):
        return loads.incremental_load(lake, staged, lambda df: apply_spec(df, ORDERS), "orders",
                                      max_files)

    files = staged.select("source_file").distinct().count()
    run(max_files=2)
    data, loaded_path, _ = loads._incremental_paths(lake, "orders")
    assert spark.read.parquet(loaded_path).count() == 2

    # Simulate a stop after the data write but before the files were recorded.
    table = pq.read_table(loaded_path)
    shutil.rmtree(loaded_path)
    os.makedirs(loaded_path)
    pq.write_table(table.slice(0, 1), os.path.join(loaded_path, "part-0.parquet"))

    while spark.read.parquet(loaded_path).count() < files:
        run(max_files=3)
    final = run()
    expected = apply_spec(staged, ORDERS)
    assert_same(bag(final.select(*expected.columns)), bag(expected))
    # A rerun with no new files changes nothing.
    before = spark.read.parquet(loaded_path).count()
    again = run()
    assert spark.read.parquet(loaded_path).count() == before
    assert again.count() == expected.count()


def test_incremental_load_takes_rows_without_a_file_name_once(spark, small_dir):
    lake = fresh_lake(spark, small_dir)
    staged = lake.staged("order_lines").limit(40)
    staged = staged.withColumn("source_file", F.when(F.monotonically_increasing_id() % 2 == 0, F.col("source_file")))
    for _ in range(2):
        assert loads.incremental_load(lake, staged, lambda df: apply_spec(df, ORDERS), "orders").count() == 40


def test_partitioned_rewrite_touches_only_its_partitions(spark, small_dir):
    lake = fresh_lake(spark, small_dir)
    path = lake.path("silver", "orders_by_month")
    silver = lake.silver_orders()
    loads.write_orders_by_month(silver, path)
    counts = {(r["year"], r["month"]): r["count"]
              for r in spark.read.parquet(path).groupBy("year", "month").count().collect()}
    assert sum(counts.values()) == silver.count()
    target = next(k for k in counts if k[0] is not None)
    one_month = silver.filter((F.year("FechaCreacion") == target[0])
                              & (F.month("FechaCreacion") == target[1])).limit(1)
    loads.write_orders_by_month(one_month, path)
    after = {(r["year"], r["month"]): r["count"]
             for r in spark.read.parquet(path).groupBy("year", "month").count().collect()}
    assert after[target] == 1
    assert {k: v for k, v in after.items() if k != target} == {
        k: v for k, v in counts.items() if k != target}


@pytest.fixture()
def split_source(spark, small_dir):
    """The order lines of the smallest tables split into two arrival files."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    lines = spark.read.parquet(os.path.join(small_dir, "order_lines.parquet"))
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    first = lines.filter(F.col("source_file").isin(files[: len(files) // 2]))
    second = lines.filter(~F.col("source_file").isin(files[: len(files) // 2]))
    return folder, first, second, lines


def test_stream_restart_neither_loses_nor_repeats(spark, split_source):
    folder, first, second, lines = split_source
    out = tempfile.mkdtemp(prefix="stream-out-")
    table, checkpoint = os.path.join(out, "table"), os.path.join(out, "checkpoint")
    first.coalesce(1).write.parquet(os.path.join(folder, "batch1"))
    streams.ingest_orders(spark, os.path.join(folder, "batch1"), table, checkpoint)
    # Restart on the same checkpoint with nothing new: no repeats.
    streams.ingest_orders(spark, os.path.join(folder, "batch1"), table, checkpoint)
    assert spark.read.parquet(table).count() == first.count()

    src = os.path.join(folder, "all")
    first.coalesce(1).write.parquet(src)
    table2, checkpoint2 = os.path.join(out, "table2"), os.path.join(out, "checkpoint2")
    streams.ingest_orders(spark, src, table2, checkpoint2)
    second.coalesce(1).write.mode("append").parquet(src)
    streams.ingest_orders(spark, src, table2, checkpoint2)
    expected = apply_spec(lines, ORDERS)
    assert_same(bag(spark.read.parquet(table2)), bag(expected))


def test_stream_monthly_counts_survive_restart(spark, split_source):
    folder, first, second, lines = split_source
    out = tempfile.mkdtemp(prefix="stream-counts-")
    src, changes, checkpoint = (os.path.join(folder, "counts"), os.path.join(out, "changes"),
                                os.path.join(out, "checkpoint"))
    first.coalesce(1).write.parquet(src)
    streams.count_orders_by_month(spark, src, changes, checkpoint)
    second.coalesce(1).write.mode("append").parquet(src)
    streams.count_orders_by_month(spark, src, changes, checkpoint)
    got = streams.monthly_counts_from_changes(spark.read.parquet(changes))
    silver = apply_spec(lines, ORDERS).filter(F.col("FechaCreacion").isNotNull())
    expected = silver.groupBy(F.year("FechaCreacion").alias("year"),
                              F.month("FechaCreacion").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("ID").alias("orders"))
    assert_same(got, expected)


def test_company_state_merges_each_file_once(spark, tmp_path):
    columns = ", ".join(f"{c} string" for c in tables.REGISTRY_COLUMNS)
    folder = f"{tmp_path}/registry_rows.parquet"

    def land(name, *listings):
        rows = [{"rut": rut, "dv": "5", "razon_social": name, "anio_comercial": year} for rut, year in listings]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(folder)

    def state():
        found = analytics.company_current_state(spark, str(tmp_path)).collect()
        return {r["rut_cuerpo"]: (r["razon_social"], r["listings"]) for r in found}

    land("first", ("11", "2022"), ("12", "2023"))
    assert state() == state() == {11: ("first", 1), 12: ("first", 1)}
    land("second", ("11", "2023"), ("12", "2022"), ("13", None))
    assert state() == state() == {11: ("second", 2), 12: ("first", 2), 13: ("second", 1)}
