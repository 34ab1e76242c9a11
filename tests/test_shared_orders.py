"""Three loads that fill one orders table."""

import itertools
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same
from conftest import duck_for
from procurelake.lake import Lake
from procurelake.plans import shared_orders as shared


@pytest.fixture()
def lines(small_dir):
    return pq.read_table(os.path.join(small_dir, "order_lines.parquet"))


@pytest.fixture(scope="module")
def duck_small(small_dir):
    con = duck_for(small_dir)
    yield con
    con.close()


def lake_of(spark, *parts):
    """Order lines in a new folder, a file for each part."""
    folder = tempfile.mkdtemp(prefix="shared-")
    os.mkdir(os.path.join(folder, "order_lines.parquet"))
    for part in parts:
        deliver(folder, part)
    return Lake.open(spark, folder)


def deliver(folder, part):
    target = os.path.join(folder, "order_lines.parquet")
    pq.write_table(part, os.path.join(target, f"part-{len(os.listdir(target))}.parquet"))


def test_whole_table(spark, small_dir, duck_small):
    table = shared.shared_order_table(spark, small_dir)
    assert_same(table.drop("loaded_by"), duck_small.sql(shared.SHARED_ORDER_ROWS_SQL))
    owners = table.groupBy("source_file").agg({"loaded_by": "min", "*": "count"}).collect()
    assert {r["min(loaded_by)"] for r in owners} == set(shared.LOADS)
    assert table.select("source_file", "loaded_by").distinct().count() == len(owners)
    fact = spark.read.parquet(Lake.open(spark, small_dir).path("gold", "fact_ordenes_compra_shared"))
    assert fact.count() == table.where("length(trim(ID)) > 0").count()


@pytest.mark.parametrize("order", [("stream", "incremental", "batch"), ("incremental", "stream", "batch")])
def test_any_order_stops_and_new_files(spark, lines, monkeypatch, order):
    # A delivered file arrives whole.
    early = pc.is_in(lines["source_file"], pc.unique(lines["source_file"])[::2])
    first, rest = lines.filter(early), lines.filter(pc.invert(early))
    lake = lake_of(spark, first)
    shared.claim_files(lake)
    run = {"stream": lambda: shared.load_stream(lake), "batch": lambda: shared.load_files(lake, "batch"),
           "incremental": lambda: shared.load_files(lake, "incremental", max_files=2)}
    real = shared._write

    def stopped(*args):
        real(*args)
        raise RuntimeError("stopped after writing")

    for load in order:
        with monkeypatch.context() as patch:
            patch.setattr(shared, "_write", stopped)
            with pytest.raises(Exception, match="stopped after writing"):
                run[load]()
        run[load]()
        run[load]()
    deliver(lake.source_dir, rest)
    found = shared.shared_order_table(spark, lake.source_dir)
    files = {r["source_file"]: r["count"] for r in found.groupBy("source_file").count().collect()}
    assert files == {k: len(list(g)) for k, g in itertools.groupby(sorted(lines["source_file"].to_pylist()))}
    assert found.select("source_file", "loaded_by").distinct().count() == len(files)


def test_nothing_delivered(spark, lines):
    lake = lake_of(spark, lines.slice(0, 0))
    assert shared.shared_order_table(spark, lake.source_dir).count() == 0
