"""Physical plan shapes: no Python or shuffle in typing, pruned scans,
partial aggregation, no nested-loop or cartesian joins."""

import re

import pytest

from procurelake.lake import Lake
from procurelake.operators.analytics import distinct_lines
from procurelake.plans import analytics, refine, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fresh(spark, folder):
    return Lake(spark, folder, folder + "/unused-root-for-plans")


def test_silver_typing_runs_in_methods_that_the_jvm_compiles(spark, small_dir, capsys):
    lake = fresh(spark, small_dir)
    for source in ("registry", "bidders", "orders", "tenders"):
        lake.silver_from_staged(source).explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= 8000, source


def test_silver_typing_is_one_stage_without_python(spark, small_dir):
    from procurelake.operators import silver
    lake = fresh(spark, small_dir)
    staged = {"registry": lake.staged("registry_rows"),
              "bidders": silver.unpack_bidders(lake.staged("bidder_packed")),
              "orders": lake.staged("order_lines"), "tenders": lake.staged("tender_lines")}
    for source in ("registry", "bidders", "orders", "tenders"):
        plan = plan_of(silver.apply_spec(staged[source], silver.SPECS[source]))
        assert not any(node in plan for node in PYTHON_NODES), source
        assert "Exchange" not in plan, source
        assert "WholeStageCodegen" in plan or "*(" in plan, source


def test_gold_conformance_has_no_join_or_shuffle(spark, small_dir):
    from procurelake.operators import gold, silver
    lake = fresh(spark, small_dir)
    typed = {
        "companies": gold.dim_companies(silver.apply_spec(lake.staged("registry_rows"), silver.REGISTRY)),
        "bidders": gold.dim_bidders(silver.apply_spec(
            silver.unpack_bidders(lake.staged("bidder_packed")), silver.BIDDERS)),
        "tenders": gold.fact_tenders(silver.apply_spec(lake.staged("tender_lines"), silver.TENDERS)),
        "orders": gold.fact_orders(silver.apply_spec(lake.staged("order_lines"), silver.ORDERS)),
    }
    for table, df in typed.items():
        plan = plan_of(df)
        assert not re.findall(r"\b\w*Join\b", plan), table
        assert "Exchange" not in plan, table


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_of(warehouse.top_regions(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas
    for schema in schemas:
        assert "razon_social" not in schema and "nombre_empresa" not in schema
        assert "region" in schema


def test_reports_aggregate_partially_before_shuffle(spark, small_dir):
    plan = plan_of(analytics.order_headers(spark, small_dir))
    assert plan.count("Aggregate") >= 2


@pytest.mark.parametrize("job", [
    refine.supplier_key_match_rate, refine.supplier_registry_merge, analytics.supplier_spend,
    analytics.bidder_tender_link_rate, analytics.orders_by_month,
])
def test_no_nested_loop_or_cartesian_join(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_calendar_join_is_broadcast(spark, small_dir):
    plan = plan_of(analytics.orders_by_month(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_typing_is_one_projection(spark, small_dir):
    plan = plan_of(fresh(spark, small_dir).silver_from_staged("orders"))
    assert len(re.findall(r"\bProject\b", plan)) == 1


def test_copies_meet_by_hashes_of_typed_values(spark, small_dir):
    lines = fresh(spark, small_dir).silver_from_staged("orders")
    plan = plan_of(distinct_lines(lines, ["ID"]))
    assert "md5" not in plan and "xxhash64" in plan
