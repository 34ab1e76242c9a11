"""The whole chain from landed raw files to the refined layer, resumable.

1. Stage every landed file as all-string Parquet (``landing.stage_files``).
2. Per dataset, conform the staged tables to canonical column names, combine
   them by name and type them into silver.
3. Build the gold tables from silver; the order fact is always built whole.
4. Publish the refined supplier dimension and views.

Silver and gold hold each file's rows in a partition of their own. A run opens,
types and writes only files that have landed since the last one, and rows of a
file that was replaced go without a rewrite. A stop anywhere leaves at most
work that the next run repeats. The result lists every step's output with its
rows and whether anything of it was built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake import sinks
from procurelake.lake import Lake
from procurelake.operators import conform, gold, reports, silver, suppliers
from procurelake.plans import by_file, landing, warehouse
from procurelake.plans.refine import SUPPLIER_DIMENSION
from procurelake.session import lake_root
from procurelake.sources import tables

# Landed dataset folder -> silver source, and the canonical staged layout.
DATASETS = {
    "ordenes_compra": ("orders", tables.ORDER_LINE_COLUMNS),
    "licitaciones": ("tenders", tables.TENDER_LINE_COLUMNS),
    "sii": ("registry", tables.REGISTRY_COLUMNS),
    "oferentes": ("bidders", silver.BIDDER_FIELDS + ("source_file",)),
}
# Gold table -> silver source and builder.
GOLD_BUILDERS = {
    "companies": ("registry", gold.dim_companies),
    "bidders": ("bidders", gold.dim_bidders),
    "tenders": ("tenders", gold.fact_tenders),
    "orders": ("orders", gold.fact_orders),
}


def _staged_dataset(lake: Lake, dataset: str, canonical, files: DataFrame) -> DataFrame:
    """Staged rows of some files of a dataset under the canonical names."""
    frames = []
    for df in landing.staged_layouts(lake, files):
        if dataset == "oferentes":
            df = silver.unpack_packed_column(df)
        df = conform.conform_headers(df, canonical)
        relative = F.regexp_extract(F.col("source_path"), r"batch-[^/]+/(.*)$", 1)
        frames.append(df.withColumn("source_file", relative).drop("source_path"))
    if not frames:
        return lake.spark.createDataFrame([], ", ".join(f"`{c}` string" for c in (*canonical, by_file.KEY)))
    combined = conform.union_by_name(frames)
    ordered = [c for c in canonical if c in combined.columns]
    extra = [c for c in combined.columns if c not in ordered]
    return combined.select(*[F.col(f"`{c}`") for c in ordered + extra])


def raw_to_refined_refresh(spark: SparkSession, source_dir: str, force: bool = False,
                           tender_columns: int = landing.TENDER_COLUMNS) -> DataFrame:
    """Run (or resume) landed files -> staging -> silver -> gold -> refined.
    Tender files whose header hasn't ``tender_columns`` fields are reported
    as rejected and left out. With ``force`` every file is read again."""
    lake = Lake(spark, source_dir, lake_root(spark, source_dir) + "/refresh")
    report = []

    def layer(step: str, name: str, wanted: DataFrame, build, whole: bool = force) -> DataFrame:
        rows, built = by_file.layer(spark, lake.path(f"{step}_files", name), wanted, build, whole)
        report.append((step, name, rows.count(), "built" if built else "kept"))
        return rows

    status = landing.stage_files(lake, lake.staged("landing_files"), tender_columns, registry_null_tokens=True, force=force)
    report += [("staging", f"{r['status']} files", r["count"], "reported")
               for r in status.groupBy("status").count().orderBy("status").collect()]

    typed, wanted = {}, {}
    for dataset, (source, canonical) in DATASETS.items():
        files = wanted[source] = landing.staged_files(lake, dataset)
        typed[source] = layer("silver", source, files, lambda new: silver.apply_spec(
            _staged_dataset(lake, dataset, canonical, files.join(new, by_file.KEY, "left_semi")), silver.SPECS[source]))

    calendar = warehouse.GOLD_TABLES["calendar"]
    kept = not force and lake.is_current(None, lake.path("gold", calendar))
    if not kept:
        lake.write_layer(None, lake.path("gold", calendar), lambda: gold.dim_calendar(spark))
    report.append(("gold", calendar, spark.read.parquet(lake.path("gold", calendar)).count(), "kept" if kept else "built"))
    published = {}
    for table, (source, build) in GOLD_BUILDERS.items():
        published[table] = layer("gold", warehouse.GOLD_TABLES[table], wanted[source], lambda new: build(
            typed[source].join(new, by_file.KEY, "left_semi"), by_file.KEY), force or table == "orders").drop(by_file.KEY)

    tenders, orders = published["tenders"], published["orders"]
    merged = suppliers.merge_registry(suppliers.consolidate_suppliers(tenders, orders), published["companies"])
    refined = lake.path("refined", SUPPLIER_DIMENSION)
    sinks.write_parquet(merged, refined)
    report.append(("refined", SUPPLIER_DIMENSION, spark.read.parquet(refined).count(), "built"))
    for name, view in (("v_fact_licitaciones_clean", reports.tender_amount_clean(tenders)),
                       ("v_fact_ordenes_compra_clean", reports.order_amount_clean(orders)),
                       ("v_fact_licitaciones_dated", reports.tender_dated(tenders))):
        report.append(("refined", name, sinks.publish_view(view, f"refresh_{name}").count(), "built"))
    return spark.createDataFrame(report, "step string, object_name string, rows bigint, status string")
