"""Resumable and incremental loads of the silver layer.

* ``silver_build_resumable`` writes the four silver tables, skipping
  outputs that hold a complete write of the present staged files and
  rebuilding anything outdated, partial or unreadable from scratch.
* ``silver_reconciliation`` compares staged and silver row counts.
* ``order_incremental_load`` loads purchase-order export files into silver
  one file at most once: each run loads only files missing from the
  loaded-files table, writes their rows with dynamic partition overwrite
  (a replayed file replaces its own partition) and records the files only
  after their rows are committed.
* ``silver_orders_partitioned`` writes silver orders by creation year and
  month, replacing only the partitions it writes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake import sinks
from procurelake.lake import STAGED_FOR, Lake
from procurelake.operators.silver import ORDERS, apply_spec
from procurelake.plans import sql_rules as _s

SILVER_OUTPUTS = ("registry", "bidders", "orders", "tenders")
REPORT_SCHEMA = "output string, rows bigint, status string"


def _readable_rows(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.parquet(path).count()
    except Exception:  # an unreadable output is reported, not raised
        return None


def output_status(spark: SparkSession, path: str) -> tuple[str, int | None]:
    """('OK', rows) for a complete readable output, ('UNREADABLE', None)
    for a partial or unreadable one, ('MISSING', None) when absent."""
    if not sinks.path_exists(spark, path):
        return "MISSING", None
    if not sinks.is_complete(spark, path):
        return "UNREADABLE", None
    rows = _readable_rows(spark, path)
    return ("OK", rows) if rows is not None else ("UNREADABLE", None)


def silver_report(lake: Lake) -> DataFrame:
    """Status and rows of each silver output, plus a TOTAL row."""
    rows, total, all_ok = [], 0, True
    for source in SILVER_OUTPUTS:
        status, count = output_status(lake.spark, lake.path("silver", source))
        rows.append((source, count, status))
        if status == "OK":
            total += count
        else:
            all_ok = False
    rows.append(("TOTAL", total, "OK" if all_ok else "INCOMPLETE"))
    return lake.spark.createDataFrame(rows, REPORT_SCHEMA)


def build_silver_output(lake: Lake, source: str, force: bool = False) -> None:
    """Write one silver output unless it is complete and its staged files
    haven't changed (in any case with ``force``).

    An output is always written whole with overwrite, never appended to, so
    a stop mid-write leaves no commit marker and the next run rebuilds it.
    """
    path = lake.path("silver", source)
    if force or output_status(lake.spark, path)[0] != "OK" or not lake.is_current(source, path):
        lake.write_layer(source, path, lambda: lake.silver_from_staged(source))


def build_silver(lake: Lake, force: bool = False) -> None:
    """Write every silver output that needs it (all of them with ``force``).
    They are independent, so they are written by concurrent jobs."""
    with ThreadPoolExecutor(max_workers=len(SILVER_OUTPUTS)) as pool:
        list(pool.map(lambda source: build_silver_output(lake, source, force), SILVER_OUTPUTS))


def silver_build_resumable(spark: SparkSession, source_dir: str, force: bool = False) -> DataFrame:
    """Build the four silver tables, skipping complete ones, and report them."""
    lake = Lake.open(spark, source_dir)
    build_silver(lake, force)
    return silver_report(lake)


def reconcile(lake: Lake) -> DataFrame:
    """Staged against silver rows per source, with a TOTAL row.

    Staged tables are counted on their own, independently of any gate or
    filter; a missing silver output counts 0 rows and has no size.
    """
    spark = lake.spark
    rows = []
    for source in SILVER_OUTPUTS:
        staged = lake.staged(STAGED_FOR[source]).count()
        path = lake.path("silver", source)
        status, count = output_status(spark, path)
        silver_rows = count if status == "OK" else 0
        size = sinks.size_bytes(spark, path) if status != "MISSING" else None
        rows.append((source, staged, silver_rows,
                     None if size is None else round(size / 1048576, 2)))
    report = spark.createDataFrame(
        rows, "source string, staging_rows bigint, silver_rows bigint, size_mb double")
    total = report.agg(
        F.lit("TOTAL").alias("source"),
        F.sum("staging_rows").alias("staging_rows"),
        F.sum("silver_rows").alias("silver_rows"),
        F.round(F.sum("size_mb"), 2).alias("size_mb"),
    )
    both = report.unionByName(total)
    status = F.when(F.col("staging_rows") == F.col("silver_rows"), "Match").otherwise("Mismatch")
    return both.select("source", "staging_rows", "silver_rows", status.alias("status"), "size_mb")


def silver_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete the silver build where needed, then reconcile counts."""
    lake = Lake.open(spark, source_dir)
    build_silver(lake)
    return reconcile(lake)


# Incremental loading ------------------------------------------------------

def _incremental_paths(lake: Lake, name: str) -> tuple[str, str, str]:
    base = lake.path("incremental", name)
    return f"{base}/data", f"{base}/loaded_files", f"{base}/pending"


def loaded_files(spark: SparkSession, path: str) -> DataFrame:
    if sinks.is_complete(spark, path) or sinks.path_exists(spark, path):
        try:
            return spark.read.parquet(path)
        except Exception:  # no committed record yet
            pass
    return spark.createDataFrame([], "source_file string, loaded_at timestamp")


def incremental_load(lake: Lake, staged: DataFrame, transform, name: str,
                     max_files: int | None = None) -> DataFrame:
    """Load the files of ``staged`` (rows tagged by ``source_file``) that are
    not yet recorded as loaded, then record them; returns the loaded table.
    Rows without a file name count as one file.

    1. The pending file list (recorded files removed) is written first, so
       the data write and the record use the same set.
    2. Their rows go through ``transform`` and are written partitioned by a
       key of their file with dynamic partition overwrite: a file loaded
       again after a stop replaces its own rows, never duplicates them.
    3. Only then are the files appended to the loaded-files table.
    A run with no pending files writes nothing.
    """
    spark = lake.spark
    data_path, loaded_path, pending_path = _incremental_paths(lake, name)
    done = loaded_files(spark, loaded_path).select("source_file")
    arriving = staged.select("source_file").distinct()
    same_file = F.col("a.source_file").eqNullSafe(F.col("b.source_file"))
    pending = arriving.alias("a").join(done.alias("b"), same_file, "left_anti")
    if max_files is not None:
        pending = pending.orderBy("source_file").limit(max_files)
    sinks.write_parquet(pending, pending_path)
    pending = spark.read.parquet(pending_path)

    if pending.limit(1).count() > 0:
        rows = transform(staged.alias("a").join(pending.alias("b"), same_file, "left_semi"))
        keyed = rows.withColumn("file_key", F.xxhash64("source_file"))
        (keyed.hint("rebalance", "file_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_key").parquet(data_path))
        (pending.withColumn("loaded_at", F.current_timestamp())
         .write.mode("append").parquet(loaded_path))
    if not sinks.path_exists(spark, data_path):
        return transform(staged.limit(0))
    return spark.read.parquet(data_path).drop("file_key")


def order_incremental_load(spark: SparkSession, source_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """Silver orders loaded file by file; each file is loaded once."""
    lake = Lake.open(spark, source_dir)
    loaded = incremental_load(lake, lake.staged("order_lines"),
                              lambda df: apply_spec(df, ORDERS), "orders", max_files)
    return loaded.select(*lake.silver_orders().columns)


# Partitioned silver orders -----------------------------------------------

def write_orders_by_month(silver_orders: DataFrame, path: str) -> None:
    """Write silver orders partitioned by creation year and month; rows with
    no creation date share the partition whose year and month are NULL.
    Only the partitions present in ``silver_orders`` are replaced. Rows are
    gathered by partition first, large ones over several tasks, so a task
    doesn't write a small file to each month."""
    created = F.col("FechaCreacion")
    (silver_orders.withColumn("year", F.year(created)).withColumn("month", F.month(created))
     .hint("rebalance", "year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))


def silver_orders_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per (year, month) partition of the partitioned silver orders."""
    lake = Lake.open(spark, source_dir)
    path = lake.path("silver", "orders_by_month")
    write_orders_by_month(lake.silver_orders(), path)
    written = spark.read.parquet(path)
    return written.groupBy(F.col("year").cast("int").alias("year"),
                           F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"))


# DuckDB statements of what the jobs above return, over the staged tables.
SILVER_BUILD_RESUMABLE_SQL = """
SELECT 'registry' AS output, count(*) AS rows, 'OK' AS status FROM registry_rows
UNION ALL SELECT 'bidders', count(*), 'OK' FROM bidder_packed
UNION ALL SELECT 'orders', count(*), 'OK' FROM order_lines
UNION ALL SELECT 'tenders', count(*), 'OK' FROM tender_lines
UNION ALL SELECT 'TOTAL', (SELECT count(*) FROM registry_rows) + (SELECT count(*) FROM bidder_packed)
  + (SELECT count(*) FROM order_lines) + (SELECT count(*) FROM tender_lines), 'OK'"""

ORDER_INCREMENTAL_LOAD_SQL = _s.SILVER_ORDERS

SILVER_ORDERS_PARTITIONED_SQL = f"""SELECT CAST(year(FechaCreacion) AS INT) AS year,
 CAST(month(FechaCreacion) AS INT) AS month, count(*) AS rows FROM ({_s.SILVER_ORDERS}) GROUP BY 1, 2"""
