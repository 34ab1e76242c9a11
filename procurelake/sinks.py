"""Writing tables, views and reports.

Outputs are Parquet folders written whole by Spark's commit protocol: a
folder counts as complete only when its ``_SUCCESS`` marker exists, so a run
stopped mid-write leaves an output that the next run rebuilds instead of
trusting. Tables are published in the session catalog as external tables
over those folders, and views as temporary views.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
# Empty file in a layer's folder; its name ends in the identity of the files
# that the layer was built from.
INPUTS_MARKER = "_inputs-"
# Codes and categories fit into small dictionaries. Columns of names and links
# would fill large ones first, at the cost of a look-up for each value.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": str(64 * 1024)}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a whole, committed write."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``length`` and ``modified`` of each file under ``path``,
    without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("_metadata.file_path").alias("file"), "length", F.col("modificationTime").alias("modified"))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of the files under ``path``: it changes when one is added,
    removed or rewritten. Their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = files.agg(F.count(F.lit(1)).alias("n"),
                      F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).alias("x")).first()
    return f"{found['n']}-{found['x']}"


def mark_inputs(spark: SparkSession, path: str, identity: str) -> None:
    """Record what a finished layer was built from. Overwriting the layer
    removes the record."""
    fs, marker = _fs_path(spark, f"{path.rstrip('/')}/{INPUTS_MARKER}{identity}")
    fs.create(marker, True).close()


def is_current(spark: SparkSession, path: str, identity: str) -> bool:
    """True when ``path`` holds a whole write of just these inputs."""
    return is_complete(spark, path) and path_exists(spark, f"{path.rstrip('/')}/{INPUTS_MARKER}{identity}")


def size_bytes(spark: SparkSession, path: str) -> int | None:
    """Total bytes under ``path``, or None when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    return int(fs.getContentSummary(hpath).getLength())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().toString()) for st in fs.listStatus(hpath)]


def has_partition(spark: SparkSession, path: str, column: str) -> bool:
    """Whether ``path`` holds any partition by ``column``."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and any(
        st.getPath().getName().startswith(f"{column}=") for st in fs.listStatus(hpath))


def write_parquet(df: DataFrame, path: str, compression: str = "snappy",
                  partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode).option("compression", compression).options(**PARQUET_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   compression: str = "snappy") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table."""
    write_parquet(df, path, compression)
    return spark.read.parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace catalog table ``name`` stored as Parquet at ``path``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_version(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to a new folder under ``path`` and then point catalog
    table ``name`` at it. Who reads the table meanwhile sees the whole old
    one, whose folder stays. New columns need a new table, which is missing
    for a moment."""
    version = f"{path}/version-{uuid.uuid4().hex}"
    df.write.parquet(version)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    return register_table(spark, name, version)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point catalog table ``name`` at an existing complete Parquet folder."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace view ``name`` over ``df``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stamped(path: str, extension: str) -> str:
    """A file name that carries the present time."""
    return f"{path}_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S_%f}.{extension}"


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as one new CSV file of just this name, with a header
    row."""
    spark = df.sparkSession
    parts = f"{path}-parts-{uuid.uuid4().hex}"
    df.coalesce(1).write.option("header", "true").csv(parts)
    fs, target = _fs_path(spark, path)
    [part] = [p for p in list_children(spark, parts) if p.endswith(".csv")]
    fs.rename(_fs_path(spark, part)[1], target)
    fs.delete(_fs_path(spark, parts)[1], True)
