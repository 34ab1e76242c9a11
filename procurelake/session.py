"""Spark session settings and the shared folder jobs write to.

Jobs that publish tables, keep state or cut lineage write under the shared
folder the cluster names in ``spark.checkpoint.dir``. A deployment may point
``spark.procurelake.root`` somewhere else. Only a local session with neither
setting gets a fresh folder of its own; on a cluster a missing setting is an
error, because a machine-local folder would not be visible to executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_CONF = "spark.procurelake.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job session should have; sizes are per-deployment choices.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "procurelake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """Root folder for everything jobs write."""
    root = _conf(spark, ROOT_CONF)
    if root:
        root = root.rstrip("/")
        if not (_conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()):
            spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
        return root
    checkpoint = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/procurelake"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {ROOT_CONF}) to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="procurelake-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(ROOT_CONF, folder)
    return folder


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` to a new folder under the shared root and return the
    written table: later reads start from the files, so lost executors never
    force the steps before it to run again."""
    path = f"{shared_root(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """Per-source lake folder: runs over different inputs never mix. Its name
    comes from the source's full address, whatever folder a run starts in."""
    source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    store = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(store.makeQualified(source).toString().encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/lake-{tag}"


SHIP_CONF = "spark.procurelake.shipPackage"
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python tasks.

    Jobs that run Python on executors (probing and parsing raw files) need
    the package there. Where it is installed on the cluster, set
    ``spark.procurelake.shipPackage=false``; otherwise it is zipped once per
    application and added with ``addPyFile``, which Spark distributes to
    every executor.
    """
    if (_conf(spark, SHIP_CONF) or "true").lower() == "false":
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="procurelake-pyfiles-")
    archive = os.path.join(folder, "procurelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
