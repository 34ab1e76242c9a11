"""Tables and layers that follow a changing set of files.

Each file has a key made of its path and modified time. A run does work only
for files that have no recorded key yet, and readers take only rows of the
files that they ask for. So a new file costs its own work, and rows of a file
that is gone or no longer wanted are withdrawn without rewriting anything.

What a file adds is written before its key is recorded. A stop between both
leaves rows that nobody reads and that the next run replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake import sinks

KEY = "file_key"


def file_key() -> Column:
    """Key of a file from its ``path`` and ``modified``; a file that lands
    again with a later time is another one."""
    return F.concat(F.lit("f"), F.md5(F.concat_ws("|", "path", F.col("modified").cast("string"))))


def recorded(spark: SparkSession, path: str, wanted: DataFrame, describe: Callable[[DataFrame], DataFrame],
             force: bool = False) -> DataFrame:
    """Rows of the ``wanted`` files in the table at ``path``, to which
    ``describe`` adds those of files that it lacks, given their keys. With
    ``force`` all are made anew."""
    wanted = wanted.select(KEY).distinct()
    start = force or not sinks.is_complete(spark, path)
    new = wanted if start else wanted.join(spark.read.parquet(path), KEY, "left_anti")
    new = sinks.write_and_read(spark, new, f"{path}_new")
    if start or not new.isEmpty():
        sinks.write_parquet(describe(new), path, mode="overwrite" if start else "append")
    return spark.read.parquet(path).join(wanted, KEY, "left_semi")


def layer(spark: SparkSession, path: str, wanted: DataFrame, build: Callable[[DataFrame], DataFrame],
          force: bool = False) -> tuple[DataFrame, bool]:
    """Rows of the ``wanted`` files in a layer that holds each file in a
    partition of its own, and whether any were written. ``build`` gives the
    rows, with their ``file_key``, of the files whose keys it gets. A column
    that only some files have is NULL for the others."""
    rows, written = f"{path}/rows", []

    def write(new: DataFrame) -> DataFrame:
        # Rows are gathered by file, large ones over several tasks.
        (build(new).hint("rebalance", KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(KEY).parquet(rows))
        written.append(True)
        return new

    files = recorded(spark, f"{path}/files", wanted, write, force)
    if not sinks.has_partition(spark, rows, KEY):
        return build(files.limit(0)), bool(written)
    held = spark.read.option("mergeSchema", "true").parquet(rows)
    return held.join(files, KEY, "left_semi"), bool(written)
