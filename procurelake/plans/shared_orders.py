"""One silver orders table with three writers.

A batch load, an incremental load and a stream fill the same table, so that
reports see every delivered line once, whichever way it came. Each delivered
file belongs to one of them. The claims say to which; they are written before
any load starts, and a claimed file never changes hands. Each load writes only
partitions of its own:

* batch and incremental load write a partition for each file and then record
  the file. A file that was written but not recorded is written again, in
  place of itself.
* the stream writes a partition for each micro-batch, with the lines of its
  own files. A restart repeats at most the last micro-batch, also in place.

So the loads may run in any order, stop, and run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake import sinks
from procurelake.lake import Lake
from procurelake.operators import gold
from procurelake.operators.silver import silver_orders
from procurelake.plans import sql_rules as _s
from procurelake.sources import tables
from procurelake.streaming.orders import stream_source

LOADS = ("batch", "incremental", "stream")
CLAIMS = "source_file string, loaded_by string"


def _path(lake: Lake, part: str) -> str:
    return lake.path("silver", "shared_orders", part)


def _claims(lake: Lake) -> DataFrame:
    path = _path(lake, "claims")
    if not sinks.is_complete(lake.spark, path):
        return lake.spark.createDataFrame([], CLAIMS)
    return lake.spark.read.schema(CLAIMS).parquet(path)


def claim_files(lake: Lake) -> None:
    """Give each file that nobody has claimed to a load: the oldest third to
    the batch, the next to the incremental load, the latest to the stream."""
    files = lake.staged("order_lines").select("source_file").where("source_file IS NOT NULL").distinct()
    new = files.join(_claims(lake), "source_file", "left_anti")
    # A row for each file, by the year and month in its name.
    third = F.ntile(len(LOADS)).over(Window.orderBy(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), "source_file"))
    owner = F.element_at(F.array(*map(F.lit, LOADS)), third)
    new = sinks.write_and_read(lake.spark, new.select("source_file", owner.alias("loaded_by")), _path(lake, "new_claims"))
    if not new.isEmpty():
        new.write.mode("append").parquet(_path(lake, "claims"))


def _own(lake: Lake, load: str) -> DataFrame:
    return _claims(lake).where(F.col("loaded_by") == load).select("source_file")


def _write(lake: Lake, lines: DataFrame, load: str, part) -> None:
    (silver_orders(lines).withColumns({"loaded_by": F.lit(load), "part": part}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("loaded_by", "part").parquet(_path(lake, "rows")))


def load_files(lake: Lake, load: str, max_files: int | None = None) -> int:
    """Load the files of ``load`` that it hasn't recorded yet, at most
    ``max_files`` of them, and return their number."""
    spark, done = lake.spark, _path(lake, f"loaded_{load}")
    pending = _own(lake, load)
    if sinks.is_complete(spark, done):
        pending = pending.join(spark.read.schema("source_file string").parquet(done), "source_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("source_file").limit(max_files)
    pending = sinks.write_and_read(spark, pending, _path(lake, f"pending_{load}"))
    count = pending.count()
    if count:
        _write(lake, lake.staged("order_lines").join(pending, "source_file", "left_semi").select(*lake.staged("order_lines").columns),
               load, F.md5("source_file"))
        pending.write.mode("append").parquet(done)
    return count


def load_stream(lake: Lake, max_files_per_trigger: int | None = None) -> None:
    """Load all lines that have arrived since the last call and stop."""
    source = tables.source_path(lake.source_dir, "order_lines")
    schema = lake.staged("order_lines").schema

    def write(batch: DataFrame, batch_id: int) -> None:
        own = batch.join(_own(lake, "stream"), "source_file", "left_semi").select(*schema.names)
        _write(lake, own, "stream", F.lit(f"{batch_id:09}"))

    query = (stream_source(lake.spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(write)
             .option("checkpointLocation", _path(lake, "stream_progress")).trigger(availableNow=True).start())
    query.awaitTermination()


def shared_orders(lake: Lake) -> DataFrame:
    """The table as it is: silver order lines and which load wrote them."""
    empty = silver_orders(lake.staged("order_lines").limit(0)).withColumn("loaded_by", F.lit(None).cast("string"))
    path = _path(lake, "rows")
    if not sinks.path_exists(lake.spark, path):
        return empty
    # The folder may hold no file yet.
    return lake.spark.read.schema(empty.schema.add("part", "string")).parquet(path).drop("part")


def shared_order_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring all three loads up to date, build the order fact from their
    table and return the table."""
    lake = Lake.open(spark, source_dir)
    claim_files(lake)
    load_files(lake, "batch")
    load_files(lake, "incremental")
    load_stream(lake)
    table = shared_orders(lake)
    sinks.write_parquet(gold.fact_orders(table), lake.path("gold", "fact_ordenes_compra_shared"))
    return table


# DuckDB statement of the table's rows without ``loaded_by``.
SHARED_ORDER_ROWS_SQL = _s.SILVER_ORDERS
