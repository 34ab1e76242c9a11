"""Streaming ingestion of purchase-order lines.

Order lines arrive as files of a staged folder. Two Structured Streaming
jobs read them:

* ``ingest_orders`` types each line exactly as the batch silver job does
  and appends it to the silver orders table through the file sink, whose
  commit log together with the checkpoint gives exactly-once output: a
  restart continues from the saved offsets and never loses or repeats a
  file's rows.
* ``monthly_order_counts`` keeps running line and distinct-order counts per
  creation month. Late lines (created months before their file) count in
  their creation month and nothing is dropped for lateness, so there is no
  watermark: the state is one running line count per order, kept in the
  checkpointed state store. Each micro-batch writes the orders it changed
  into its own partition of a change table (replayed batches overwrite
  their partition), and the monthly counts are read from the latest change
  of every order.

Both run with ``availableNow`` when called as jobs: they process every file
present and stop, which is the batch-compatible way to drive a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake import sinks
from procurelake.lake import Lake
from procurelake.operators.silver import ORDERS, apply_spec
from procurelake.plans import sql_rules as _s
from procurelake.sources import tables


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder, or a single file as a glob).
    A batch takes all new files unless ``max_files_per_trigger`` is given."""
    location = path if sinks.is_directory(spark, path) else path + "*"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def ingest_orders(spark: SparkSession, source_path: str, table_path: str,
                  checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Type streamed order lines and append them to the silver table."""
    schema = spark.read.parquet(source_path).schema
    typed = apply_spec(stream_source(spark, source_path, schema, max_files_per_trigger), ORDERS)
    query = (typed.writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint_path).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def order_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders as built by the stream, read through the sink's commit log."""
    lake = Lake.open(spark, source_dir)
    table_path = lake.path("streaming", "orders_silver")
    ingest_orders(spark, tables.source_path(source_dir, "order_lines"), table_path,
                  lake.path("streaming", "_checkpoints", "orders_silver"))
    return spark.read.parquet(table_path)


def _write_changes(changes_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(changes_path))
    return write


def count_orders_by_month(spark: SparkSession, source_path: str, changes_path: str,
                          checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Run the per-order running counts over every available file."""
    schema = spark.read.parquet(source_path).schema
    typed = apply_spec(stream_source(spark, source_path, schema, max_files_per_trigger), ORDERS)
    created = F.col("FechaCreacion")
    per_order = (
        typed.filter(created.isNotNull())
        .groupBy(F.year(created).alias("year"), F.month(created).alias("month"), F.col("ID"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    query = (per_order.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint_path)
             .foreachBatch(_write_changes(changes_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def monthly_counts_from_changes(changes: DataFrame) -> DataFrame:
    """Latest running count of each order, summed per month."""
    latest = changes.groupBy("year", "month", "ID").agg(
        F.max_by("lines", "batch_id").alias("lines"))
    return latest.groupBy(F.col("year").cast("int").alias("year"),
                          F.col("month").cast("int").alias("month")).agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count("ID").alias("orders"),
    )


def order_stream_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and distinct orders per creation month, kept by a stream."""
    lake = Lake.open(spark, source_dir)
    changes_path = lake.path("streaming", "order_month_changes")
    count_orders_by_month(spark, tables.source_path(source_dir, "order_lines"), changes_path,
                          lake.path("streaming", "_checkpoints", "order_month_changes"))
    if not sinks.path_exists(spark, changes_path):
        return spark.createDataFrame([], "year int, month int, lines bigint, orders bigint")
    return monthly_counts_from_changes(spark.read.parquet(changes_path))


# DuckDB statements of what the jobs above return, over the staged tables.

ORDER_STREAM_INGEST_SQL = _s.SILVER_ORDERS

ORDER_STREAM_MONTHLY_COUNTS_SQL = f"""SELECT CAST(year(FechaCreacion) AS INT) AS year,
 CAST(month(FechaCreacion) AS INT) AS month, count(*) AS lines, count(DISTINCT ID) AS orders
 FROM ({_s.SILVER_ORDERS}) WHERE FechaCreacion IS NOT NULL GROUP BY 1, 2"""
