"""Landing-zone jobs: profile and catalog raw files, track header drift,
gate tender files by width, and stage every readable file as all-string
Parquet."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from procurelake import sinks
from procurelake.functions.text import registry_na
from procurelake.lake import Lake
from procurelake.operators import conform
from procurelake.plans import by_file
from procurelake.sources import landing

# Header width of the tender exports handled here (105 in the full exports).
TENDER_COLUMNS = 13
# Layouts written at the same time.
STAGING_WRITERS = 8


def _landing(spark: SparkSession, source_dir: str) -> tuple[Lake, DataFrame]:
    lake = Lake.open(spark, source_dir)
    return lake, lake.staged("landing_files")


def raw_file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every landed raw file, also written as a timestamped CSV report."""
    lake, files = _landing(spark, source_dir)
    profile = sinks.write_and_read(spark, landing.file_profile(files),
                                   lake.path("audit", "raw_file_profile"))
    sinks.write_csv_report(profile, sinks.stamped(lake.path("reports", "raw_file_profile"), "csv"))
    return profile


def raw_schema_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header column of every landed file, also written as a timestamped CSV report."""
    lake, files = _landing(spark, source_dir)
    catalog = sinks.write_and_read(spark, landing.schema_catalog(landing.probe_files(files)),
                                   lake.path("audit", "raw_schema_catalog"))
    sinks.write_csv_report(catalog, sinks.stamped(lake.path("reports", "raw_schema_catalog"), "csv"))
    return catalog


def raw_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header columns per dataset and year, with names added and removed."""
    _, files = _landing(spark, source_dir)
    return landing.schema_drift(landing.schema_catalog(landing.probe_files(files)))


def tender_schema_gate(spark: SparkSession, source_dir: str,
                       expected_columns: int = TENDER_COLUMNS) -> DataFrame:
    """Readable tender files with their header width and acceptance."""
    _, files = _landing(spark, source_dir)
    return landing.schema_gate(landing.probe_files(files), expected_columns)


def _write_tables(records: DataFrame, path: str, origin: dict[str, Column], partition_by: list[str],
                  registry_null_tokens: bool = False, replace: str = "static") -> None:
    """Write saved records as all-string tables, one for each layout, with
    the columns ``origin`` beside the files' own. They replace whole tables,
    or with ``dynamic`` only the partitions that they fall into."""

    def write_layout(row: Row) -> None:
        fields = [F.col("fields")[i] for i in range(len(row["names"]))]
        if registry_null_tokens:
            is_text = landing.extension(F.col("path")) == ".txt"
            fields = [F.when(is_text, registry_na(f)).otherwise(f) for f in fields]
        staged = records.filter((F.col("layout") == row["layout"]) & (F.col("row_index") >= 0)).select(
            *[f.alias(name) for f, name in zip(fields, row["names"])], *[c.alias(name) for name, c in origin.items()])
        (staged.write.mode("overwrite").option("partitionOverwriteMode", replace).option("compression", "zstd")
         .partitionBy(*partition_by).parquet(f"{path}/{row['layout']}"))

    # One row per different header.
    headers = records.filter(F.col("row_index") == landing.HEADER_ROW)
    layouts = headers.groupBy("layout").agg(F.first("fields").alias("names")).collect()
    with ThreadPoolExecutor(max_workers=STAGING_WRITERS) as pool:
        list(pool.map(write_layout, layouts))


def _saved_records(records: DataFrame, path: str) -> DataFrame:
    (records.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("compression", "zstd").partitionBy("layout").parquet(path))
    return records.sparkSession.read.schema(landing.RECORD_SCHEMA).parquet(path)


def stage_files(lake: Lake, files: DataFrame, accepted_tender_width: int | None = None,
                registry_null_tokens: bool = False, force: bool = False) -> DataFrame:
    """Stage raw files and return one status row per file.

    Only files that haven't been staged yet are opened, or all with
    ``force``. Their records are saved by layout (their file's column names).
    Each layout is then written by one job as zstd Parquet, partitioned by
    dataset, output name and file, so the number of jobs follows the number
    of different headers, not of files. ``staged_table`` reads one table;
    files that share dataset and stem are in the same one.
    With ``accepted_tender_width``, tender files of another width are
    reported as 'rejected' and not staged. With ``registry_null_tokens``,
    values of registry text files that are exactly ``NA``, ``N/A``,
    ``null`` or empty are staged as NULL, as the registry loader did.
    """
    spark = lake.spark
    files = landing.raw_files(files).withColumn(by_file.KEY, by_file.file_key())
    names = files.select("path", by_file.KEY)
    # Values differ with the option, so what it stages is kept apart.
    base = "staging/registry_nulls" if registry_null_tokens else "staging/plain"

    def probe(new: DataFrame) -> DataFrame:
        widths = landing.header_widths(files.join(new, by_file.KEY, "left_semi"))
        return names.join(new, by_file.KEY, "left_semi").join(widths, "path")

    def stage(new: DataFrame) -> DataFrame:
        parsed = landing.parse_files(files.join(new, by_file.KEY, "left_semi"))
        records = _saved_records(parsed, lake.path(base, "_records")).join(names, "path")
        _write_tables(records, lake.path(base, "files"), {
            "source_path": F.col("path"),
            "staged_dataset": landing.dataset(F.col("path")),
            "staged_name": landing.stem(F.col("path")),
            by_file.KEY: F.col(by_file.KEY),
        }, ["staged_dataset", "staged_name", by_file.KEY], registry_null_tokens, "dynamic")
        return new.join(_record_counts(records, by_file.KEY, "layout"), by_file.KEY, "left")

    widths = by_file.recorded(spark, lake.path(base, "_widths"), names, probe, force)
    plan = sinks.write_and_read(spark, landing.staging_status(widths, accepted_tender_width),
                                lake.path(base, "_plan"), "zstd")
    counts = by_file.recorded(spark, lake.path(base, "_counts"), plan.filter("status = 'ok'"), stage, force)
    # A file that could be probed but not parsed has no header row.
    status = F.when((F.col("status") == "ok") & F.col("columns").isNull(), "failed").otherwise(F.col("status"))
    return sinks.write_and_read(spark, plan.join(counts, by_file.KEY, "left").select(
        "path", "dataset", "output_name", status.alias("status"), "rows", "columns", "layout", F.lit(base).alias("base"), by_file.KEY,
    ), lake.path("staging", "_files"), "zstd")


def _record_counts(records: DataFrame, *keys: str) -> DataFrame:
    """Data records and header width of each text; NULL width without header."""
    return records.groupBy(*keys).agg(
        F.count_if(F.col("row_index") >= 0).alias("rows"),
        F.max(F.when(F.col("row_index") == landing.HEADER_ROW, F.size("fields"))).cast("int").alias("columns"))


def stage_zip_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every CSV in every landed ZIP, not only the first, and return a
    status row for each. A damaged one fails alone. ``staged_member`` reads
    what is staged."""
    lake, files = _landing(spark, source_dir)
    archives = files.filter(landing.extension(F.col("path")) == ".zip")
    records = _saved_records(landing.parse_members(archives), lake.path("staging_members", "_records"))
    _write_tables(records, lake.path("staging_members", "tables"), {
        "source_path": F.col("path"),
        "source_member": F.col("member"),
        "member_position": F.col("position"),
    }, ["member_position"])
    found = _record_counts(records, "path", "position", "member", "layout")
    ok = F.col("columns").isNotNull()
    return sinks.write_and_read(spark, found.select(
        "path", "position", "member", F.when(ok, "ok").otherwise("failed").alias("status"),
        F.when(ok, F.col("rows")).alias("rows"), "columns", "layout",
    ), lake.path("staging_members", "_files"), "zstd").drop("layout")


def staged_member(lake: Lake, path: str, position: int) -> DataFrame:
    """All-string rows of one CSV of an archive, with their origin."""
    spark = lake.spark
    member = (F.col("path") == path) & (F.col("position") == position) & (F.col("status") == "ok")
    found = spark.read.parquet(lake.path("staging_members", "_files")).filter(member).first()
    if found is None:
        raise LookupError(f"no CSV {position} is staged from {path}")
    table = _read_strings(spark, lake.path("staging_members", "tables", found["layout"]))
    return table.filter((F.col("source_path") == path) & (F.col("member_position") == str(position))).drop("member_position")


def _read_strings(spark: SparkSession, path: str) -> DataFrame:
    """A staged table. All strings: a name like 007 must not become a number."""
    names = spark.read.parquet(path).columns
    return spark.read.schema(StructType([StructField(c, StringType()) for c in names])).parquet(path)


def staged_files(lake: Lake, dataset: str) -> DataFrame:
    """Status rows of the staged files of a dataset that have any rows."""
    return lake.spark.read.parquet(lake.path("staging", "_files")).filter((F.col("dataset") == dataset) & (F.col("rows") > 0))


def staged_layouts(lake: Lake, files: DataFrame) -> list[DataFrame]:
    """Rows of some of the ``staged_files``: a DataFrame for each different
    header, with path and key of each row's file."""
    frames = []
    for row in files.select("layout", "base").distinct().orderBy("layout").collect():
        df = _read_strings(lake.spark, lake.path(row["base"], "files", row["layout"]))
        frames.append(df.join(files.select(by_file.KEY), by_file.KEY, "left_semi")
                      .select(*(F.col(f"`{c}`") for c in df.columns if c not in ("staged_dataset", "staged_name"))))
    return frames


def staged_table(lake: Lake, dataset: str, output_name: str) -> DataFrame:
    """One staged table; columns that some of its files lack are NULL there."""
    frames = staged_layouts(lake, staged_files(lake, dataset).filter(F.col("output_name") == output_name))
    return conform.union_by_name(frames).drop(by_file.KEY) if frames else lake.spark.createDataFrame([], "source_path string")


def stage_raw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every landed CSV, ZIP and text file; failed files become rows."""
    lake, files = _landing(spark, source_dir)
    return stage_files(lake, files).drop("layout", "base", by_file.KEY)
