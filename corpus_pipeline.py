"""From raw documents to token files for language-model training.

Each stage takes (spark, docs, source_dir) and returns the documents that it
keeps, as they were; the last writes their token ids and returns a digest of
the files. ``run`` writes every stage's result to a new shared folder and
starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelake.llm import decontamination, jobs, mixing, near_dedup, repetition
from procurelake.session import saved
from procurelake.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops short and repetitive documents."""
    return repetition.passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies."""
    return near_dedup.without_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes each source to its target weight, repeating documents of small
    ones."""
    return mixing.mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Writes token ids and returns a digest of each document's."""
    return jobs.tokenized(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
