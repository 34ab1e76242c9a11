"""Corpus jobs: functions of (spark, source_dir) that apply an operator of
this subpackage to the whole ``documents`` or ``pages`` table of a folder of
Parquet tables, and return one row for each of its rows unless they say
otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import (
    conversation_trie,
    decontamination,
    html_text,
    language,
    mixing,
    near_dedup,
    personal_data,
    repetition,
    sharding,
    token_files,
    toxicity,
    web_archive,
    whitening,
)
from procurelake.session import saved, shared_root
from procurelake.sources.tables import read_table

HOLD_OUT = 5
# One fold in four, this one, tests the languages.
LANGUAGE_FOLDS, LANGUAGE_TEST = 4, 2
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
TOKENIZER = "byte_bpe_50k.json"


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """A row for each item of ``benchmark`` found in a document."""
    docs, items = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    return decontamination.find_leaks(docs, items).drop("node")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.personal_data(read_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(personal_data.joined(F.col("base")), 256).alias("base_sha256"),
                        personal_data.joined(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document. One fold in five, by the id's checksum, is
    held out of training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 0, F.lit(False))
    weights = toxicity.train(docs.where(~held_out), read_table(spark, source_dir, "labels"))
    return toxicity.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_start", "worst_end")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of each document."""
    return mixing.mix(read_table(spark, source_dir, "documents")).drop("key")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each page."""
    return html_text.extract_text(read_table(spark, source_dir, "pages"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, index the archives and read every capture back
    through the index."""
    archives, index = _new_folder(spark, "archives"), _new_folder(spark, "index")
    captures = web_archive.write_archives(read_table(spark, source_dir, "pages"), archives, ARCHIVE_DATE)
    web_archive.write_index(captures, index)
    read = web_archive.read_captures(spark, index).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    captures = saved(read.drop("payload", "url"), "captures")
    full = captures.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return captures.drop("payload_bytes").join(full, "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of each document among 24 shards. Its id decides."""
    return sharding.assign_shards(read_table(spark, source_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repetition_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition measures of each document, and whether it passes."""
    return repetition.repetition_rules(read_table(spark, source_dir, "documents"))


def token_digests(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents and read them back. The tokenizer
    is a file of the tokenizers library, by default from ``TOKENIZER_DIR``."""
    return tokenized(read_table(spark, source_dir, "documents"), tokenizer_file)


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token files of ``docs`` in a new shared folder, read back."""
    path = _new_folder(docs.sparkSession, "tokens")
    token_files.write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_files.read_digests(docs.sparkSession, path)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of each document, and whether it stays."""
    return near_dedup.near_duplicates(read_table(spark, source_dir, "documents")).drop("node")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened coordinates of each vector along the strongest components."""
    return whitening.whiten(read_table(spark, source_dir, "embeddings"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document. One fold in four, by the id's checksum, is
    held out of training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == LANGUAGE_TEST, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "familiar")


def conversation_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """First turns that conversations have in common, and what handling them
    once saves."""
    return conversation_trie.prefix_trie(read_table(spark, source_dir, "conversations"))
