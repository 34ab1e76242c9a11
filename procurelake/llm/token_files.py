"""Token ids as Parquet list columns.

Documents are range-sorted by id, encoded in place and written in that order.
A file's ``tokens`` column is dictionary-encoded, since a row group holds far
fewer different ids than ids; ``doc_id``, ``first`` and ``n_tokens`` grow
slowly or vary little and are delta-encoded. Row groups and pages have set
sizes, and page indexes let a reader fetch the ids of a few documents, or the
lengths of all of them, without the rest of a file.

Encoding looks up pieces of text seen before. Texts are cut only where the
tokenizer starts a new token in any case: before a word with its one leading
blank, after it where a punctuation mark follows, and around white space.
Texts with special tokens, or with control characters that only Python takes
for white space, are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from procurelake.session import ship_package

END = 0
_END_BYTES = array("I", [END]).tobytes()
ROW_GROUP_BYTES = 32 * 2**20
PAGE_BYTES = 64 * 2**10
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "first", "n_tokens", "part")},
}

_PIECE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\s.,;:!?*#$%&]|$)| ?\S+|\s+(?!\S)|\s")
_WHOLE = re.compile(r"[\x1c-\x1f]")
_MOST_PIECES = 800_000


class Encoder(dict):
    """Encodes whole texts to little-endian 32-bit ids, ``END`` last. As a
    dictionary it holds the ids of pieces seen before."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) < _MOST_PIECES and len(piece) < 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        whole = _WHOLE.search(text) or any(s in text for s in self.special)
        pieces = [text] if whole else _PIECE.findall(text)
        return b"".join(map(self.__missing__ if whole else self.__getitem__, pieces)) + _END_BYTES


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One for all tasks of a worker process."""
    return Encoder(tokenizer_json)


def _encoded(tokenizer_json: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = _encoder(tokenizer_json), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [encoder.encode(t or "") for t in batch["text"].to_pylist()]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.r_[0, np.cumsum(lengths)]
                tokens = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["part"], pa.array(first + ends[:-1]), pa.array(lengths), tokens],
                    ["doc_id", "part", "first", "n_tokens", "tokens"])
                first += int(ends[-1])

    return rows


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every whole text (NULL: empty) and write the ids under ``path``
    in ascending ``doc_id`` order, rows without an id first. Rows that repeat
    an id are ordered by a hash of their text."""
    ship_package(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    placed = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    placed.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        _encoded(tokenizer_json), "doc_id long, part int, first long, n_tokens long, tokens array<int>"
    ).write.options(**PARQUET_OPTIONS).parquet(path)


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        ids, ends = tokens.values.to_numpy(zero_copy_only=False).astype("<u4"), tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], batch["first"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "part", "first", "n_tokens", "ids_crc32"])


def read_digests(spark, path: str) -> DataFrame:
    """Read token files back: per document ``doc_id``, ``start`` (ids before
    it in all files), ``n_tokens`` and ``ids_crc32`` of its ids. Offsets of
    the files come from their metadata columns alone."""
    files = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    return files.select("doc_id", "part", "first", "tokens").mapInArrow(
        _checked, "doc_id long, part int, first long, n_tokens long, ids_crc32 long").join(parts, "part").select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
