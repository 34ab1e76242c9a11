"""Web archives with a two-level capture index.

``write_archives`` writes a WARC record for each page, every record as a gzip
member of its own. Of pages with equal payloads the one with the smallest id
is a response and the others revisit it. A task writes to files with new
names and returns the place of every record, so of tasks that ran twice only
the files named in the committed table count.

``write_index`` sorts the captures by reversed-host URL key and packs them
into compressed blocks. Each block is a row that also holds its first and
last key: these columns are the sparse directory. ``lookup`` finds a URL's
block by the directory, searches the block by bisection and then reads only
the byte range of the record. ``read_captures`` reads all captures of an
index in the order of the archives.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.session import saved, ship_package

CAPTURES_PER_BLOCK = 1000
BYTES_PER_FILE = 256 * 2**20
# Compressed bytes that one task reads back, at most about.
BYTES_PER_READ = 128 * 2**20


def sha1_base32(payload: str) -> str:
    return base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()


def url_key(url: Column) -> Column:
    """Reversed host, then path and query, in lower case: pages of one site
    and its subdomains sort together. Empty for NULL."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://[^/?#]*|#.*$", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a local, HDFS, S3 or GCS path."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", re.sub(r"^s3[an]://", "s3://", path)))


def _record(row: dict, date: str) -> bytes:
    """A whole WARC record."""
    payload = b"" if row["revisit"] else row["payload"].encode()
    head = {"WARC-Type": "revisit" if row["revisit"] else "response", "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
            "WARC-Date": date, "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", " ", row["url"] or ""),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}"}
    if row["revisit"]:
        head |= {"WARC-Refers-To": f"<urn:page:{row['first_id']}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"Content-Type": "text/html", "Content-Length": str(len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record's gzip member."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as WARC files under ``path`` and return their captures:
    ``url``, ``path``, ``at`` and ``bytes``. NULL html is an empty payload.
    Payloads under ``min_revisit_bytes`` are never revisited. Rows that also
    repeat the page id and url of a response are responses too.

    Roles are decided on ids and digests alone. Payloads move by digest, page
    id and url together, so copies of one payload spread over all tasks."""
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                        (F.octet_length(payload) >= min_revisit_bytes).alias("shared"))
    roles = saved(rows.drop("payload"), "digests").where("shared")
    first = saved(roles.groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias("first"))
                  .select("digest", F.col("first.page_id").alias("first_id"), F.col("first.url").alias("first_url")), "responses")
    is_first = F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("url").eqNullSafe(F.col("first_url"))
    no_first = F.lit(None).cast("long").alias("first_id")
    columns = ["page_id", "url", "payload", "digest", "first_id", "revisit"]
    responses = rows.alias("r").join(first.alias("f"), (F.col("r.digest") == F.col("f.digest")) & is_first, "left_semi")
    responses = responses.unionByName(rows.where("NOT shared")).select("*", no_first, F.lit(False).alias("revisit"))
    revisits = roles.join(first, "digest").where(~is_first).select("*", F.lit("").alias("payload"), F.lit(True).alias("revisit"))
    rows = responses.select(columns).union(revisits.select(columns))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_path(path)
        system.create_dir(folder, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if out is None or at > BYTES_PER_FILE:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{folder}/{name}", compression=None)
                member = gzip.compress(_record(row, date), 6, mtime=0)
                out.write(member)
                found.append((row["url"], f"{path}/{name}", at, len(member)))
                at += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*found, strict=True) if found else ((),) * 4, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                ["url", "path", "at", "bytes"])
        if out:
            out.close()

    return saved(rows.mapInArrow(write, "url string, path string, at long, bytes long"), "captures")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines: list[tuple[str, str, int]] = []

    def block(part: list[tuple[str, str, int]]) -> pa.RecordBatch:
        packed = gzip.compress("\n".join(line for _, line, _ in part).encode(), 6)
        return pa.RecordBatch.from_pydict({"first_key": [part[0][0]], "last_key": [part[-1][0]], "captures": [len(part)],
                                           "bytes": [sum(size for _, _, size in part)], "block": [packed]})

    for batch in batches:
        for row in batch.to_pylist():
            lines.append((row["key"], json.dumps([row["key"], row["url"], row["path"], row["at"], row["bytes"]]), row["bytes"]))
        while len(lines) >= CAPTURES_PER_BLOCK:
            yield block(lines[:CAPTURES_PER_BLOCK])
            del lines[:CAPTURES_PER_BLOCK]
    if lines:
        yield block(lines)


def write_index(captures: DataFrame, path: str) -> None:
    """Index the captures that ``write_archives`` returned."""
    keyed = captures.select(url_key(F.col("url")).alias("key"), "*")
    keyed.repartitionByRange("key", "path", "at").sortWithinPartitions("key", "path", "at").mapInArrow(
        _blocks, "first_key string, last_key string, captures long, bytes long, block binary").write.parquet(path)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"].to_pylist():
            lines = [json.loads(x) for x in gzip.decompress(block).decode().split("\n")]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in lines]) for i in (2, 3, 4)], ["path", "at", "bytes"])


CAPTURE_TYPES = {"page_id": pa.int64(), "record_type": pa.string(), "payload_digest": pa.string(),
                 "refers_to": pa.int64(), "url": pa.string(), "payload": pa.string()}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records by their byte ranges. Payloads must match their digests."""
    opened, name = None, None
    number = lambda urn: int(n) if (n := urn.strip("<>").rpartition(":")[2]).lstrip("-").isdigit() else None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["path"] != name:
                name = row["path"]
                system, inner = open_path(name)
                opened = system.open_input_file(inner)
            head, payload = parse_record(opened.read_at(row["bytes"], row["at"]))
            text, digest = payload.decode(), head["WARC-Payload-Digest"].removeprefix("sha1:")
            if head["WARC-Type"] == "response" and sha1_base32(text) != digest:
                raise ValueError(f"{name} at {row['at']}: the payload doesn't match its digest")
            out.append((number(head["WARC-Record-ID"]), head["WARC-Type"], digest, number(head.get("WARC-Refers-To", "")),
                        head["WARC-Target-URI"], text))
        columns = zip(*out, strict=True) if out else ((),) * len(CAPTURE_TYPES)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, CAPTURE_TYPES.values(), strict=True)], [*CAPTURE_TYPES])


def read_captures(spark: SparkSession, index: str) -> DataFrame:
    """All captures of an index with their payloads (empty for revisits). The
    number of reading tasks follows the archives' bytes, not the index's."""
    ship_package(spark)
    size = spark.read.parquet(index).agg(F.sum("bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_READ))
    found = spark.read.parquet(index).select("block").mapInArrow(_entries, "path string, at long, bytes long")
    return found.repartitionByRange(tasks, "path", "at").sortWithinPartitions("path", "at").mapInArrow(
        _read, "page_id long, record_type string, payload_digest string, refers_to long, url string, payload string")


def lookup(spark: SparkSession, index: str, url: str) -> list[tuple[dict[str, str], bytes]]:
    """Headers and payload of each capture of ``url``. Of the index only the
    directory and the one or few blocks around the key are read."""
    key = spark.range(1).select(url_key(F.lit(url))).first()[0]
    found = []
    for row in spark.read.parquet(index).where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("block").collect():
        lines = [json.loads(x) for x in gzip.decompress(row["block"]).decode().split("\n")]
        for _, own, path, at, length in lines[bisect.bisect_left(lines, [key]) : bisect.bisect_left(lines, [key + "\0"])]:
            if own == url:
                system, inner = open_path(path)
                found.append(parse_record(system.open_input_file(inner).read_at(length, at)))
    return found
