"""Near-duplicate documents by MinHash bands, odd sketches and exact checks.

A document's set holds its distinct five-word shingles (lower-cased A-Z,
words split at ASCII white space). Documents with equal sets form a class,
and only one of each class takes part from there on:

1. MinHash samples of a set give ``BANDS`` keys; classes that share a key
   share a bucket. At a similarity of 0.85 two sets miss each other in every
   band with a probability of two in a million.
2. The same samples, folded into a parity bitmap (an odd sketch), estimate
   the similarity of two sets from the population count of the XOR of their
   bitmaps. Pairs estimated far below the threshold go no further.
3. Shingles that only one class with company holds can't be shared, which
   bounds what a class can have in common with any other. Most classes drop
   out here exactly, before any pair is made.
4. In each bucket all classes are compared with one hub, the class that
   shares most of its shingles. Links are confirmed on the full sets.
5. Only classes of a bucket that the hubs left in different components are
   then compared with each other, which keeps a large group of near copies
   from turning into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.llm.ids import id_of, node_of, row_node
from procurelake.operators.components import connected_components
from procurelake.session import saved, ship_package

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
BANDS, ROWS = 28, 6
SAMPLES = BANDS * ROWS
SKETCH_LONGS = 8
# Pairs estimated below this go no further: 4.5 standard deviations under 0.85.
LEAST_ESTIMATE = 0.70

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(85)
_FACTORS = _random.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 2**63, SAMPLES, dtype=np.uint64)
# Shingles that one pass of the sampling loop handles; bounds its memory.
_CHUNK = 100_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a whole text."""
    words = (text or "").encode().translate(LOWER).split()
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    width = min(n, SHINGLE_WORDS)
    rolled = hashes[: n - width + 1]
    for k in range(1, width):
        rolled = _mixed(rolled) + hashes[k : n - width + 1 + k]
    return np.unique(_mixed(rolled))


def _samples(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash samples, a row for each of the sets, none of them empty."""
    out = np.empty((len(sets), SAMPLES), np.uint64)
    at = 0
    while at < len(sets):
        to, total = at, 0
        while to < len(sets) and (to == at or total + len(sets[to]) <= _CHUNK):
            total += len(sets[to])
            to += 1
        flat = np.concatenate(sets[at:to])
        starts = np.cumsum([0, *(len(s) for s in sets[at : to - 1])])
        for k in range(SAMPLES):
            out[at:to, k] = np.minimum.reduceat((flat ^ _MASKS[k]) * _FACTORS[k], starts)
        at = to
    return out


def _bands(samples: np.ndarray) -> np.ndarray:
    """A key for each band, unlike between bands."""
    parts = samples.reshape(len(samples), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(ROWS):
        keys = _mixed(keys) + parts[:, :, k]
    return _mixed(keys)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: each (position, sample) flips one bit of its row."""
    out = np.zeros((len(samples), SKETCH_LONGS), np.uint64)
    rows = np.arange(len(samples))
    for k in range(samples.shape[1]):
        bit = _mixed(samples[:, k] + np.uint64(k)) % np.uint64(64 * SKETCH_LONGS)
        out[rows, bit >> np.uint64(6)] ^= np.uint64(1) << (bit & np.uint64(63))
    return out


def _lists(values: np.ndarray) -> pa.ListArray:
    flat = pa.array(values.reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), flat)


SKETCH_SCHEMA = "node long, n_shingles long, digest string, bands array<long>, sketch array<long>"


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            sets = [shingles(t.as_py()) for t in batch["text"]]
            known = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
            samples = _samples(known)
            yield pa.RecordBatch.from_arrays([
                batch["node"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets], pa.string()),
                _lists(_bands(samples)),
                _lists(odd_sketches(samples)),
            ], ["node", "n_shingles", "digest", "bands", "sketch"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            sets = [shingles(t.as_py()) for t in batch["text"]]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.ListArray.from_arrays(ends, pa.array(flat))], ["node", "shingles"])


def _may_link(a: str, b: str) -> Column:
    """Whether two classes can reach the threshold: by what they can share
    at most, and by the estimate of their odd sketches."""
    common = F.least(f"{a}.common", f"{b}.common")
    bound = 100 * common >= THRESHOLD_PERCENT * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles") - common)
    bits = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
                for i in range(SKETCH_LONGS)), F.lit(0))
    size = 64 * SKETCH_LONGS
    most = size / 2 * (1 - (1 - 2 / size) ** (2 * SAMPLES * (1 - LEAST_ESTIMATE)))
    return bound & (bits <= F.lit(most))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that reach the threshold on their full sets."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= THRESHOLD_PERCENT * (F.size("x") + F.size("y") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether that is its own id), plus ``node``.

    NULL, empty and blank texts have no shingles and link with nothing. Texts
    of fewer than five words are one shingle. Rows that repeat an id share
    its component. Rows without an id are compared like others; where no row
    of a component has an id, ``component_id`` is NULL and they are kept.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    texts = texts.select("doc_id", node_of(F.col("doc_id"), F.col("text")).alias("node"), "text")
    rows = saved(texts.select("node", "text").mapInArrow(_sketch_rows, SKETCH_SCHEMA), "sketches")
    classes = saved(
        rows.where("n_shingles > 0").groupBy("digest").agg(
            F.min("node").alias("node"), F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")

    keys = classes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    company = saved(keys.join(shared, "key", "left_semi").select("node").distinct(), "company")
    sets = saved(
        texts.select("node", "text").join(company.hint("shuffle_hash"), "node", "left_semi")
        .mapInArrow(_set_rows, "node long, shingles array<long>").dropDuplicates(["node"]), "sets")
    alone = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).where("n = 1")
             .groupBy("node").agg(F.count(F.lit(1)).alias("alone")))
    common = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    live = saved(
        classes.join(company, "node").join(alone, "node", "left")
        .select("node", "n_shingles", common.alias("common"), "bands", "sketch")
        .where(100 * F.col("common") >= THRESHOLD_PERCENT * F.col("n_shingles")), "live")

    members = live.select(F.explode("bands").alias("key"), "*")
    rank = F.struct(F.col("common") / F.col("n_shingles"), -F.col("node"))
    hubs = members.groupBy("key").agg(F.max_by("node", rank).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    hub_rows = live.select(F.col("node").alias("hub"), *(c for c in live.columns if c not in ("node", "bands")))
    spokes = members.select("key", "node").join(hubs, "key").where("node != hub").select("node", "hub").distinct()
    near_hub = (spokes.join(live.alias("m"), "node").join(hub_rows.alias("h"), "hub").where(_may_link("m", "h"))
                .select(F.col("node").alias("a"), F.col("hub").alias("b")))
    groups = connected_components(_links(near_hub, sets))

    placed = live.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = saved(placed.select(F.explode("bands").alias("key"), "*"), "placed")
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    placed = placed.join(split.select("key"), "key", "left_semi")
    a, b = placed.alias("a"), placed.alias("b")
    first_key = F.array_intersect("a.bands", "b.bands")[0] == F.col("a.key")
    across = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
                    & (F.col("a.root") != F.col("b.root")) & _may_link("a", "b") & first_key)
    ends = _links(across.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), sets)
    root = lambda end: live.join(groups, "node", "left").select(
        F.col("node").alias(end), F.coalesce("root", "node").alias(f"{end}_root"))
    bridges = connected_components(ends.join(root("a"), "a").join(root("b"), "b").select("a_root", "b_root"))

    roots = groups.join(bridges.select(F.col("node").alias("root"), F.col("root").alias("further")), "root", "left")
    roots = roots.select("node", F.coalesce("further", "root").alias("root")).union(
        bridges.join(groups, "node", "left_anti"))
    of_digest = classes.select("digest", "node").join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root"))
    found = rows.select("node", "n_shingles", "digest").join(of_digest, "digest", "left").select(
        "node", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("node")).alias("root"))
    return found.select(id_of(F.col("node")).alias("doc_id"), "n_shingles", id_of(F.col("root")).alias("component_id"),
                        (F.col("node") == F.col("root")).alias("kept"), "node")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each component, that with
    the smallest id, all columns as they were. Different texts under one id, or without an id, are
    different documents; of rows that repeat both id and text, one stays."""
    node = row_node("doc_id", "text")
    roots = near_duplicates(docs.select(node.alias("doc_id"), "text")).select("node", F.col("component_id").alias("root")).distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    found = saved(docs.select(node.alias("node"), order.alias("order")).join(roots, "node"), "found")
    first = found.groupBy("root").agg(F.min(F.struct("order", "node")).alias("first")).select("first.node")
    own = row_node("d.doc_id", "d.text") == F.col("f.node")
    dropped = found.join(first, "node", "left_anti").select("node").distinct()
    left = docs.alias("d").join(dropped.alias("f").hint("shuffle_hash"), own, "left_anti")
    again = saved(found.join(first, "node", "left_semi").groupBy("node").count().where("count > 1").select("node"), "repeated").alias("f")
    if again.isEmpty():
        return left
    return left.alias("d").join(again, own, "left_anti").unionByName(
        left.alias("d").join(again, own, "left_semi").dropDuplicates(["doc_id", "text"]))
