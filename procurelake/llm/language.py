"""Language of texts by the nearest of several centroids per language.

A text is the TF-IDF vector of its letter n-grams, hashed to a fixed number
of buckets and scaled to length one. How many documents hold a bucket is
counted over all labelled documents. A language is written in more than one
style, so a bounded sample of its documents is clustered, and each cluster's
mean direction is a centroid. A text gets the language of the centroid with
the largest cosine, and is marked as unfamiliar where even that one is
further away than nearly all documents it was learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import ship_package

BUCKET_BITS = 13
BUCKETS = 2**BUCKET_BITS
LENGTHS = (1, 2, 3)
# About so many documents of each language are clustered at most.
MOST_PER_LANGUAGE = 1000
CLUSTERS, ROUNDS = 4, 12
# Smaller clusters, by their share of the sample, hold odd texts and are dropped.
LEAST_CLUSTER = 0.05
# Share of the clustered documents that are further from their centroid than
# a text may be.
FAR_SHARE = 0.01
NO_LANGUAGE = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Letters handled at a time; bounds the memory that a long text takes.
_CHUNK = 1_000_000


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's n-grams occur in a whole text. Everything
    between two words counts as one space. None without any letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))[letter | np.append(True, letter[:-1])]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for n in LENGTHS:
        for at in range(0, len(codes) - n + 1, _CHUNK):
            part = codes[at : at + _CHUNK + n - 1]
            mixed = np.full(len(part) - n + 1, n, np.uint32)
            for k in range(n):
                mixed = (mixed ^ part[k : len(part) - n + 1 + k]) * _FACTORS[k]
                mixed ^= mixed >> np.uint32(15)
            counts += np.bincount((mixed * _FACTORS[0]) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return counts


def vector(text: str | None, rarity: np.ndarray) -> np.ndarray | None:
    """TF-IDF vector of length one, or None for a text without letters."""
    counts = ngram_counts(text)
    if counts is None:
        return None
    weighted = np.log1p(counts) * rarity
    return (weighted / np.linalg.norm(weighted)).astype(np.float32)


class Model(NamedTuple):
    """``centroids`` has a row for each of ``languages``, which repeat; a
    text is familiar with at least the row's cosine in ``limits``."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with letters, then those that hold each bucket."""
    held = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts = ngram_counts(text.as_py())
            if counts is not None:
                held += np.append(True, counts > 0)
    yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS + 1), pa.int32()), pa.array(held)], ["bucket", "n"])


def cluster(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spherical k-means from starting points far from each other, outliers
    left aside: centroids, their numbers of vectors, and the cosine that all
    but the furthest have."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    for _ in range(min(CLUSTERS, len(vectors)) - 1):
        nearness = (vectors @ vectors[chosen].T).max(axis=1)
        chosen.append(int(np.argsort(nearness, kind="stable")[len(vectors) // 10]))
    centres = vectors[chosen]
    for _ in range(ROUNDS):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) for k in np.unique(own)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cosines = vectors @ centres.T
    own = cosines.argmax(axis=1)
    sizes = np.bincount(own, minlength=len(centres))
    used = np.flatnonzero(sizes >= min(sizes.max(), LEAST_CLUSTER * len(vectors)))
    limits = [np.quantile(cosines[own == k, k], FAR_SHARE) for k in used]
    return centres[used], sizes[used], np.array(limits)


def _clusters(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    vectors = np.stack([np.frombuffer(v.as_buffer(), np.float32) for v in table["vector"]])
    centres, sizes, limits = cluster(vectors)
    return pa.table({"language": [table["language"][0].as_py()] * len(centres), "size": sizes.astype(np.int64),
                     "familiar": limits.astype(float), "centre": [c.astype(np.float32).tobytes() for c in centres]})


def train(docs: DataFrame, language: str = "lang", text: str = "text") -> Model:
    """Learn from the rows of ``docs`` whose language isn't NULL."""
    ship_package(docs.sparkSession)
    known = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).where(
        "language IS NOT NULL AND text IS NOT NULL")
    held = np.zeros(BUCKETS + 1)
    for row in known.select("text").mapInArrow(_document_counts, "bucket int, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        held[row["bucket"]] = row["n"]
    rarity = np.log((1 + held[0]) / (1 + held[1:])) + 1

    # Equal texts have one place, so copies count once.
    texts = known.withColumn("place", F.xxhash64("text"))
    sizes = known.groupBy("language").agg((MOST_PER_LANGUAGE / F.count(F.lit(1))).alias("share"))
    chosen = texts.join(F.broadcast(sizes), "language").where(F.pmod("place", F.lit(10**6)) < F.col("share") * 10**6)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vector(t.as_py(), rarity) for t in batch["text"]]
            packed = pa.array([None if v is None else v.tobytes() for v in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["language"], batch["place"], packed], ["language", "place", "vector"])

    found = (chosen.drop("share").dropDuplicates(["language", "place"])
             .mapInArrow(vectors, "language string, place long, vector binary").where("vector IS NOT NULL")
             .groupBy("language").applyInArrow(_clusters, "language string, size long, familiar double, centre binary")
             .orderBy("language", F.desc("size"), "centre").collect())
    centres = np.array([np.frombuffer(r["centre"], np.float32) for r in found]).reshape(-1, BUCKETS)
    kept = _own_clusters([r["language"] for r in found], np.array([r["size"] for r in found]), centres)
    return Model(rarity, [found[i]["language"] for i in kept], centres[kept], np.array([found[i]["familiar"] for i in kept]))


def _own_clusters(languages: list[str], sizes: np.ndarray, centres: np.ndarray) -> list[int]:
    """Clusters that aren't nearer to another language's mean than to that of
    their own: those hold mislabelled documents. Each language keeps its
    largest, which comes first."""
    names = sorted(set(languages))
    means = np.array([np.sum([s * c for name, s, c in zip(languages, sizes, centres, strict=True) if name == n], axis=0)
                      for n in names]).reshape(len(names), BUCKETS)
    means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    return [i for i, name in enumerate(languages)
            if name not in languages[:i] or names[int(np.argmax(means @ centres[i]))] == name]


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``language``, its cosine ``score`` from 0 to 1 and
    ``familiar``, which is false for texts far from all centroids.

    NULL texts, texts without a letter and all texts of a model without
    languages get ``und`` and a score of 0. Equal cosines go to the first
    language by name. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, familiar boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        rarity, languages, centroids, limits = shared.value
        found = []
        for text in texts:
            own = vector(text, rarity) if languages else None
            if own is None:
                found.append((NO_LANGUAGE, 0.0, False))
                continue
            cosines = centroids @ own
            best = int(np.argmax(cosines))
            found.append((languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= limits[best])))
        return pd.DataFrame(found, columns=["language", "score", "familiar"])

    found = docs.withColumn("language", nearest(F.col(text)))
    return found.withColumns({"score": F.col("language.score"), "familiar": F.col("language.familiar"),
                              "language": F.col("language.language")})
