"""Toxic sentences learnt from document labels: multiple-instance learning.

A document is toxic when one of its sentences is, so only documents need
labels. A sentence's probability comes from a logistic model over its words
and word beginnings; a document's is the noisy-or of its sentences. Training
maximises the likelihood of the document labels, which pushes the blame to
the sentences that toxic documents have and others lack. Only features that
enough toxic documents hold, and hold far more often than others, get a
weight, so a small training set can't blame rare harmless words. The same
model then scores every sentence of every document and so locates the
offending ones.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import ship_package

# About so many labelled documents of either label are fitted at most, chosen
# by a hash of their id.
MOST_PER_LABEL = 2500
BUCKETS = 2**18
PREFIXES = (4, 5)
# A feature counts with so many toxic documents, and such a ratio of its
# frequencies in toxic and other documents.
LEAST_DOCS, LEAST_LIFT = 3, 4.0
ROUNDS, STEP, DECAY = 100, 1.0, 1e-3
# Log-odds of a sentence without known words.
START = -11.0
# A long text isn't toxic for its length: beyond so many sentences, each one
# starts lower by the logarithm of their ratio.
USUAL_SENTENCES = 200

_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
_WORD = re.compile(r"[^\W\d_]+")


class _Features(dict):
    """Word to the buckets of the word and of its beginnings, with weights
    only to those that have one."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = {word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)}
        buckets = tuple(xxhash.xxh3_64_intdigest(x) % BUCKETS for x in found)
        if self.weights is not None:
            buckets = tuple(b for b in buckets if self.weights[b])
        if len(self) < 300_000:
            self[word] = buckets
        return buckets


def sentences(text: str) -> Iterator[tuple[int, str]]:
    """(start, sentence) over a whole text, without blank ones."""
    at = 0
    for gap in [*_SENTENCE.finditer(text), None]:
        end = gap.start() if gap else len(text)
        if text[at:end].strip():
            yield at, text[at:end]
        at = gap.end() if gap else end


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: list[str], labels: list[int]) -> np.ndarray:
    """Weights of the buckets by gradient ascent with per-weight step sizes."""
    features, bags, rows, columns, n = _Features(), array("i"), array("i"), array("i"), 0
    held = {0: np.zeros(BUCKETS), 1: np.zeros(BUCKETS)}
    for doc, text in enumerate(texts):
        seen = set()
        for _, sentence in sentences(text):
            own = {b for w in set(_WORD.findall(sentence.lower())) for b in features[w]}
            bags.append(doc)
            rows.extend([n] * len(own))
            columns.extend(own)
            seen |= own
            n += 1
        held[labels[doc]][list(seen)] += 1
    y, toxic, other = np.array(labels, float), held[1], held[0]
    bag, rows, columns = (np.frombuffer(a, np.int32) if a else np.zeros(0, np.int32) for a in (bags, rows, columns))
    lift = toxic * max(1, (y == 0).sum()) / ((other + 0.5) * max(1, y.sum()))
    known = ((toxic >= LEAST_DOCS) & (lift >= LEAST_LIFT))[columns]
    rows, columns = rows[known], columns[known]
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    for _ in range(ROUNDS if len(bag) else 0):
        p = _sigmoid(START + np.bincount(rows, weights[columns], n))
        clean = np.exp(np.bincount(bag, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        # Of the log-likelihood by a sentence's log-odds: -p when clean, else
        # its share of what made the document toxic.
        slope = np.where(y[bag] == 1, p * clean[bag] / np.maximum(1 - clean[bag], 1e-12), -p)
        gradient = np.bincount(columns, slope[rows], BUCKETS) - DECAY * weights
        squares += gradient**2
        weights += STEP * gradient / np.sqrt(squares)
    return weights.astype(np.float32)


def _chosen(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """A bounded sample of labelled documents, the same on every run. Counts
    of the labels set the share of ids to take, so no texts are sorted."""
    marked = labels.where("toxic IN (0, 1)").groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").alias("toxic"))
    known = docs.select("doc_id").join(marked, F.col("doc_id") == F.col("labelled")).groupBy("toxic").count()
    share = {r["toxic"]: min(1.0, MOST_PER_LABEL / r["count"]) for r in known.collect()}
    place = F.pmod(F.xxhash64("labelled", F.lit(3)), F.lit(10**6)) / 10**6
    chosen = marked.where(F.when(F.col("toxic") == 1, place < share.get(1, 0.0)).otherwise(place < share.get(0, 0.0)))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "toxic").collect()
    return [r["text"] for r in found], [int(r["toxic"]) for r in found]


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on the documents of ``docs`` that ``labels`` marks 0 or 1."""
    return fit(*_chosen(docs, labels))


def score_text(text: str, features: _Features) -> tuple[float, int | None, int | None]:
    """Score of a whole text, and start and end of its worst sentence if that
    one is more likely toxic than not."""
    known = {w for w in set(_WORD.findall(text.lower())) if features[w]}
    clean, worst, found = 0.0, 0.0, (None, None)
    n = 1 + len(_SENTENCE.findall(text))
    lower = math.log(max(1, n / USUAL_SENTENCES))
    base = -math.log1p(math.exp(START - lower))
    if not known:
        return 1 - math.exp(base * n), None, None
    for at, sentence in sentences(text):
        hits = known.intersection(_WORD.findall(sentence.lower()))
        if not hits:
            clean += base
            continue
        total = START + sum(float(features.weights[b]) for b in {b for w in hits for b in features[w]})
        clean -= math.log1p(math.exp(min(total - lower, 40)))
        if total > worst:
            worst, found = total, (at, at + len(sentence))
    return 1 - math.exp(clean), *found


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` from 0 to 1, and where its
    worst sentence starts and ends (NULL if none is toxic)."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(shared.value)
        for batch in batches:
            scored = [score_text(t.as_py() or "", features) for t in batch["text"]]
            p, start, end = zip(*scored, strict=True) if scored else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(p, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                ["doc_id", "score", "worst_start", "worst_end"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, score double, worst_start long, worst_end long")
