"""Quality rules on repetition: how much of a text lies in duplicated n-grams
and lines.

Words are runs without ASCII white space. For several lengths, rolling hashes
of word n-grams are compared inside each text, and the characters of words
under n-grams that occurred earlier in the text are counted, as are those of
repeated lines. A text is kept when it is long enough, few of its words lie
in repeated three-word windows, and every share stays under its limit.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.session import ship_package

MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50
# Largest share of a text's word characters under repeated n-grams, by length.
MAX_NGRAM_SHARE = {5: 0.15, 7: 0.13, 10: 0.10}
MAX_LINE_SHARE = 0.20
SYMBOLS = "#*$%&|<>"

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Words that are hashed and sorted together; one longer text goes alone.
_CHUNK_WORDS = 200_000

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          + ", ".join(f"dup_{n}gram_share double" for n in MAX_NGRAM_SHARE)
          + ", dup_line_share double, base_failed boolean, kept boolean")


def _covered(grams: np.ndarray, at: np.ndarray, width: int, size: int, later_only: bool) -> np.ndarray:
    """Which of ``size`` words lie under an n-gram found more than once."""
    order = np.argsort(grams)
    ranked = grams[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    if len(starts) == len(grams):
        return np.zeros(size, bool)
    counts = np.diff(np.r_[starts, len(grams)])
    hit = np.zeros(len(grams), bool)
    hit[order[np.repeat(counts > 1, counts)]] = True
    if later_only:
        hit[np.minimum.reduceat(order, starts)] = False
    edges = np.zeros(size + 1, np.int64)
    edges[at[hit]] += 1
    np.subtract.at(edges, at[hit] + width, 1)
    return np.cumsum(edges[:-1]) > 0


def _lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and their word characters."""
    seen: set[str] = set()
    n = chars = 0
    for line in text.split("\n"):
        if line in seen:
            n += 1
            chars += sum(map(len, _WORD.findall(line)))
        elif _WORD.search(line):
            seen.add(line)
    return n, chars


def _measure(texts: list[str]) -> pd.DataFrame:
    words = [_WORD.findall(t) for t in texts]
    counts = np.array([len(w) for w in words])
    size = int(counts.sum())
    flat = [w for own in words for w in own]
    chars = np.fromiter(map(len, flat), np.int64, size)
    hashes = np.fromiter(map(hash, flat), np.int64, size).view(np.uint64)
    doc = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(size)  # words up to the text's end
    per_doc = lambda x: np.bincount(doc, x, len(texts))
    out = {"n_words": counts, "word_chars": per_doc(chars).astype(np.int64)}
    out["n_symbols"] = [sum(map(t.count, SYMBOLS)) for t in texts]
    lines = [_lines(t) for t in texts]
    out["n_dup_lines"] = [n for n, _ in lines]
    rolled = hashes + doc.astype(np.uint64) * _STEP
    share = {}
    for n in range(2, max(MAX_NGRAM_SHARE) + 1):
        rolled = (rolled[: max(0, size - n + 1)] ^ (rolled[: max(0, size - n + 1)] >> np.uint64(31))) * _STEP
        rolled = rolled + hashes[n - 1 :]
        if n == 3 or n in MAX_NGRAM_SHARE:
            at = np.flatnonzero(left[: len(rolled)] >= n)
            hit = _covered(rolled[at], at, n, size, n != 3) if len(at) else np.zeros(size, bool)
            share[n] = per_doc(hit if n == 3 else hit * chars)
    out["n_repeat_words"] = share[3].astype(np.int64)
    most = np.maximum(out["word_chars"], 1)
    for n in MAX_NGRAM_SHARE:
        out[f"dup_{n}gram_share"] = share[n] / most
    out["dup_line_share"] = np.array([c for _, c in lines]) / most
    failed = (counts < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_WORDS_PERCENT * counts)
    fine = out["dup_line_share"] <= MAX_LINE_SHARE
    for n, limit in MAX_NGRAM_SHARE.items():
        fine &= out[f"dup_{n}gram_share"] <= limit
    return pd.DataFrame(out | {"base_failed": failed, "kept": ~failed & fine})


def measure(texts: list[str]) -> pd.DataFrame:
    """A row of ``FIELDS`` for each text, in bounded groups of whole texts."""
    parts, group, words = [], [], 0
    for t in texts:
        if group and words + len(t) // 4 > _CHUNK_WORDS:
            parts.append(_measure(group))
            group, words = [], 0
        group.append(t)
        words += len(t) // 4
    if group or not parts:
        parts.append(_measure(group))
    return pd.concat(parts, ignore_index=True)


def repetition(text: Column) -> Column:
    """Struct of ``FIELDS`` for a text column; NULL counts as empty, and an
    empty text has no words and is not kept."""
    @F.pandas_udf(FIELDS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return measure(texts.tolist())

    return stats(F.coalesce(text, F.lit("")))


def repetition_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``FIELDS`` for each row of ``docs``."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(doc_id).alias("doc_id"), repetition(F.col(text)).alias("r")).select("doc_id", "r.*")


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns."""
    ship_package(docs.sparkSession)
    return docs.where(repetition(F.col("text")).getField("kept"))
