"""Finding benchmark items in documents, re-parameterised copies included.

Texts become templates: numbers, the units after them and capitalised names
inside a sentence turn into typed placeholders, other words lose case and
outer punctuation. Hashes of template windows are joined between benchmark
and documents. Windows that lie equally far apart in both belong to one
alignment, and the values in its placeholders are compared: in a copy with new
numbers or names, each value of the item maps to one value of the document
throughout. Unrelated texts that share a template don't do that. Parallel
sentences and further variants of an item give alignments of their own.

Before the join, documents drop windows that miss a bitmap of the benchmark's
hashes. Its size is fixed, whatever the benchmark's.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.llm.ids import id_of, node_of, row_node
from procurelake.session import saved, ship_package

WINDOW = 8
# Items of fewer words count only where they fill a line or sentence of their
# own: documents hold such phrases by chance.
LEAST_WORDS = 5
# An item counts as found with this share of its windows, this many, or a run
# of adjoining ones: six windows are 13 words in a row.
MIN_SHARE = 0.5
MIN_WINDOWS = 13
MIN_RUN = 6
# Share of placeholder values that must map to one value throughout.
MIN_CONSISTENT = 0.5
BITMAP_BITS = 2**22

UNITS = frozenset("""mm cm m km in ft yd mi mg g kg lb oz t ml l gal s sec min h hr hrs ms second seconds minute
minutes hour hours day days week weeks month months year years meter meters metre metres kilometer kilometers mile
miles inch inches foot feet yard yards gram grams kilogram kilograms pound pounds ounce ounces liter liters litre
litres gallon gallons percent % $ € £ dollar dollars cent cents euro euros degree degrees °c °f mph km/h w kw kwh v
hz khz mhz ghz kb mb gb tb""".split())

_NUMBER = re.compile(r"[+\-$€£]?\d[\d.,:/]*%?")
_OUTER = ".,;:!?()[]{}\"'«»“”‘’*#&|<>"
_NUM, _UNIT, _NAME = (np.uint64(x) for x in (0x1D872B41A5C3F967, 0x2B7E151628AED2A6, 0x3C6EF372FE94F82B))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KIND, _ENDS = np.uint64(3), np.uint64(4)


class _Words(dict):
    """Word to 61 bits of its hash, above one bit for a sentence's end and
    two for its kind: 0 plain, 1 number, 2 unit, 3 capitalised."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(_OUTER) or word
        low = bare.lower()
        kind = 1 if _NUMBER.fullmatch(bare) else 2 if low in UNITS else 3 if bare[:1].isupper() else 0
        value = xxhash.xxh3_64_intdigest(low) & ~7 | 4 * word.rstrip("\"')]»”").endswith((".", "!", "?")) | kind
        if len(self) < 500_000:
            self[word] = value
        return value


def _known(hashes: np.ndarray, bitmap: np.ndarray | None) -> np.ndarray:
    """Whether the bitmap has each hash; without one, all are known."""
    if bitmap is None:
        return np.ones(len(hashes), bool)
    bit = hashes % np.uint64(BITMAP_BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def template_windows(text: str | None, words: _Words, widths: Iterable[int] = (), bitmap: np.ndarray | None = None):
    """Yields (position, hash, placeholder values) of each template window of
    a whole text. Windows with fewer plain words than placeholders keep their
    words, as such templates are common. Those with placeholders are also
    given with their words: copies in capitals or after a heading have other
    templates. Windows at the start of a line are also given as if it started a
    sentence, since a heading before it has no full stop.

    With a bitmap, only windows that it has are given, of all ``widths``, and
    short ones only where they fill a line or sentence. Without one, windows
    are as wide as the text allows.
    """
    split = (text or "").split()
    if not split:
        return
    values = np.fromiter(map(words.__getitem__, split), np.uint64, len(split))
    kind, own = values & _KIND, values | np.uint64(7)
    first = np.r_[True, (values[:-1] & _ENDS) > 0]
    after_number = np.r_[False, kind[:-1] == 1]
    number, unit, name = kind == 1, (kind == 2) & after_number, (kind == 3) & ~first
    template = np.where(number, _NUM, np.where(unit, _UNIT, np.where(name, _NAME, own)))
    slots = np.r_[0, np.cumsum(number | unit | name)]
    if bitmap is None:
        widths = [min(len(split), WINDOW)]
    ends = starts = first
    heads = np.empty(0, np.int64)
    if bitmap is not None:
        lines = np.cumsum([n for line in text.splitlines() if (n := len(line.split()))])
        heads = lines[:-1][name[lines[:-1]]]
        if min(widths, default=WINDOW) < LEAST_WORDS:
            ends = (values & _ENDS) > 0
            ends[lines - 1] = True
            starts = np.r_[True, ends[:-1]]
    for width in widths:
        n = len(split) - width + 1
        if n < 1:
            continue
        rolled, plain = np.full(n, width, np.uint64), np.full(n, width, np.uint64)
        for k in range(width):
            rolled = (rolled ^ (rolled >> np.uint64(29))) * _STEP + template[k : k + n]
            plain = (plain ^ (plain >> np.uint64(29))) * _STEP + own[k : k + n]
        held = slots[width:] - slots[:n]
        worded = 2 * held > width
        rolled, held = np.where(worded, plain, rolled), np.where(worded, 0, held)
        rolled, plain = (x ^ (x >> np.uint64(32)) for x in (rolled, plain))
        wanted = np.ones(n, bool) if bitmap is None or width >= LEAST_WORDS else starts[:n] & ends[width - 1 :]
        for i in np.flatnonzero(wanted & _known(rolled, bitmap)).tolist():
            if held[i] and width < LEAST_WORDS:
                continue
            filled = [split[j].strip(_OUTER).lower() for j in range(i, i + width) if slots[j + 1] > slots[j]] if held[i] else []
            yield i, int(rolled[i : i + 1].view(np.int64)[0]), filled
        for i in np.flatnonzero(wanted & (held > 0) & _known(plain, bitmap)).tolist():
            yield i, int(plain[i : i + 1].view(np.int64)[0]), []
        at = heads[heads < n]
        at = at[(held[at] > 1) & (width >= LEAST_WORDS)]
        rolled = np.full(len(at), width, np.uint64)
        for k in range(width):
            rolled = (rolled ^ (rolled >> np.uint64(29))) * _STEP + (template if k else own)[at + k]
        rolled ^= rolled >> np.uint64(32)
        for i, window in zip(at[known := _known(rolled, bitmap)].tolist(), rolled[known].view(np.int64).tolist(), strict=True):
            yield i, window, [split[j].strip(_OUTER).lower() for j in range(i + 1, i + width) if slots[j + 1] > slots[j]]


def _windows(widths: Iterable[int] = (), bitmap: np.ndarray | None = None):
    schema = pa.schema([("node", pa.int64()), ("at", pa.int64()), ("window", pa.int64()), ("filled", pa.list_(pa.string()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for node, text in zip(batch["node"].to_pylist(), batch["text"], strict=True):
                for at, window, filled in template_windows(text.as_py(), words, widths, bitmap):
                    for column, value in zip(out, (node, at, window, filled), strict=True):
                        column.append(value)
                if len(out[0]) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, schema.types, strict=True)], schema=schema)
                    out = ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, schema.types, strict=True)], schema=schema)

    return rows


_SCHEMA = "node long, at long, window long, filled array<string>"

Values = tuple[list[str], list[str]]  # an item's and a document's, of one window


def consistency(windows: Iterable[Values]) -> float:
    """Share of the item's placeholder values that map to one value
    throughout. Windows with the item's own values are consistent."""
    maps: dict[str, Counter] = defaultdict(Counter)
    same = every = 0
    for asked, filled in windows:
        every += len(asked)
        if asked == filled:
            same += len(asked)
        else:
            for a, f in zip(asked, filled, strict=False):
                maps[a][f] += 1
    return (same + sum(max(c.values()) for c in maps.values())) / every if every else 1.0


def _runs(row: dict[int, Values]) -> Iterator[list[Values]]:
    """The windows of each run of adjoining places that is long enough."""
    for _, run in groupby(enumerate(sorted(row)), lambda x: x[1] - x[0]):
        places = [place for _, place in run]
        if len(places) >= MIN_RUN:
            yield [row[place] for place in places]


def best_match(hits: Iterable[tuple[int, int, list[str], list[str]]], windows: int) -> tuple[int, float] | None:
    """Windows found and their consistency, from (place in the item, place in
    the document, values of both) of all equal templates. None if the item,
    of so many ``windows``, isn't in the document.

    Each alignment is judged alone, and the consistent ones also together, as
    an added or missing word splits a copy. Runs are judged whole, and their
    verbatim parts alone."""
    alignments: dict[int, dict[int, Values]] = defaultdict(dict)
    for place, at, asked, filled in sorted(hits):
        row = alignments[at - place]
        if place not in row or asked == filled:
            row[place] = asked, filled
    good = [row for row in alignments.values() if consistency(row.values()) >= MIN_CONSISTENT]
    together: dict[int, Values] = {}
    for row in sorted(good, key=len):
        together |= row
    found = [(len(row), consistency(row.values())) for row in (together, *good)]
    found = [f for f in found if f[0] >= MIN_SHARE * windows or f[0] >= MIN_WINDOWS]
    for row in alignments.values():
        verbatim = {place: values for place, values in row.items() if values[0] == values[1]}
        found += [(len(run), consistency(run)) for part in (row, verbatim) for run in _runs(part)]
    return max((f for f in found if f[1] >= MIN_CONSISTENT), default=None)


def _width(text: Column) -> Column:
    """Words of an item's first window. Benchmarks are small, and the words are
    counted like windows are made."""
    return F.udf(lambda text: min(len((text or "").split()), WINDOW), "int")(text)


_FOUND = "node long, item long, n_windows long, share double, consistent double"


def _found_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for node, item, windows, hits in zip(*(batch[c] for c in ("node", "item", "windows", "hits")), strict=True):
            total = windows.as_py()
            if match := best_match((tuple(h.values()) for h in hits.as_py()), total):
                rows.append((node.as_py(), item.as_py(), match[0], match[0] / total, match[1]))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        types = [pa.int64()] * 3 + [pa.float64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["node", "item", "n_windows", "share", "consistent"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each benchmark item found in a document: ``doc_id``,
    ``item_id``, ``n_windows`` found, their ``share`` of the item's and the
    ``consistent`` share of its placeholder values, plus ``node``.

    Items shorter than a window are found as a whole, those under
    ``LEAST_WORDS`` words where they fill a line or sentence. NULL, empty and
    blank texts hold nothing and are found nowhere. Items without an id are
    compared too; their ``item_id`` is NULL. Texts under one id count as one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(node_of(F.col("item_id"), F.col("text")).alias("node"), "text")
    known = saved(items.mapInArrow(_windows(), _SCHEMA), "benchmark")
    widths = sorted({r.n for r in items.select(_width(F.col("text")).alias("n")).distinct().collect()} - {0})
    bit = F.pmod(F.shiftright("window", 0).cast("decimal(20,0)") + F.lit(str(2**64)).cast("decimal(20,0)"), F.lit(BITMAP_BITS)).cast("long")
    longs = known.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    for row in longs.toLocalIterator():
        bitmap[row["at"]] = row["bits"]

    texts = docs.select(node_of(F.col("doc_id"), F.col("text")).alias("node"), "text")
    found = texts.mapInArrow(_windows(widths, bitmap.view(np.uint64)), _SCHEMA)
    item = known.select(F.col("node").alias("item"), F.col("at").alias("place"), "window", F.col("filled").alias("asked"))
    totals = known.groupBy(F.col("node").alias("item")).agg(F.countDistinct("at").alias("windows"))
    hits = found.join(item, "window").groupBy("node", "item").agg(
        F.collect_list(F.struct("place", "at", "asked", "filled")).alias("hits"))
    return hits.join(totals, "item").mapInArrow(_found_rows, _FOUND).select(
        id_of(F.col("node")).alias("doc_id"), id_of(F.col("item")).alias("item_id"), "n_windows", "share", "consistent", "node")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, as they were. Items of
    under ``LEAST_WORDS`` words, such as "Yes.", condemn no document."""
    items = benchmark.where(_width(F.col("text")) >= LEAST_WORDS)
    found = find_leaks(docs.select(row_node("doc_id", "text").alias("doc_id"), "text"), items)
    leaked = saved(found.select(F.col("node").alias("leaked")).distinct(), "leaked")
    own = row_node("d.doc_id", "d.text")
    return docs.alias("d").join(leaked.alias("l").hint("shuffle_hash"), own == F.col("l.leaked"), "left_anti")
