"""Mixing sources to target weights, exact to the word.

Documents get hash-random keys. Each source is cut into key ranges of about
``ROWS_PER_RANGE`` documents; the ranges' word counts give every range its
offset, and a running sum inside a range gives every document its place in
its source's order. A source's budget then falls at an exact word: whole
passes first, and in the last pass the documents before the cut.

Only (id, source, size, key) of each document moves between tasks, and a
source that holds most of the data is spread over as many tasks as it has
ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from procurelake.llm.ids import row_node
from procurelake.session import saved

WEIGHTS = (5, 2, 1)
MIX_PERCENT = 150
MAX_PASSES = 2
ROWS_PER_RANGE = 20_000


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for NULL."""
    trimmed = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    marks = F.regexp_replace(trimmed, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds each source's target to a frame of (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn and share
    ``MIX_PERCENT`` of all words. No target exceeds ``MAX_PASSES`` times its
    source; the excess goes to the others by weight. That is the level at
    which weight times level, cut at the caps, adds up to the total: with
    sources ordered by cap per weight, those before the level are capped.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    table = sizes.select("source", "source_size", weight.alias("weight")).withColumn(
        "cap", MAX_PASSES * F.col("source_size").cast("double"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").cast("binary"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything) * MIX_PERCENT / 100
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    table = table.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") < F.col("cap"))
    first_free = F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(first_free["level"] * F.col("weight"), F.col("cap")))
    return table.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` (its source's) and ``taken``, the words that the mix takes of
    it with repeats counted, plus ``key``, its place in the random order.

    A source's taken words are its target, rounded. Texts without words take
    nothing. Rows that repeat an id stand next to each other in the order,
    which for equal rows is any. Rows without an id are ordered by position.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), -1 - F.monotonically_increasing_id())
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64(place, F.lit(seed)).alias("key")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights)
    ranges = F.ceil(F.col("n") / ROWS_PER_RANGE)
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    plan = saved(sources.alias("s").join(targets.alias("t"), same("s", "t")).select(
        "s.source", "s.source_size", "target", ranges.alias("ranges")), "targets")
    # The key's upper half, from 0 to below 1, picks the range.
    share = (F.shiftright("key", 32) + F.lit(2**31)) / F.lit(2**32)
    rows = sized.alias("d").join(plan.alias("p"), same("d", "p")).select(
        "doc_id", "size", "key", F.col("p.source").alias("source"), "source_size", "target",
        F.floor(share * F.col("ranges")).alias("range"))
    offsets = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = rows.alias("r").join(
        offsets.alias("o"), same("r", "o") & (F.col("r.range") == F.col("o.range"))).select(
        "r.*", (F.col("before") + F.col("offset")).alias("start"))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - passes * F.col("source_size")
    last = F.least(F.greatest(rest - F.col("start"), F.lit(0)), F.col("size"))
    return placed.select("doc_id", "size", "source_size", "target",
                         (passes * F.col("size") + last).cast(T.LongType()).alias("taken"), "key")


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix as documents: each row of ``docs`` as often as the mix starts
    on it, whole, so a source exceeds its target by less than one document.
    Rows without words are left out. Rows with and without an id are mixed
    alike; those that repeat id, source and text are taken equally often."""
    own = row_node("doc_id", "source", "text")
    taken = mix(docs.select(own.alias("doc_id"), "source", "text"), seed).where("taken > 0")
    times = taken.groupBy(F.col("doc_id").alias("own")).agg(
        F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    again = docs.select(F.struct("*").alias("row"), own.alias("own")).join(times, "own")
    return again.select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("pass")).select("row.*")
