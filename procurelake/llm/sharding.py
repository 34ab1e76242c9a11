"""Shards by jump consistent hashing (Lamping and Veach, 2014).

A key's shard follows from the key and the number of shards alone, without a
ring table. Appending a shard moves only the rows that the new one takes.
Slots number the rows of a shard: each shard is cut into ranges of hashed
keys, counts of the ranges give their offsets, and rows are numbered inside a
range, so that a shard never has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from procurelake.session import saved

ROWS_PER_RANGE = 20_000
# Jumps that are tried at once; more follow only for keys that need them.
_JUMPS = 16


def _next(state: Column, shards: int) -> Column:
    """The next jump of a key that hasn't left the shards yet: a step of the
    paper's 64-bit generator, in decimals, as longs would overflow."""
    key = (state["key"] * F.lit("2862933555777941757").cast("decimal(19,0)") + 1) % F.lit(str(2**64)).cast("decimal(20,0)")
    key = key.cast("decimal(20,0)")
    drawn = F.floor(key / F.lit(2**33)).cast("double") + 1
    to = F.floor((state["next"] + 1) * (F.lit(float(2**31)) / drawn)).cast("long")
    return F.when(state["next"] < shards, F.struct(
        key.alias("key"), state["next"].alias("at"), to.alias("next"))).otherwise(state)


def jump_hash(key: Column, shards: int) -> tuple[Column, Column]:
    """Shards of a long key among ``shards`` and among one more."""
    unsigned = F.when(key < 0, key.cast("decimal(20,0)") + F.lit(str(2**64)).cast("decimal(20,0)")).otherwise(key)
    state = F.struct(unsigned.cast("decimal(20,0)").alias("key"), F.lit(0).cast("long").alias("at"),
                     F.lit(0).cast("long").alias("next"))
    # Every jump moves up by one at least, so as many steps as shards suffice.
    walk = lambda start, steps: F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, lambda s, _: _next(s, shards))
    state = walk(state, min(shards, _JUMPS))
    if shards > _JUMPS:
        state = F.transform(F.array(state), lambda s: F.when(
            s["next"] < shards, walk(s, shards - _JUMPS)).otherwise(s))[0]
    found = F.transform(F.array(state), lambda s: F.struct(
        s["at"].cast("int").alias("shard"),
        F.when(s["next"] == shards, F.lit(shards)).otherwise(s["at"]).cast("int").alias("grown")))[0]
    return found["shard"], found["grown"]


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text and
    8 for its length), ``text_crc32``, ``shard``, ``slot`` (its number in the
    shard, from 0) and ``grown_shard``, its shard if there were one more.

    NULL texts count as empty. Rows without an id share one shard. Rows that
    repeat an id share a shard and have slots of their own.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    spread = F.coalesce(F.col("doc_id").cast("long"), -1 - F.monotonically_increasing_id())
    thin = docs.select("doc_id", (F.octet_length(raw) + 8).cast("long").alias("size"),
                       F.crc32(raw).alias("text_crc32"), F.xxhash64(F.col("doc_id").cast("long")).alias("hash"),
                       F.xxhash64(spread, F.lit(1)).alias("order"))
    shard, grown = jump_hash(F.col("hash"), shards)
    rows = saved(thin.select("doc_id", "size", "text_crc32", "order", shard.alias("shard"), grown.alias("grown_shard")),
                 "shards")
    counts = rows.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_RANGE).alias("ranges"))
    share = (F.shiftright("order", 32) + F.lit(2**31)) / F.lit(2**32)
    rows = rows.join(counts, "shard").withColumn("range", F.floor(share * F.col("ranges")))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "range").orderBy("order", "text_crc32", "size")) - 1
    return rows.withColumn("inside", inside).join(offsets, ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("inside") + F.col("offset")).cast("long").alias("slot"),
        "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = 24, files_per_shard: int = 8) -> None:
    """Write ``docs`` as Parquet with a folder for each shard, each split
    over up to ``files_per_shard`` files by a hash of the text."""
    shard, _ = jump_hash(F.xxhash64(F.col("doc_id").cast("long")), shards)
    part = F.pmod(F.xxhash64("text"), F.lit(files_per_shard))
    docs.withColumn("shard", shard).repartition(shards * files_per_shard, "shard", part).write.partitionBy(
        "shard").parquet(path)
