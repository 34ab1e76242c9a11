"""Trie of the turns that conversations start with in common.

Conversations that share their first turns can share the work on them, in
training as in serving. The trie has a node for each distinct sequence of
first turns and tells how many conversations go through it and how much text
it saves to handle it once.

1. A turn is named by a digest of role and text, a conversation by the
   digests of its turns in order. Texts go no further. Equal conversations
   become one path with a count.
2. Paths are sorted and cut into ranges. Each range numbers its own turns and
   puts its paths into a ternary search tree, the middle one first and then
   the middles of both halves, which keeps the tree balanced.
3. Nodes come after their parents, so one pass from the last node to the
   first adds up members, leaves and savings.
4. Only nodes on the way to a range's neighbouring paths are shared between
   ranges. A range counts a shared node as new only if the range before
   doesn't have it, so the parts of such nodes simply add up.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.session import saved, ship_package

# Turns of distinct paths in a range, which bounds the memory of its tree.
TURNS_PER_RANGE = 500_000
IDS_PER_PIECE = 50_000
# Shared nodes are broadcast up to this number; more are joined by shuffling.
MOST_BROADCAST = 200_000
NAME_BYTES = 16
ROOT = 0
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _turn_name(role: Column, text: Column) -> Column:
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.sha2(whole, 256), 1, 2 * NAME_BYTES)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, the names of its turns in order as ``path``, their text
    lengths and a name for the whole."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), _turn_name(role, text).alias("name"), F.length(text).alias("chars")).alias("turn"))
    paths = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = ids.join(paths, "conv_id", "full")
    path = F.unhex(F.array_join("turns.name", ""))
    return paths.select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"),
                        F.coalesce("turns.chars", F.array().cast("array<int>")).alias("chars")).withColumn("name", F.md5("path"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each path in pieces of decimal text."""
    for batch in batches:
        names, ids = batch["name"].to_pylist(), batch["conv_id"].to_pylist()
        rows, start = [], 0
        for end in range(1, len(ids) + 1):
            if end == len(ids) or names[end] != names[start] or end - start == IDS_PER_PIECE:
                rows.append((names[start], ids[start], end - start, ",".join(map(str, ids[start:end]))))
                start = end
        yield pa.RecordBatch.from_pylist([dict(zip(("name", "conv_id", "n_convs", "ids"), r, strict=True)) for r in rows],
                                         pa.schema([("name", pa.string()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                                                    ("ids", pa.string())]))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its pieces in order."""
    schema = pa.schema([("name", pa.string()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
    name, first, n, digest = None, None, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["name"] != name:
                if name is not None:
                    done.append((name, first, n, digest.hexdigest()))
                name, first, n, digest = row["name"], row["conv_id"], 0, hashlib.sha256()
            digest.update((("," if n else "") + row["ids"]).encode())
            n += row["n_convs"]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], schema=schema)
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (name, first, n, digest.hexdigest())], schema=schema)


class TernaryTree:
    """Trie over sequences of numbers. The children of a node form a binary
    search tree of their own. Nodes are numbered in the order they came, from
    the root, 0, which also stands for a missing node."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = array("q", [-1]), array("q", [ROOT]), array("q", [0])
        self.child, self.lower, self.higher = array("q", [0]), array("q", [0]), array("q", [0])

    def step(self, at: int, turn: int, insert: bool = False) -> int:
        """The child of ``at`` by this turn, 0 if there is none."""
        links, place = self.child, at
        while (node := links[place]) and self.turn[node] != turn:
            links, place = self.lower if turn < self.turn[node] else self.higher, node
        if not node and insert:
            node = links[place] = len(self.turn)
            self.turn.append(turn)
            self.parent.append(at)
            self.depth.append(self.depth[at] + 1)
            for empty in (self.child, self.lower, self.higher):
                empty.append(0)
        return node

    def insert(self, turns: list[int]) -> int:
        """The node that the sequence ends at."""
        node = ROOT
        for turn in turns:
            node = self.step(node, turn, insert=True)
        return node

    def along(self, turns: list[int]) -> set[int]:
        """The nodes that a sequence passes, the root included."""
        node, passed = ROOT, {ROOT}
        for turn in turns:
            node = self.step(node, turn)
            if not node:
                break
            passed.add(node)
        return passed


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first and then the middles of both halves."""
    parts = [(0, n)]
    while parts:
        low, high = parts.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(middle + 1, high), (low, middle)]


NODES = ("name string, parent_name string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
_NODE_SCHEMA = pa.schema([(part.split()[0], pa.string() if part.endswith("string") else pa.int64()) for part in NODES.split(", ")])


def _nodes(table: pa.Table) -> pa.Table:
    """Nodes of one range of paths. ``side`` is 0 for its own paths, -1 and 1
    for the last path before and the first one after it."""
    table = table.sort_by([("side", "ascending"), ("path", "ascending")])
    paths, sides = table["path"].to_pylist(), table["side"].to_pylist()
    names = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2)
    _, numbers = np.unique(names, axis=0, return_inverse=True)
    ends = np.cumsum([0, *(len(p) // NAME_BYTES for p in paths)])
    numbers = numbers.reshape(-1)
    turns = lambda i: numbers[ends[i] : ends[i + 1]].tolist()
    own = [i for i, side in enumerate(sides) if not side]
    chars = np.zeros(len(names) + 1, np.int64)
    lengths = table["chars"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    chars[numbers[ends[own[0]] : ends[own[-1] + 1]]] = lengths

    tree, last = TernaryTree(), {}
    for middle in medians(len(own)):
        last[own[middle]] = tree.insert(turns(own[middle]))
    before = tree.along(turns(0)) if sides[0] == -1 else set()
    after = tree.along(turns(len(paths) - 1)) if sides[-1] == 1 else set()

    size = len(tree.turn)
    first, members = [None] * size, [0] * size
    children, leaves, savings, closing = [0] * size, [0] * size, [0] * size, [NO_MEMBERS] * size
    smallest, counts, digests = (table[c].to_pylist() for c in ("conv_id", "n_convs", "ends_sha256"))
    for i, node in last.items():
        first[node], members[node], closing[node] = smallest[i], counts[i], digests[i]
    for node in range(size - 1, -1, -1):
        new = node not in before
        savings[node] += (members[node] - new) * int(chars[tree.turn[node]] if node else 0)
        leaves[node] += not tree.child[node] and node not in after
        if node:
            up = tree.parent[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            members[up] += members[node]
            children[up] += new
            leaves[up] += leaves[node]
            savings[up] += savings[node]

    shared = {}
    for node in sorted(before | after):
        up = shared[tree.parent[node]].copy() if node else hashlib.blake2b(digest_size=NAME_BYTES)
        if node:
            up.update(names[np.argmax(numbers == tree.turn[node])].tobytes())
        shared[node] = up
    name = [None] * size
    for node, digest in shared.items():
        name[node] = digest.hexdigest()
    above = tree.parent
    return pa.table([
        name,
        [name[above[v]] if v else None for v in range(size)],
        first,
        tree.depth.tolist(),
        [None if not v or name[above[v]] else first[above[v]] for v in range(size)],
        members, children, leaves, savings, closing,
    ], schema=_NODE_SCHEMA)


OUTPUT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further
    columns don't count. ``conversations`` may list ids of conversations
    without a turn, which are members of the root. Columns, where members
    are the conversations that start with the node's turns: ``conv_id``, the
    smallest member; ``depth``, the number of turns; ``parent_conv_id``, the
    parent's smallest member, NULL for the root; ``n_convs``, members;
    ``n_children``; ``n_leaves``, nodes without children from here on, itself
    included; ``saved_tokens``, the characters saved by handling each node's
    last text once, from here on; ``ends_sha256``, a digest of the sorted ids
    of the members that end here.

    Turns go by ``turn``, NULL first, ties by role and a digest of the text.
    NULL roles and texts count as empty. Rows without ``conv_id`` are left
    out. No conversation, no root. The digests of one conversation's turns
    (16 bytes each) stand in one row; its texts don't.
    """
    spark = turns.sparkSession
    ship_package(spark)
    whole = saved(_paths(turns, conversations), "conversations")
    pieces = (whole.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
              .mapInArrow(_joined_ids, "name string, conv_id long, n_convs long, ids string"))
    members = (pieces.repartition("name").sortWithinPartitions("name", "conv_id")
               .mapInArrow(_members, "name string, conv_id long, n_convs long, ends_sha256 string"))
    distinct = saved(whole.drop("conv_id").dropDuplicates(["name"]).join(members, "name").drop("name"), "paths")

    found = distinct.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("chars")).alias("turns")).first()
    ranges = max(1, min(found["n"], spark.sparkContext.defaultParallelism), -(-(found["turns"] or 0) // TURNS_PER_RANGE))
    cut = saved(distinct.repartitionByRange(ranges, "path").withColumn("range", F.spark_partition_id()), "ranges")
    # A row for each range: its neighbours' nearest paths.
    ends = cut.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("range")
    beside = ends.select("range", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    beside = beside.select("range", F.expr("stack(2, -1, before, 1, after) AS (side, path)")).where("path IS NOT NULL")
    nodes = saved(cut.withColumn("side", F.lit(0)).unionByName(beside, allowMissingColumns=True)
                  .groupBy("range").applyInArrow(_nodes, NODES), "nodes")

    shared = saved(nodes.where("name IS NOT NULL").groupBy("name").agg(
        F.first("parent_name").alias("parent_name"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        # At most one range holds the path that ends here.
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_MEMBERS, F.col("ends_sha256"))), F.lit(NO_MEMBERS)).alias("ends_sha256"),
    ), "shared-nodes")
    parents = shared.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("above"))
    if parents.count() <= MOST_BROADCAST:
        parents = F.broadcast(parents)
    complete = nodes.where("name IS NULL").unionByName(shared).join(parents, "parent_name", "left")
    return complete.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*OUTPUT)
