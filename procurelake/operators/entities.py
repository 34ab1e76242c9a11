"""Supplier entities: tax ids linked through shared company names.

Two supplier bodies belong to one entity when they share a normalized name,
directly or through a chain of other bodies and names. This is connected
components over the bipartite graph of distinct (body, name) edges, found
with iterative minimum-label propagation:

1. every body starts labelled with itself;
2. each name takes the smallest label of its bodies, and each body the
   smallest label of its names (two grouped aggregations over the edges);
3. labels then jump to their label's label (a join of the label table with
   itself), which halves the remaining distance each round;

until no label changes. The final label is the smallest body of the
component. Every step is a DataFrame join or grouped aggregation with
partial aggregation, so a name shared by a third of all bodies costs one
partial row per task. The edges are written once and the labels every round,
so no round reads the facts again.
Nothing is collected except one changed-label count per round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.text import strip
from procurelake.session import saved


def normalize_name(c: Column) -> Column:
    """Upper-case, trim and collapse inner white-space runs to one space."""
    return F.regexp_replace(F.upper(strip(c)), r"(?U)\s+", " ")


def name_edges(pairs: list[DataFrame]) -> DataFrame:
    """Distinct (body, name) edges from frames of (body, raw name); NULL
    bodies and empty names are ignored."""
    union = None
    for frame in pairs:
        b, n = frame.columns[:2]
        one = frame.select(F.col(b).cast("long").alias("body"),
                           normalize_name(F.col(n)).alias("name"))
        union = one if union is None else union.unionByName(one)
    return union.filter(F.col("body").isNotNull() & F.col("name").isNotNull()
                        & (F.col("name") != "")).distinct()


def connected_bodies(edges: DataFrame) -> DataFrame:
    """(body, label) with label the smallest body of its component."""
    edges = saved(edges, "edges")
    labels = saved(edges.select("body").distinct().withColumn("label", F.col("body")))
    while True:
        by_name = edges.join(labels, "body").groupBy("name").agg(F.min("label").alias("label"))
        spread = edges.join(by_name, "name").groupBy("body").agg(F.min("label").alias("label"))
        jump = spread.alias("a").join(spread.alias("b"), F.col("a.label") == F.col("b.body"), "left")
        stepped = jump.select(
            F.col("a.body").alias("body"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
        )
        stepped = saved(stepped, "labels")
        changed = stepped.join(labels.withColumnRenamed("label", "old"), "body").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = stepped
        if changed == 0:
            return labels


def resolve_entities(edges: DataFrame) -> DataFrame:
    """One row per body: its entity (smallest body) and the entity's size."""
    labels = connected_bodies(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "label").select(
        "body", F.col("label").alias("entity_id"), "entity_size")
