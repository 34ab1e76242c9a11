"""Connected components of an undirected graph held as a table of edges.

Every node starts with the smallest node it touches. Each round gives a node
the smallest label among its neighbours and itself, and then that label's own
label, which halves the remaining distance. Rounds go on until no label
changes. The edges are written once before the first round and the labels
once per round, so a round reads only those two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges``, a frame of two
    columns of whole numbers; ``root`` is the smallest node reachable. Rows with a NULL end
    are ignored; a loop makes its node a component of its own."""
    a, b = (F.col(c) for c in edges.columns[:2])
    one_way = edges.select(a.alias("node"), b.alias("near")).where("node IS NOT NULL AND near IS NOT NULL")
    both = saved(one_way.union(one_way.select("near", "node")).distinct(), "edges")
    labels = saved(both.groupBy("node").agg(F.min("near").alias("root"))
                   .select("node", F.least("node", "root").alias("root")), "labels")
    total = _total(labels)
    while total is not None:
        seen = both.join(labels.withColumnRenamed("node", "near"), "near").select("node", "root")
        spread = seen.union(labels).groupBy("node").agg(F.min("root").alias("root"))
        further = labels.select(F.col("node").alias("root"), F.col("root").alias("further"))
        labels = saved(spread.join(further, "root")
                       .select("node", F.least("root", "further").alias("root")), "labels")
        before, total = total, _total(labels)
        if total == before:
            break
    return labels


def _total(labels: DataFrame):
    """Sum of all roots. Labels only ever shrink, so it changes when one does."""
    return labels.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
