"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import written


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node connected to it, for every node of ``links`` (``a``, ``b``).

    Each round joins every node to its smallest neighbour, and that one to its own, and then
    keeps only the links that still lead from one joined group to another. Long chains halve
    from round to round and settled links are not looked at again.
    """
    links = written(links.select("a", "b").where("a != b").distinct(), "links")
    labels = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("near")), "near-nodes")
        further = near.select(F.col("node").alias("near"), F.col("near").alias("parent"))
        parents = written(near.join(further, "near").select("node", "parent"), "parent-nodes")
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("label"))
        else:
            moved = parents.select(F.col("node").alias("label"), "parent")
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("parent", "label").alias("label"))
        for end in ("a", "b"):
            links = links.join(parents.select(F.col("node").alias(end), F.col("parent").alias(f"parent_{end}")), end)
        links = links.select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
        links = written(links.where("a != b").distinct(), "links")
        labels = written(labels, "labels")
        if links.isEmpty():
            return labels
