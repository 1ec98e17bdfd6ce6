"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storing import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``; either order and repeated links will do. In each
    step a node takes the smallest label among its neighbours' and then the label of that
    label, so the number of steps grows with the logarithm of the longest chain. It ends when a
    step changes nothing.
    """
    both = stored(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .distinct(),
        "links",
    )
    labels = stored(
        both.groupBy(F.col("a").alias("node"))
        .agg(F.least(F.min("b"), F.min("a")).alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        nearest = labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("via")
        )
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("end"))
        step = stored(
            nearest.join(onward, "via").select("node", F.least("via", "end").alias("component"), "was"),
            "labels",
        )
        labels = step.select("node", "component")
        if step.where("component <> was").isEmpty():
            return labels
