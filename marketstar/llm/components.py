"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b) with the smallest node of its component: (node, label).

    Each pass gives a node the smallest label among its neighbours, then that label's own label, so the
    passes needed grow with the logarithm of a component's width.  No component is gathered anywhere.
    """
    both = edges.union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("far"))
        moved = (labels.join(near, "node").join(jump, F.col("label") == F.col("at"))
                 .select("node", F.least("near", "far").alias("label"), F.col("label").alias("old")).checkpoint())
        labels = moved.select("node", F.least("label", "old").alias("label"))
        if moved.where("label < old").isEmpty():
            return labels
