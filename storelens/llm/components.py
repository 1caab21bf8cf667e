"""Connected components of a graph of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it reaches.

    Each round takes the smallest label among a node's neighbours, then the
    label of that label, which shortens long chains by half or more.  Rounds end
    when no label changes.  Labels are written once a round.  Self-links,
    repeated links and both directions are fine; links with a NULL end are not links.
    """
    links = links.filter("a IS NOT NULL AND b IS NOT NULL")
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select("node", F.least("node", "label").alias("label")), "labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        better = labels.join(seen, "node").select("node", "label", F.least("label", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        moved = better.join(jump, "near").select("node", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("changed"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "label")
        if moved.filter("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")
