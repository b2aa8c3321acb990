"""Connected components of a link table, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.llm.storage import Tables


def components(links: DataFrame, tables: Tables) -> DataFrame:
    """(node, component) for each node of (a, b) links; component is the smallest node reachable.

    Each round a node takes the smallest label around it, then the label of
    that label, which halves long chains. All state lies in written tables.
    """
    both = tables.save(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = tables.save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select("node", F.least("component", "near").alias("to"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("next"))
        after = tables.save(step.join(jump, "to").select("node", F.least("to", "next").alias("component"),
                                                         (F.least("to", "next") != F.col("old")).alias("changed")))
        tables.drop(labels)
        labels = after
        if after.where("changed").isEmpty():
            return labels.select("node", "component")
