"""Connected components of a graph given as links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terratitle.session import shared_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with the smallest node of its component.

    Every round, a node takes the smallest label among its neighbours, the root it
    pointed to takes the best offer made to any of its followers, and pointers are
    halved; so the number of rounds grows with the logarithm of the longest path.
    Rounds are checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        ahead = labels.select(F.col("node").alias("b"), F.col("component").alias("offer"))
        offers = edges.join(ahead, "b").groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
        offered = labels.join(offers, "node").select("node", "component", F.least("component", "offer").alias("offer"))
        roots = offered.groupBy(F.col("component").alias("node")).agg(F.min("offer").alias("root_offer"))
        hooked = offered.join(roots, "node", "left").select(
            "node", "component", F.least("offer", F.coalesce("root_offer", "offer")).alias("label")
        )
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = hooked.join(jump, "label", "left").select(
            "node", F.col("component").alias("before"), F.least("label", F.coalesce("next", "label")).alias("component")
        ).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("before != component").isEmpty():
            return labels
