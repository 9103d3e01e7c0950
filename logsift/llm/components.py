"""Connected components of a graph of whole-number vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.config import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex of ``links`` (``a``, ``b``) can reach (``vertex``, ``root``).

    Labels spread as minimums along the links and then jump to the label of
    their label, so long chains halve.  Each round is written to the shared
    checkpoint folder; the loop ends when no label changes, which it must, as
    labels only fall.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("vertex")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        heard = (
            both.join(labels, both["b"] == labels["vertex"])
            .groupBy(F.col("a").alias("vertex")).agg(F.min("root").alias("heard"))
        )
        nearer = labels.join(heard, "vertex").select("vertex", F.col("root").alias("old"), F.least("root", "heard").alias("root"))
        # roots keep their own label, so only the others are looked up
        hops = nearer.where(F.col("vertex") != F.col("root")).select(F.col("vertex").alias("via"), F.col("root").alias("hop"))
        following = saved(
            nearer.join(hops, nearer["root"] == hops["via"], "left")
            .select("vertex", "old", F.coalesce("hop", "root").alias("root"))
        )
        labels = following.select("vertex", "root")
        if following.where(F.col("old") != F.col("root")).isEmpty():
            return labels
