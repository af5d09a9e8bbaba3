"""Groups of rows that are linked with each other, directly or over other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.stages import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of every node in `links` (a, b), named by its smallest node: node, label.

    Every node starts with itself as its label. In each round it takes the
    smallest label known to its neighbours, passes that on to the node its label
    names, and looks up the label of its label. So the number of rounds grows
    with the logarithm of the longest chain, and loops do no harm. Labels stay
    inside their group and only fall; once none does, both ends of every link agree.

    Minima are combined before they are shuffled, so a node may have any number
    of links. A link without one of its nodes is ignored, one from a node to itself makes a group.
    """
    ensure_checkpoint_dir(links.sparkSession)
    known = links.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    ends = known.union(known.select("b", "a")).distinct().checkpoint()
    state = ends.select(F.col("a").alias("node"), F.col("a").alias("label"), F.lit(True).alias("changed")).distinct()
    while True:
        labels = state.select(F.col("node").alias("label"), F.col("label").alias("further"))
        ahead = state.join(labels, "label").select("node", "label", "further").checkpoint()
        nearest = ends.join(ahead, ends["b"] == ahead["node"]).groupBy("a").agg(F.min("further").alias("least"))
        near = ahead.join(nearest, ahead["node"] == nearest["a"]).select("node", "label", F.least("further", "least").alias("least"))
        offers = near.select("node", "least").union(near.select("label", "least"))
        state = offers.groupBy("node").agg(F.min("least").alias("least")).join(ahead, "node").select(
            "node", F.col("least").alias("label"), (F.col("least") < F.col("label")).alias("changed")).checkpoint()
        if state.where("changed").isEmpty():
            return state.select("node", "label")
