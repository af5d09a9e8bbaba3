"""Connected components of a graph given as a table of links.

Links are replaced, round by round, by links to the smallest node known in the
neighbourhood, first for the larger neighbours of each node and then for the
smaller ones. The table never grows, and the number of rounds grows with the
logarithm of the longest chain. All steps are joins and minima per node, which
are combined before they are shuffled, so a node with very many links does not
gather them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import large_table
from .storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The component (its smallest node) of each node in `links` (a, b).

    Nodes are values of any ordered type. Links without one of the two nodes
    and links of a node to itself join nothing. Intermediate tables go to `folder`.
    """
    ends = links.where(F.col("a") != F.col("b"))
    current = stored(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, "links-0")
    before, step = None, 0
    while (now := _fingerprint(current)) != before:
        before, step = now, step + 1
        current = stored(_smaller_sides(_larger_sides(current)), folder, f"links-{step}")
    # All links now lead straight to the smallest node.
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed.cast("decimal(38,0)")), F.bit_xor(mixed)).first())


def _larger_sides(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node next to it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return large_table(both).join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_sides(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Links lead from larger to smaller nodes."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = large_table(links).join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
