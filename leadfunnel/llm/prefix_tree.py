"""The tree of shared beginnings of conversations, with totals of every subtree.

A node is a distinct sequence of first turns. Conversations that begin alike
share its nodes, so a model that keeps the state of a beginning reads each node
once. The tree may be very deep and very uneven: one long conversation is a
chain, and many may share their first turn.

Subtree totals come from a centroid decomposition. Each part of the tree is cut
at its centroid, the deepest node whose subtree holds more than half of the
part. The total of that subtree is added to the nodes on the path from the
centroid up to the part's top. The centroid leaves, and what is left of the part
falls into parts of at most half its weight. So the number of rounds grows with
the logarithm of the number of turns, whatever the tree's shape. A node weighs as
much as the conversations that share it; then subtree weights are plain sums
over turns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import running_totals, sequence_number
from .storage import run_folder, stored

HASH = "decimal(20,0)"
# Conversations whose ids are joined to one string before the strings of a node are joined.
IDS_PER_PIECE = 10_000


def _beginnings(turns: DataFrame, folder: str) -> DataFrame:
    """Each turn's depth (from 1) and two sums that tell the sequence of turns up to it."""
    said = stored(turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")), folder, "turns")
    numbered = sequence_number(said, ["conv_id"], ["turn", "role", "text"], "depth")
    hashed = numbered.select("conv_id", "depth", F.length("text").alias("chars"), *[
        F.xxhash64(F.lit(k), "depth", "role", "text").cast(HASH).alias(f"h{k}") for k in (1, 2)])
    summed = running_totals(stored(hashed, folder, "numbered"), ["depth"], ["h1", "h2"], ["conv_id"])
    return stored(summed.select("conv_id", "depth", "chars", "cum_h1", "cum_h2"), folder, "beginnings")


def _members(turns: DataFrame, conversations: DataFrame | None, folder: str) -> tuple[DataFrame, DataFrame]:
    """(conv_id, depth, node, ...) for every turn and, at depth 0, every conversation; and the tree's nodes.

    `node` is the smallest conversation of the node, which names it together with the depth.
    """
    begun = _beginnings(turns, folder)
    lengths = begun.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"))
        lengths = ids.distinct().join(lengths, "conv_id", "full").select("conv_id", F.coalesce("turns", F.lit(0)).alias("turns"))
    lengths = stored(lengths, folder, "lengths")
    zero = F.lit(0)
    starts = lengths.select("conv_id", zero.alias("depth"), zero.alias("chars"), zero.cast(HASH).alias("cum_h1"),
                            zero.cast(HASH).alias("cum_h2"), "turns")
    passed = starts.unionByName(begun.join(lengths, "conv_id"))
    key = ["depth", "cum_h1", "cum_h2"]
    nodes = stored(passed.groupBy(*key).agg(
        F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.sum((F.col("turns") - F.col("depth") + 1).cast("long")).alias("weight")), folder, "nodes")
    members = passed.join(nodes.select(*key, "node"), key).select("conv_id", "depth", "node", (F.col("turns") == F.col("depth")).alias("ends"))
    return stored(members, folder, "members"), nodes.drop("cum_h1", "cum_h2")


def subtree_totals(nodes: DataFrame, ancestors: DataFrame, values: Sequence[str], folder: str) -> DataFrame:
    """Sum of each of `values` over the subtree of every node.

    `nodes` has node, depth, weight (of the subtree, where every node weighs
    something) and the values. `ancestors` has, for each node's name and each
    depth above it, the ancestor (`above`) and the ancestor's parent.
    """
    top = ["top", "top_depth"]
    root = nodes.where("depth = 0").select("node").scalar()
    parts = nodes.select("node", "depth", "weight", *values, *[F.lit(0).cast("long").alias(f"sum_{v}") for v in values],
                         root.alias("top"), F.lit(0).alias("top_depth"))
    rounds: list[DataFrame] = []
    while not parts.isEmpty():
        whole = parts.groupBy(*top).agg(F.max("weight").alias("whole"))
        heavy = parts.join(whole, top).where(2 * F.col("weight") > F.col("whole"))
        centroids = heavy.groupBy(*top).agg(F.max(F.struct("depth", "node", "weight")).alias("c"))
        step = ancestors.select(F.col("node").alias("_node"), F.col("depth").alias("_depth"), "above", "parent")
        cut = parts.join(centroids, top).join(
            step, (F.col("node") == F.col("_node")) & (F.col("_depth") == F.col("c.depth") + 1), "left")
        below = (F.col("depth") > F.col("c.depth")) & F.coalesce(F.col("parent") == F.col("c.node"), F.lit(False))
        chosen = (F.col("depth") == F.col("c.depth")) & (F.col("node") == F.col("c.node"))
        cut = stored(cut.select(*parts.columns, "c", "above", below.alias("below"), chosen.alias("chosen")), folder, f"cut-{len(rounds)}")
        totals = cut.where("below or chosen").groupBy(*top).agg(*[F.sum(v).alias(f"add_{v}") for v in values])
        # Outside the path, no node weighs as much as the centroid.
        on_path = F.col("weight") >= F.col("c.weight")
        added = cut.join(totals, top).select(
            "node", "depth", F.when(on_path, F.col("weight") - F.col("c.weight")).otherwise(F.col("weight")).alias("weight"),
            *values, *[(F.col(f"sum_{v}") + F.when(on_path, F.col(f"add_{v}")).otherwise(0)).alias(f"sum_{v}") for v in values],
            F.when(F.col("below"), F.col("above")).otherwise(F.col("top")).alias("top"),
            F.when(F.col("below"), F.col("c.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"), "chosen")
        after = stored(added, folder, f"round-{len(rounds)}")
        rounds.append(after.where("chosen"))
        parts = after.where("not chosen").drop("chosen")
    done = rounds[0] if rounds else parts
    for more in rounds[1:]:
        done = done.union(more)
    return done.select("node", "depth", *[F.col(f"sum_{v}").alias(v) for v in values])


def _ends(members: DataFrame) -> DataFrame:
    """Checksum of the ascending ids of the conversations that end at each node."""
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    pieces = members.where("ends").groupBy("node", "depth", piece.alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    listed = F.transform(F.sort_array(F.collect_list(F.struct("piece", "ids"))), lambda p: p["ids"])
    return pieces.groupBy("node", "depth").agg(F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("ends_sha256"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of beginnings of `turns` (conv_id, turn, role, text).

    Turns are ordered by turn (missing first), then role and text; a missing
    role or text is empty. `conversations` may name conversations (conv_id)
    without turns, which end at the root. One row per node: conv_id (the
    smallest that begins so), depth, parent_conv_id, n_convs, n_children,
    n_leaves (nodes without children in its subtree), saved_tokens (characters
    of its subtree that need not be read again for every conversation) and
    ends_sha256 (checksum of the ids of conversations that end there). Turns
    without a conv_id are ignored, as are other columns; repeated rows are turns
    of their own; without any conversation there are no nodes.
    """
    folder = run_folder(turns.sparkSession, "prefix-tree")
    members, nodes = _members(turns, conversations, folder)
    # Names of nodes are conversations, so their members' rows lead up to the root.
    named = members.join(nodes.select(F.col("node").alias("conv_id")).distinct(), "conv_id", "left_semi")
    upper = named.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    ancestors = stored(named.join(upper, ["conv_id", "depth"], "left").select(
        F.col("conv_id").alias("node"), "depth", F.col("node").alias("above"), "parent"), folder, "ancestors")
    nodes = nodes.join(ancestors.select("node", "depth", "parent"), ["node", "depth"])
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["node", "depth"], "left").select(
        "node", "depth", "parent", "n_convs", "weight", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), folder, "tree")
    totals = subtree_totals(nodes, ancestors, ["n_leaves", "saved_tokens"], folder)
    out = nodes.drop("n_leaves", "saved_tokens").join(totals, ["node", "depth"]).join(_ends(members), ["node", "depth"], "left")
    return out.select(F.col("node").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
                      "n_convs", "n_children", "n_leaves", "saved_tokens",
                      F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
