"""Follow pointer chains to their end (for example a retweet to the post it repeats)
with pointer doubling: each round replaces every pointer by its pointer's pointer,
so chains of length L resolve in about log2(L) joins, never one step per link.

Chains that end in a cycle get the smallest id on that cycle. After enough
rounds every such node points into its cycle; a second doubling pass over the
cycle nodes alone carries the running minimum around each cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.workspace import cut_lineage


def resolve_chains(edges: DataFrame, node: str = "node", target: str = "target") -> DataFrame:
    """For every node of ``edges`` (one row per node, ``target`` null at a chain's end)
    return ``node, root``: the end of its chain. A target that is not itself a node
    ends the chain there; a chain that reaches a cycle ends at the cycle's smallest id.
    """
    e = edges.select(F.col(node).alias("node"), F.col(target).alias("target")).persist()
    # ptr: current jump target; done: ptr is a chain end (a node without target, or a missing node)
    known = e.select(F.col("node").alias("k_node"), F.col("target").alias("k_target"))
    # most rows may have no target; all their nulls would meet in one task of the join
    ends = e.where("target IS NULL").select("node", F.col("node").alias("ptr"), F.lit(True).alias("done"))
    jump = e.where("target IS NOT NULL").join(known, F.col("target") == F.col("k_node"), "left").select(
        "node", F.col("target").alias("ptr"), (F.col("k_node").isNull() | F.col("k_target").isNull()).alias("done"),
    ).unionByName(ends)
    jump = cut_lineage(jump)
    step = 1
    unresolved = jump.where(~F.col("done")).count()
    while unresolved > 0:
        # resolved rows never change, so only the unresolved ones are shuffled and
        # joined; many rows ending at one hot root add nothing to later rounds
        nxt = jump.select(F.col("node").alias("n_node"), F.col("ptr").alias("n_ptr"), F.col("done").alias("n_done"))
        pending = jump.where(~F.col("done"))
        moved = (pending.join(nxt, pending["ptr"] == nxt["n_node"], "left")
                        .select("node", F.col("n_ptr").alias("ptr"),
                                F.coalesce(F.col("n_done"), F.lit(True)).alias("done")))
        jump = cut_lineage(jump.where(F.col("done")).unionByName(moved))
        step *= 2
        before = unresolved
        unresolved = jump.where(~F.col("done")).count()
        # An unresolved chain's tail holds only unresolved nodes, so once the jump
        # length had reached their count, one more round ends every tail: what is
        # still unresolved then leads into a cycle and points at a node on it.
        if step >= 2 * before:
            break
    if unresolved == 0:
        return jump.select("node", F.col("ptr").alias("root"))
    return _close_cycles(e, jump)


def _close_cycles(edges: DataFrame, jump: DataFrame) -> DataFrame:
    # Unresolved nodes only link to unresolved nodes, and from a cycle node the
    # links never leave the cycle, so doubling over all of them gives every cycle
    # node the minimum of its cycle.
    pending = jump.where(~F.col("done")).select("node")
    cyc = (edges.join(pending, "node", "left_semi")
                .select("node", F.col("target").alias("ptr"), F.least("node", "target").alias("low")))
    cyc = cut_lineage(cyc)
    size = cyc.count()
    span = 1
    while span < size:
        nxt = cyc.select(F.col("node").alias("n_node"), F.col("ptr").alias("n_ptr"), F.col("low").alias("n_low"))
        cyc = (cyc.join(nxt, cyc["ptr"] == nxt["n_node"], "inner")
                  .select("node", F.col("n_ptr").alias("ptr"), F.least("low", "n_low").alias("low")))
        cyc = cut_lineage(cyc)
        span *= 2
    lows = cyc.select(F.col("node").alias("c_node"), F.col("low"))
    open_ = jump.where(~F.col("done")).join(lows, F.col("ptr") == F.col("c_node"), "left") \
        .select("node", F.col("low").alias("root"))
    closed = jump.where(F.col("done")).select("node", F.col("ptr").alias("root"))
    return closed.unionByName(open_)
