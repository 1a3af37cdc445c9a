"""Reply threads: the root, size and depth of every reply tree, by pointer jumping.

Each reply points to its parent; statuses without one take no part in the
rounds. Pointer jumping (Wyllie's list ranking) replaces every pointer by its
pointer's pointer each round, adding the step counts, so every reply finds its
root and depth in O(log depth) rounds, each one join. Parent chains that close
into a cycle never reach a root; they are found after the rounds that suffice for any acyclic chain, each cycle is
broken at its smallest id (which becomes the root) by the same doubling with
a running minimum, and the remainder is ranked again. Every round is written
as a table in the shared folder and read back, which cuts the lineage and
lets a lost executor cost one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.session import run_dir


def _written(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "reply-threads-round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reply_parents(statuses: DataFrame) -> DataFrame:
    """(v, p): every distinct id that has a parent in the table, with that parent."""
    keyed = statuses.where(F.col("id").isNotNull())
    replies = keyed.where(F.col("in_reply_to_status_id") > 0)
    largest = replies.groupBy(F.col("id").alias("v")).agg(F.max("in_reply_to_status_id").alias("p"))
    return largest.join(keyed.select(F.col("id").alias("p")), "p", "left_semi").select("v", "p")


def _jump(links: DataFrame, rounds: int) -> DataFrame:
    """(v, a, d, done): after ``rounds`` doublings, a is the root and d the depth of every done v.

    An ancestor without a link of its own is a root.
    """
    state = _written(links.select("v", F.col("p").alias("a"), F.lit(1).cast("bigint").alias("d"), F.lit(False).alias("done")))
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        hop = state.select(F.col("v").alias("a"), F.col("a").alias("a2"), F.col("d").alias("d2"), F.col("done").alias("done2"))
        moved = state.where(~F.col("done")).join(hop, "a", "left").select(
            "v",
            F.coalesce("a2", "a").alias("a"),
            (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d"),
            F.coalesce("done2", F.lit(True)).alias("done"),
        )
        state = _written(state.where("done").unionByName(moved))
    return state


def _cycle_minimum(links: DataFrame, rounds: int) -> DataFrame:
    """(c, m) for every status on a parent cycle: m is the smallest id on its cycle.

    ``links`` holds only statuses that never reached a root; after ``rounds``
    doublings each one's far ancestor lies on its cycle, and doubling with a
    running minimum then covers every cycle whole.
    """
    far = _written(links.select("v", F.col("p").alias("j")))
    for _ in range(rounds):
        step = far.select(F.col("v").alias("j"), F.col("j").alias("j2"))
        far = _written(far.join(step, "j").select("v", F.col("j2").alias("j")))
    on_cycle = far.select(F.col("j").alias("v")).distinct()
    span = _written(links.join(on_cycle, "v").select("v", F.col("p").alias("j"), F.least("v", "p").alias("m")))
    for _ in range(rounds):
        step = span.select(F.col("v").alias("j"), F.col("j").alias("j2"), F.col("m").alias("m2"))
        span = _written(span.join(step, "j").select("v", F.col("j2").alias("j"), F.least("m", "m2").alias("m")))
    return span.select(F.col("v").alias("c"), "m")


def reply_threads(statuses: DataFrame) -> DataFrame:
    """One row per root with at least one reply below it: (root_id, size, depth)."""
    links = _written(reply_parents(statuses))
    n = links.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    state = _jump(links, rounds)
    stuck = state.where(~F.col("done")).select("v")
    if stuck.limit(1).count() > 0:
        cyclic = _written(links.join(stuck, "v"))
        minimum = _cycle_minimum(cyclic, rounds)
        heads = minimum.where(F.col("c") == F.col("m")).select(F.col("c").alias("v"))
        broken = cyclic.join(heads, "v", "left_anti")
        state = state.where(F.col("done")).unionByName(_jump(broken, rounds))
    # The root has no link and so no row of its own.
    return state.groupBy(F.col("a").alias("root_id")).agg((F.count(F.lit(1)) + 1).alias("size"), F.max("d").cast("int").alias("depth"))
