"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node`` and ``component``, its smallest node.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and loops do not matter. An empty
    table gives an empty result.

    Each round joins every node to its first neighbour and replaces nodes by what they joined, until
    no links are left. "First" is by number in even rounds, which folds a star at once, and by a new
    random order in odd ones, which halves long chains. Nothing is gathered on one machine, and a
    checkpoint cuts the lineage after each round. Joins are merge joins: the tables of all rounds would
    pass as small enough to broadcast, and the driver would hold a copy of each.
    """
    checkpoint_dir(links.sparkSession)
    left = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    rounds = []
    while True:
        left = left.checkpoint()
        if left.isEmpty():
            break
        number = len(rounds)
        order = (lambda c: F.col(c)) if number % 2 == 0 else (lambda c: F.xxhash64(F.lit(number), F.col(c)))
        ends = left.union(left.select("b", "a"))
        first = F.min(F.struct(order("b").alias("rank"), F.col("b").alias("id")))
        joined = ends.groupBy("a").agg(first.alias("first")).select(
            F.col("a").alias("node"),
            F.least(F.struct(order("a").alias("rank"), F.col("a").alias("id")), "first")["id"].alias("root")
        ).checkpoint()
        of_a, of_b = (joined.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        left = left.join(of_a.hint("merge"), "a").join(of_b.hint("merge"), "b").select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")
        ).where("a < b").distinct()
        rounds.append(joined)
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last and smallest round back to the first, so that all nodes are joined only once.
    found = rounds.pop()
    for joined in reversed(rounds):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = joined.join(later.hint("merge"), "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest.hint("merge"), "root").select("node", "component").checkpoint()
