"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import shared_root


def _toward_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours to the smallest node of their neighbourhood.

    ``links`` holds (a, b) with a > b.  Upward, each node links its larger
    neighbours to the smallest node it knows; otherwise each node links itself
    and its smaller neighbours to the smallest of them.
    """
    if upward:
        links = links.union(links.select("b", "a"))
    known = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(known, "a")
    if upward:
        moved = joined.filter(F.col("b") > F.col("a")).select("b", F.least("a", "least").alias("least"))
    else:
        moved = joined.select("b", "least").union(known.select("a", "least"))
    return moved.toDF("a", "b").filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's smallest node.

    Rounds alternate between the two steps above until nothing changes, which
    takes a number of rounds that grows with the logarithm of the graph.  Each
    round's links are written to the checkpoint folder, so a lost executor
    costs one round at most.
    """
    shared_root(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a <> b").distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = _toward_smallest(_toward_smallest(links, upward=True), upward=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
