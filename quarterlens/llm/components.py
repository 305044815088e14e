"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarterlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Map every node of `links` (a long, b long) to one node of its component: (node, label).

    In each round every node moves to whichever of itself and its neighbours has the lowest hash,
    and links are redrawn between the nodes that remain. The hash differs by round, so a constant
    share of nodes is expected to go each time, whatever the shape of the graph. Nodes, links and
    labels stay in distributed tables; a node with very many links is reduced before the shuffle.
    """
    links, moves, turn = stored(links.select("a", "b").where("a != b").distinct(), "links"), [], 0
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)), F.col(c))
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("near"))
        best = best.select(F.col("a").alias("node"), F.least(F.struct(F.xxhash64("a", F.lit(turn)).alias("col1"), F.col("a").alias("b")), "near")["b"].alias("label"))
        moves.append(stored(best, "moves"))
        to = moves[-1]
        left = links.join(to.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
        right = left.join(to.select(F.col("node").alias("b"), F.col("label").alias("y")), "b").where("x != y")
        links = stored(right.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    out = moves[0]
    for move in moves[1:]:
        out = (out.join(move.select(F.col("node").alias("label"), F.col("label").alias("next")), "label", "left")
               .select("node", F.coalesce("next", "label").alias("label")))
    return out
