"""Connected components of an edge table by repeated contraction.

Each round lets every node point to its smallest neighbour, or to itself when
it is smaller, and replaces both ends of every edge by what they point to.
The first round orders nodes by their value, so a star around its smallest
node collapses at once; later rounds order them by a fresh hash, so a long
chain of rising values shrinks by a constant share each round.  The rounds
end when no edge is left, however many that takes.

The pointers of a round are written before they are joined.  Both sides of
every join are then plain exchanges, which adaptive execution can split when
one node has a large share of all edges; the grouped minimums combine before
they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import staged


def _pointers(edges: DataFrame, turn: int) -> DataFrame:
    """(node, to): the smallest of each node and its neighbours in this round's order."""
    def order(c: str):
        return F.struct((F.lit(0).cast("long") if turn == 0 else F.xxhash64(F.lit(turn), F.col(c))).alias("rank"),
                        F.col(c).alias("to"))

    low = F.least(order("u"), order("v")).alias("low")
    ends = edges.select(F.col("u").alias("node"), low).unionByName(edges.select(F.col("v").alias("node"), low))
    return ends.groupBy("node").agg(F.min("low").alias("low")).select("node", "low.to")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of an undirected edge table (u, v) to the smallest node of
    its component: (node, root) for every node that has an edge to another.

    Null ends, self loops and repeated edges are allowed and add nothing.
    """
    e = staged(edges.where(F.col("u") != F.col("v"))
               .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "edges")
    rounds: list[DataFrame] = []
    while not rounds or not e.isEmpty():
        to = staged(_pointers(e, len(rounds)), "pointers")
        rounds.append(to)
        moved = (e.join(to.select(F.col("node").alias("u"), F.col("to").alias("a")), "u")
                 .join(to.select(F.col("node").alias("v"), F.col("to").alias("b")), "v")
                 .where(F.col("a") != F.col("b")))
        e = staged(moved.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct(), "edges")
    label = rounds[0]
    for later in rounds[1:]:
        label = label.join(later.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left").select(
            "node", F.coalesce("next", "to").alias("to"))
    if len(rounds) == 1:
        return label.select("node", F.col("to").alias("root"))
    label = staged(label, "labels")
    low = staged(label.groupBy("to").agg(F.min("node").alias("root")), "roots")
    return label.join(low, "to").select("node", "root")
