"""Connected components of a graph held as an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges ``(a, b)``; the component is its smallest node.

    Each turn draws a random order of the nodes, maps every node to the first among itself and its neighbours, and replaces
    the edges by those between the mapped nodes. A fixed part of the nodes goes in each turn whatever the shape, long chains included,
    so the number of turns grows with the logarithm of the nodes. Nodes without an edge to another are left out.
    """
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    edges = written(edges.select(*ordered("a", "b")).where("a < b").distinct(), "edges")
    empty = edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    moves = []
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a")).select(F.col("a").alias("node"), "b")
        drawn = lambda node: F.struct(F.xxhash64(node, F.lit(len(moves))).alias("draw"), F.col(node).alias("to"))
        move = written(ends.groupBy("node").agg(F.least(F.min(drawn("b")), drawn("node"))["to"].alias("to")), "moves")
        moves.append(move)
        edges = edges.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
        edges = written(edges.select(*ordered("to_a", "to_b")).where("a < b").distinct(), "edges")
    if not moves:
        return empty
    found = moves.pop().toDF("node", "component")
    while moves:
        later = found.toDF("to", "component")
        found = moves.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    found = written(found, "components").toDF("node", "last")
    smallest = found.groupBy("last").agg(F.min("node").alias("component"))
    return found.join(smallest, "last").select("node", "component")
