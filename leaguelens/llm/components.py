"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.storage import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` with the smallest neighbour of ``u`` (or ``u`` itself) as ``m``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least.select("u", F.least("m", "u").alias("m")), "u")


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star step followed by one small-star step; edges keep ``u > v``."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    star = _to_smallest(large)
    moved = star.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(star.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every id on an edge that is not the smallest of its component.

    ``component`` is the smallest id reachable.  Each round writes its edges to
    the shared folder; the number of rounds grows with the logarithm of the
    longest path.  Edges with a null end are ignored, as are loops.  No edges
    give no rows.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = materialize(edges.filter("u > v").distinct(), "components")
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state or mark[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = mark
        edges = materialize(_contract(edges), "components")
