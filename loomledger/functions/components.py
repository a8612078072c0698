"""Connected components of a graph of any size.

Alternates two star contractions: every node hands its larger neighbours to
its least one, then its smaller ones. Paths shorten geometrically, so a chain
of thousands of links needs only a few passes. Each pass is an aggregate and a
join and is cut to the checkpoint folder; the loop ends when a pass changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.functions.lineage import cut


def _to_least(pairs: DataFrame, least) -> DataFrame:
    """``pairs`` with the least neighbour of each ``u``."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("_m")), "u").withColumn("m", least)


def _pass(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (_to_least(both, F.least("_m", "u")).where("v > u AND v != m")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    near = _to_least(large, F.col("_m"))
    return (near.select("u", F.col("m").alias("v"))
            .unionByName(near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())


def _mark(edges: DataFrame):
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node with a link; ``root`` is the component's least node.

    Links are unordered pairs in columns ``a`` and ``b`` of one orderable
    type. Links to itself or to NULL are ignored, so nodes with no other link
    don't appear.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("_a"), F.col(b).alias("_b"))
    state = cut(links.where("_a != _b").select("u", "v").distinct())
    mark = _mark(state)
    while mark[0]:
        state = cut(_pass(state))
        before, mark = mark, _mark(state)
        if before == mark:
            break
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
