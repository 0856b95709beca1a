"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import scratch_path


def _saved(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Give each node of ``edges(a, b)`` the smallest node it can reach.

    Edges only link nodes with equal values in the columns ``within``, which may hold many
    separate graphs. Returns those columns, ``node`` and ``root``, one row per node that has an
    edge to another node; self-loops and repeated edges are harmless, null ends are ignored.

    Each round joins every node to its smallest neighbour, once over its larger and once over its
    smaller neighbours; the number of rounds grows with the logarithm of the longest chain. Rounds
    end when the edge table stays the same. The smallest neighbours are dealt out anew before they
    meet their edges, so that adaptive execution can split a node that has very many of them.
    """
    at = [*within, "u"]
    links = edges.where("a <> b").select(*within, F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = _saved(links.distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64(*links.columns))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionAll(links.select(*within, F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy(*at).agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low.hint("rebalance"), at).where("v > u").select(*within, F.col("v").alias("u"), F.col("low").alias("v"))
        low = large.groupBy(*at).agg(F.min("v").alias("low"))
        small = large.join(low.hint("rebalance"), at).where("v <> low").select(*within, F.col("v").alias("u"), F.col("low").alias("v"))
        links = _saved(small.unionAll(low.select(*at, F.col("low").alias("v"))).distinct())
    roots = links.select(*within, F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(*within, F.col("u").alias("node"), F.col("v").alias("root")).unionAll(roots)
