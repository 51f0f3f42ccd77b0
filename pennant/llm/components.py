"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pennant.sources.storage import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that each id reaches by ``edges (a, b)``.

    Alternates between linking a node's larger neighbours and its smaller ones
    to its smallest neighbour, which ends after a few turns whatever the shape
    of the graph.  Every turn is checkpointed to the shared folder.  Ids
    that reach no smaller one are not returned.
    """
    shared_dir(edges.sparkSession)  # names the checkpoint folder where a local session has none
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = larger.union(least.where("least < a").select("a", "least")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = (
            up.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        now = down.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return down.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
