"""Connected components of a graph kept as a DataFrame of links.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest neighbour it knows, which turns each component into a star around its
smallest node in a number of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import reliable_checkpoint


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Each linked node with the smallest node it can reach: ``node``, ``component``.

    ``links`` has two columns of one orderable type; a link may come in either
    direction and more than once, and links with a NULL end are left out. Nodes
    without a link are not in the result. Raises ``RuntimeError`` if the
    components have not settled after ``max_rounds``.
    """
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
        .distinct()
    )
    edges = reliable_checkpoint(edges)
    before = None
    for _ in range(max_rounds):
        now = tuple(edges.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "near"))).first())
        if now == before or not now[0]:
            return edges.select("node", F.col("near").alias("component")).union(
                edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            )
        before = now
        both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        smallest = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (
            both.join(smallest, "node").where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        )
        smallest = larger.groupBy("node").agg(F.min("near").alias("least"))
        smaller = (
            larger.join(smallest, "node").where(F.col("near") != F.col("least"))
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
        )
        edges = reliable_checkpoint(smaller.union(smallest).distinct())
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")
