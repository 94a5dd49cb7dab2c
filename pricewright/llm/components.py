"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricewright.llm.common import stored


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)).alias("x")).first()
    return row.n, row.x


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach: columns ``node``, ``component``.

    ``links`` holds pairs ``a``, ``b`` in any order, repeats and self-links allowed. Each round hangs
    a node's larger neighbours, and then its smaller ones, on the smallest neighbour, until the
    links form one star per component. Rounds grow with the logarithm of the longest path. A node's
    neighbours are never gathered: the smallest is an aggregate that is joined back.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = stored(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                       .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
