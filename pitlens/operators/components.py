"""Connected components of a graph held as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for an undirected graph given as ``src, dst`` rows.

    A component is named by its smallest node. Self-links and NULL ends are
    ignored, so a node without a link to another node has no row.

    Each round rewires every link to the smallest neighbour of one of its
    ends, first from the lower end and then from the higher one, until every
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of the longest chain, and the number of links never
    grows. Smallest neighbours are partial aggregates and the joins back are
    plain equi-joins, so a node with very many links does not land in one
    task. Each round is checkpointed to ``spark.checkpoint.dir``.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()
                     & (F.col("high") != F.col("low")))
             .distinct().checkpoint())
    while not _all_stars(links):
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it."""
    nearest = (links.select(F.col("low").alias("node"), F.col("low").alias("other"))
               .union(links.select("high", "low"))
               .groupBy("node").agg(F.min("other").alias("smallest")))
    return (links.join(nearest, links.low == nearest.node)
            .select("high", F.col("smallest").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    nearest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
    moved = links.join(nearest, links.high == nearest.node).select(
        F.col("low").alias("high"), F.col("smallest").alias("low")).filter("high != low")
    return moved.union(nearest).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every higher node has one link and is nobody's lower node."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("downs")
                        ).union(links.select("low", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs"))
            .filter("ups > 1 OR ups = 1 AND downs = 1").isEmpty())
