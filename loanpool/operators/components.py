"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpool.session import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``), ``root`` being the smallest node it reaches.

    Links are redirected to the smallest neighbour, first from every node to its
    larger neighbours and then among its smaller ones, until nothing changes.
    This takes a number of passes that grows with the logarithm of the longest
    chain, and no node's links are ever gathered in one place: a pass joins each
    link to its node's smallest neighbour. Nodes linked only to themselves or to
    null are left out.
    """
    shared_folder(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    state = _summary(links)
    while True:
        both = links.union(links.select("b", "a"))
        links = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = _to_smallest(links)
        links = (nearest.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(nearest.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint())
        if (new_state := _summary(links)) == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = new_state


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``m``: the smallest of ``a`` and all it is linked to."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return links.join(smallest, "a")


def _summary(links: DataFrame) -> tuple:
    """Equal for two tables of distinct links only if, but for a hash collision, they are the same."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
