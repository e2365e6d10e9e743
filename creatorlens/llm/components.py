"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); the root is the component's smallest node.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours to its smallest one, then its smaller ones.  The number
    of links never grows and the number of rounds is logarithmic, also on long
    chains.  Each round is a stored table, so a lost executor costs one round.
    """
    links = staged(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                   "components")
    state = _state(links)
    while True:
        links = staged(_distinct(_smaller_to_least(_distinct(_larger_to_least(links)))), "components")
        before, state = state, _state(links)
        if state == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))))


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    """Tells two link tables apart: number of links and a sum over their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
