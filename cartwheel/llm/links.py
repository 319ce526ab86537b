"""Connected components of a table of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.work import stored


def fingerprint(links: DataFrame) -> tuple:
    """Equal for equal tables of links, whatever their order."""
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """One step towards stars: link neighbours with the smallest id around each node.

    Upward, a node's larger neighbours move to the smallest; else its smaller ones and itself.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = both.join(low, "a")
    if upward:
        out = moved.where(F.col("b") > F.col("a")).select(F.col("low").alias("a"), "b")
    else:
        out = moved.select(F.col("low").alias("a"), "b").unionByName(low.select(F.col("low").alias("a"), F.col("a").alias("b")))
    return out.where(F.col("a") < F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component): each linked id with the smallest id that it reaches.

    `links` has columns a < b.  Large and small stars alternate until nothing moves; the
    number of rounds grows with the logarithm of the longest chain, and each is written to
    the shared checkpoint folder.
    """
    links = stored(links.select("a", "b").distinct(), "links")
    state = fingerprint(links)
    while True:
        links = stored(to_smallest(to_smallest(links, True), False), "links")
        before, state = state, fingerprint(links)
        if state == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
                links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
            )
