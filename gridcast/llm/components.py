"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import stage


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.join(smallest, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
    )


def _smaller_side(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        links.join(smallest, "high")
        .where(F.col("low") > F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(smallest.select("high", F.col("least").alias("low")))
        .distinct()
    )


def _mark(links: DataFrame) -> tuple:
    row = links.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("bit_xor(xxhash64(high, low))").alias("x"),
        F.expr("sum(cast(xxhash64(low, high) as decimal(38, 0)))").alias("s"),
    ).first()
    return tuple(row)


def smallest_members(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type, in any order and with
    repeats; links with a null end are ignored. The result has a row
    (``node``, ``root``) for every node that is not itself a root. Two steps
    alternate until nothing changes: larger neighbours move to a node's
    smallest neighbour, then smaller ones do. The number of passes grows with
    the logarithm of a component's length, and each pass is written to the
    shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stage(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct(),
        "links",
    )
    before = _mark(links)
    while before[0]:
        links = stage(_smaller_side(_towards_smallest(links)), "links")
        after = _mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
