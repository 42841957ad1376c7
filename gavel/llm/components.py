"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.base import settled


LINKS_IN_TASK = 250_000  # a few megabytes; more links are spread over more tasks


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The links computed once, in as few partitions as their number allows, and a digest of them.
    Links that fit in a task need no exchange, which would cost more files than they have rows."""
    edges = settled(edges)
    now = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
    return edges.coalesce(1 + now[0] // LINKS_IN_TASK), now


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(a, b)``; the component is its least
    node. Each turn hangs a node's larger neighbours, then its smaller ones, on the least of
    them, until every component is a star. Minima are aggregated before they are exchanged, and
    no node's neighbours are gathered. Rows are doubled in place, since a union would put links
    that fit in a task into several partitions."""
    edges, now = _settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                       F.least("a", "b").alias("b")).distinct())
    before = None
    while now != before:
        before = now
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min("b").alias("m")) \
            .select("a", F.least("a", "m").alias("m"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b"))
        if now[0] < LINKS_IN_TASK:  # already one partition, which the next join only sees if told so
            hung = hung.coalesce(1)
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        edges, now = _settled(hung.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
            .where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
