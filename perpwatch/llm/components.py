"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpwatch.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """For each node, the smallest of its neighbours and itself."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes (``node``) of the links (``a``, ``b``) with the smallest node they reach (``component``).

    Alternates two steps that keep the components: every node hands its larger neighbours to the
    smallest node it knows, then every node hands itself and its smaller neighbours to it. The links
    shrink to stars around the smallest nodes in about log(n) rounds. Each round is a written
    table. Links with a null end and links of a node to itself are ignored.
    """
    def both_ways(rows: DataFrame) -> DataFrame:
        return rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def summary(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    current = materialize(links.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state, before = summary(current), None
    while state != before:
        around = both_ways(current)
        large = around.join(_nearest(around).withColumnRenamed("node", "a"), "a").where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        stars = small.select("a", F.col("m").alias("b")).unionByName(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        current = materialize(stars, "links")
        state, before = summary(current), state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
