"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwright.llm.tables import Interim, saved


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the least neighbour of ``a``, or ``a`` itself, as ``least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return edges.join(least, F.col("a") == F.col("node")).drop("node")


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); the component is its smallest id.

    Each round ties every id to smaller ones it is linked with, in two steps: larger
    neighbours go to the least neighbour, then smaller ones do. Ids with many neighbours
    are reduced before they are shuffled. Chains shorten by a constant factor a round.
    """
    with Interim(links.sparkSession) as interim:
        larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        edges = interim.saved(links.filter("a != b").select(larger, smaller).distinct())
        before = None
        while True:
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            large = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            large = large.filter("a != b").distinct()
            small = _with_least(large)
            edges = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                small.select("a", F.col("least").alias("b"))
            )
            with Interim(links.sparkSession) as last:  # the edges that the next ones are made from
                last.paths, interim.paths = interim.paths, []
                edges = interim.saved(edges.filter("a != b").distinct())
            state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if state == before:
                break
            before = state
        roots = edges.select(F.col("b").alias("id")).distinct()
        return saved(
            edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                roots.select("id", F.col("id").alias("component"))
            )
        )
