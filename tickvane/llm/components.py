"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.llm.storage import stored


def _to_smallest(near: DataFrame) -> DataFrame:
    """From rows (at, other): every ``other`` linked to the smallest node around ``at``."""
    least = near.groupBy("at").agg(F.least(F.min("other"), F.col("at")).alias("low"))
    return near.join(least, "at").select(F.col("other").alias("node"), "low", "at")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("node").alias("at"), F.col("low").alias("other")).unionAll(
        links.select(F.col("low").alias("at"), F.col("node").alias("other"))
    )
    return _to_smallest(both).where("node > at").select("node", "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.col("node").alias("at"), F.col("low").alias("other"))
    joined = _to_smallest(down)
    return (
        joined.select("node", "low")
        .unionAll(joined.select(F.col("at").alias("node"), "low"))
        .where("node > low")
        .distinct()
    )


def _is_stars(links: DataFrame) -> bool:
    """Whether each node has one link at most and no node is both an end and a centre."""
    ends = links.select(F.col("node").alias("n"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    centres = links.select(F.col("low").alias("n"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    odd = (
        ends.unionAll(centres)
        .groupBy("n")
        .agg(F.sum("down").alias("down"), F.max("up").alias("up"))
        .where("down + up > 1")
    )
    return odd.isEmpty()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from each linked node: ``(node, component_id)``.

    ``links`` holds pairs of longs in either order; repeats, self-links and nulls do no
    harm. Nodes without a link, and nodes that are the smallest of their component, get
    no row. The number of rounds grows with the logarithm of the longest path; each
    round's links are written to the shared checkpoint folder.
    """
    links = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    while not _is_stars(links):
        links = stored(_small_star(_large_star(links)), "links")
    return links.select("node", F.col("low").alias("component_id"))
