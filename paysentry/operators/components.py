"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (a, b); the component is its smallest id.

    Every id points to another of its component. In each round an id, and the
    one it points to, take over the smallest id seen two steps beyond a link, so
    chains shrink by half. Rounds end when nothing changes.
    """
    both = reliable_checkpoint(links.select("a", "b").union(links.select("b", "a")).where(F.col("a") != F.col("b")).distinct())
    points = reliable_checkpoint(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("to")))
    while True:
        target = points.select(F.col("id").alias("to"), F.col("to").alias("beyond"))
        jumps = points.join(target, "to")
        seen = both.join(jumps.select(F.col("id").alias("b"), F.col("beyond").alias("near")), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        offers = jumps.join(seen, "id").select(F.inline(F.array(F.struct("id", F.least("near", "beyond").alias("to")), F.struct(F.col("to").alias("id"), F.col("near").alias("to")))))
        moved = reliable_checkpoint(offers.groupBy("id").agg(F.min("to").alias("to")))
        changed = moved.withColumnRenamed("to", "now").join(points, "id").where(F.col("now") < F.col("to"))
        if changed.isEmpty():
            return points.select("id", F.col("to").alias("component"))
        points = moved
