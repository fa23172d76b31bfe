"""Groups of linked ids, found with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.sources.workspace import materialize


def _settled(links: DataFrame) -> bool:
    """Whether every id points to one lower id that points nowhere itself."""
    roles = links.select(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("root")).unionAll(
        links.select(F.col("low").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("root"))
    )
    seen = roles.groupBy("id").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
    return seen.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("root") > 0))).isEmpty()


def component_ids(links: DataFrame) -> DataFrame:
    """``(id, component_id)``: the smallest id reachable from each linked id.

    ``links`` has two long columns. Ids that are their own smallest, linked or
    not, are left out. Alternating star contraction: each id in turn passes its
    smallest neighbour to its higher and to its lower neighbours. The number of
    rounds grows with the logarithm of the longest chain; each round is written
    once, so nothing but the test for the end reaches the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where("high <> low").distinct(), "links",
    )
    while not _settled(links):
        around = links.select(F.col("high").alias("id"), F.col("low").alias("other")).unionAll(
            links.select(F.col("low").alias("id"), F.col("high").alias("other"))
        )
        least = around.groupBy("id").agg(F.min("other").alias("least"))
        upward = around.join(least, "id").where("other > id").select(
            F.col("other").alias("high"), F.least("least", "id").alias("low")
        ).distinct()
        least = upward.groupBy("high").agg(F.min("low").alias("least"))
        downward = upward.join(least, "high").where("low <> least").select(
            F.col("low").alias("high"), F.col("least").alias("low")
        )
        links = materialize(
            downward.unionAll(least.select("high", F.col("least").alias("low"))).distinct(), "links"
        )
    return links.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
