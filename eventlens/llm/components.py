"""Connected components of a graph given as pairs of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that is linked to it directly or over others.

    ``links`` has pairs ``a`` and ``b`` of longs. Every round hooks each
    component to its smallest neighbour and then follows these hooks one step
    further, so long chains collapse in few rounds.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "graph_links")
    found = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).selectExpr("id", "least(id, b) AS component"), "graph_components")
    while True:
        near = (
            both.join(found, both["b"] == found["id"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        hooked = found.join(near, found["id"] == near["a"]).selectExpr("id", "component AS old", "least(component, near) AS hook")
        further = found.selectExpr("id AS hook", "component AS further")
        after = stored(
            hooked.join(further, "hook", "left").selectExpr("id", "old", "least(hook, coalesce(further, hook)) AS component"),
            "graph_components",
        )
        found = after.select("id", "component")
        if after.where("component <> old").isEmpty():
            return found
