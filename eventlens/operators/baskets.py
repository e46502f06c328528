"""Items that the same visitors buy, counted exactly.

The number of visitors who bought two items is a cell of the product of the
visitor-item matrix with itself. The product is computed in blocks: a visitor's
items are dealt into groups of about ``block`` items, and every pair of groups
is a piece of work of its own, with at most about ``block * block`` pairs. A
visitor with very many items therefore spreads over many tasks, and is counted
in full like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 200


def bought_pairs(bought: DataFrame, *, block: int = BLOCK) -> DataFrame:
    """``item_a < item_b`` and ``visitors``: how many bought both. ``bought`` holds distinct ``user_id, item_id``."""
    many = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > block)
    groups = F.coalesce(F.ceil(F.col("items") / block), F.lit(1)).cast("int")
    dealt = (
        bought.join(many, "user_id", "left")
        .withColumn("groups", groups)
        .withColumn("own", F.pmod(F.xxhash64("item_id"), F.col("groups")).cast("int"))
    )
    # An item goes to every pair of groups that its own group is part of.
    cells = dealt.select(
        "user_id", "item_id", "own", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("other")
    ).groupBy("user_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    sides = cells.agg(
        F.collect_list(F.when(F.col("own") == F.least("own", "other"), F.col("item_id"))).alias("left"),
        F.collect_list(F.when(F.col("own") == F.greatest("own", "other"), F.col("item_id"))).alias("right"),
    )
    pairs = sides.select("low", "high", F.explode("left").alias("a"), "right").select("low", "high", "a", F.explode("right").alias("b"))
    return (
        pairs.where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


def bought_together(events: DataFrame, *, top_n: int = 10, block: int = BLOCK) -> DataFrame:
    """For each item, the ``top_n`` other items that most of its buyers bought too.

    Buying an item again counts once; ties go to the smaller item. Items whose
    buyers bought nothing else have no row.
    Returns ``item_id, rank, other_item_id, visitors``.
    """
    sold = events.where((F.col("behavior") == "buy") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    pairs = bought_pairs(sold.select("user_id", "item_id").distinct(), block=block)
    both_ways = F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("other_item_id")),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("other_item_id")),
    )
    # Spark keeps only top_n rows an item in each task before it shuffles them.
    best = Window.partitionBy("item_id").orderBy(F.desc("visitors"), "other_item_id")
    return (
        pairs.select(F.explode(both_ways).alias("pair"), "visitors")
        .select("pair.item_id", "pair.other_item_id", "visitors")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top_n)
        .select("item_id", "rank", "other_item_id", "visitors")
    )


# Reference SQL (DuckDB dialect): the ten items most often bought by the same visitors.
BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT user_id, item_id FROM user_behavior
  WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
), p AS (
  SELECT x.item_id, y.item_id AS other_item_id, count(*) AS visitors
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY visitors DESC, other_item_id) AS rank FROM p)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, visitors FROM r WHERE rank <= 10
"""
