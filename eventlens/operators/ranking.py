"""Top-N per window and the leaderboard text that summarises it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scans import materialize


def top_n_per_window(counts: DataFrame, item: str, n: int, *, window_col: str = "window_end") -> DataFrame:
    """Keep the ``n`` items with the highest count in each window.

    ``counts`` has ``window_col, item, count``. Ties are broken by ``item``
    ascending (byte order for strings), so ranks are positions and never
    shared. Returns ``window_col, rank, item, count``. The row-number filter
    plans as a per-partition group limit before the final sort.
    """
    w = Window.partitionBy(window_col).orderBy(F.col("count").desc(), F.col(item).asc())
    ranked = counts.select(window_col, item, "count", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(window_col, F.col("rank").cast("int").alias("rank"), item, "count")


def leaderboard_report(ranked: DataFrame, item: str, *, window_col: str = "window_end") -> DataFrame:
    """One text record per window: ``No.<rank> count=<count>\\turl= <item>`` lines.

    Lines are in rank order, joined by newlines, with no trailing newline.
    Returns ``window_col, entries, report``.
    """
    lines = ranked.groupBy(window_col).agg(
        F.sort_array(F.collect_list(F.struct("rank", "count", item))).alias("_rows")
    )
    text = F.array_join(
        F.transform(
            "_rows",
            lambda r: F.format_string("No.%d count=%d\turl= %s", r["rank"], r["count"], r[item]),
        ),
        "\n",
    )
    return lines.select(window_col, F.size("_rows").cast("int").alias("entries"), text.alias("report"))


def top_n_from_runs(runs: DataFrame, item: str, n: int, slide: int, *, block_ends: int = 128) -> DataFrame:
    """Top ``n`` items per window end, from per-item runs of window ends.

    ``runs`` has ``item, first_end, last_end, count`` (epochs; every end
    from first to last, step ``slide``, has ``count``). Returns ``_end, rank,
    item, count`` with ``_end`` an epoch.

    Expanding every run to every window end costs (items x ends), though
    only a few items can rank in any window. Window ends are grouped into
    blocks of ``block_ends``. Per (item, block) the item's highest count in
    the block is known, and its lowest count when its runs cover every end
    of the block. The ``n``-th largest of those lowest counts is a floor
    under the ``n``-th best count at every end of the block; an item whose
    highest count is below that floor can never rank there, so only the
    remaining items are expanded. The result equals ranking the full
    expansion, ties included.
    """
    block_len = block_ends * slide
    first_block = F.col("first_end") - F.pmod("first_end", F.lit(block_len))
    last_block = F.col("last_end") - F.pmod("last_end", F.lit(block_len))
    pieces = runs.select(
        item,
        "count",
        "first_end",
        "last_end",
        F.explode(F.sequence(first_block, last_block, F.lit(block_len).cast("bigint"))).alias("_block"),
    ).select(
        item,
        "count",
        "_block",
        F.greatest(F.col("first_end"), F.col("_block")).alias("_lo"),
        F.least(F.col("last_end"), F.col("_block") + F.lit(block_len - slide)).alias("_hi"),
    )
    per_item = pieces.groupBy(item, "_block").agg(
        F.max("count").alias("_top"),
        F.min("count").alias("_low"),
        F.sum((F.col("_hi") - F.col("_lo")) / F.lit(slide) + 1).alias("_covered"),
    )
    floor_rank = Window.partitionBy("_block").orderBy(F.col("_floor").desc())
    floors = (
        per_item.select("_block", F.when(F.col("_covered") == block_ends, F.col("_low")).alias("_floor"))
        .where(F.col("_floor").isNotNull())
        .select("_block", "_floor", F.row_number().over(floor_rank).alias("_r"))
        .where(F.col("_r") == n)
        .select("_block", "_floor")
    )
    survivors = (
        per_item.join(floors, on="_block", how="left")
        .where(F.col("_floor").isNull() | (F.col("_top") >= F.col("_floor")))
        .select(item, "_block")
    )
    candidates = pieces.join(survivors, on=[item, "_block"]).select(
        item, "count", F.explode(F.sequence("_lo", "_hi", F.lit(slide).cast("bigint"))).alias("_end")
    )
    return top_n_per_window(candidates.select("_end", item, "count"), item, n, window_col="_end")


def top_n_sliding(runs: DataFrame, item: str, n: int, slide: int) -> DataFrame:
    """Top ``n`` items per sliding window end from count runs: ``_end, rank, item, count``.

    ``top_n_from_runs`` reads the runs twice, so they are materialized first.
    """
    return top_n_from_runs(materialize(runs), item, n, slide)
