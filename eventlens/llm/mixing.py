"""Mix documents of several sources to target shares, as weighted fair queueing.

Each source is a queue of its documents in random order. A document's virtual
finish time is the number of words its source has served up to its end, divided
by the source's target. Sorting all documents by that time interleaves the
sources in proportion to their targets at every point of the mix. All queues
reach their target at time 1, and there the mix has used its whole budget and
is cut.

Running totals are taken in two steps, over equal slices of the random order
and inside each slice, so one source may hold most of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import stored
from eventlens.llm.text import unused

# Slices of each source's random order. A slice is sorted by one task.
SLICES = 4096


def count_words(text: str = "text") -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(documents: DataFrame, weights: list[float], *, source: str = "source") -> DataFrame:
    """``source`` and ``weight``: the sources in code-point order, NULL last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    return documents.select(source).distinct().withColumn("weight", turn).withColumnRenamed(source, "source")


def source_targets(sizes: DataFrame, budget_share: float, most_passes: int) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``weight`` and ``source_size``.

    The budget is ``budget_share`` of all words, shared out by weight. No
    target exceeds ``most_passes`` times its source; what is left over goes to
    the other sources by weight, until none is above.
    """
    # Sources reach their limit in the order of limit per weight. Up to the
    # level where the budget is used up, each gets its weight times the level.
    limit = most_passes * F.col("source_size")
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    left = budget_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (
        sizes.withColumn("limit", limit)
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("open", F.col("level") <= F.col("limit") / F.col("weight"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .withColumn("target", F.coalesce(F.least(F.col("limit"), F.col("weight") * F.col("level")), F.col("limit")).cast("double"))
        .drop("limit", "level", "open")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: str = "size",
    doc_id: str = "doc_id",
    source: str = "source",
    budget_share: float = 1.5,
    most_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with ``source_size``, ``target``, ``taken`` and ``turns``.

    ``size`` names the column with each document's words. ``weights`` has a
    row of ``source`` and a positive ``weight`` for every source, NULL
    included. ``source_size`` and ``target`` are the words of the document's
    source and how many of them the mix wants. ``taken`` is how many words of
    the document the mix takes, repeats counted, and ``turns`` lists each time
    it is read: its virtual ``finish`` time and the ``words`` read then. A
    document that is being read when the budget ends is cut there.

    The order is drawn from ids and ``seed`` alone, so reruns agree. Rows that
    agree in id, source and size are read together. A document without words
    is never taken, nor is a source in which no document has any. Columns named like the added ones are replaced.
    """
    key = unused(documents, "key")
    rows = documents.drop("source_size", "target", "taken", "turns").withColumn(
        key, F.struct(F.col(doc_id), F.col(source), F.col(size))
    )
    units = stored(
        rows.groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("key", F.col(f"key.{source}").alias("source"), "copies", (F.col(f"key.{size}") * F.col("copies")).alias("words")),
        "mixing_units",
    )
    sizes = units.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = stored(
        source_targets(
            sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).drop(weights["source"]),
            budget_share,
            most_passes,
        ),
        "mixing_targets",
    )

    turns = units.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1)))).withColumn(
        "draw", F.xxhash64(F.lit(seed), "turn", f"key.{doc_id}")
    )
    turns = turns.withColumn("slice", F.pmod(F.shiftrightunsigned("draw", 20), F.lit(SLICES)))
    queue = ["source", "turn", "slice"]
    slices = turns.groupBy(*queue).agg(F.sum("words").alias("slice_words"))
    running = Window.partitionBy("source").orderBy("turn", "slice")
    slices = slices.select(
        *(F.col(c).alias(f"at_{c}") for c in queue), (F.sum("slice_words").over(running) - F.col("slice_words")).alias("earlier")
    )
    inside = Window.partitionBy(*queue).orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, -1)
    served = (
        turns.withColumn("start", F.coalesce(F.sum("words").over(inside), F.lit(0)))
        .join(slices, [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in queue])
        .join(targets.select(F.col("source").alias("of"), "source_size", "target"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("start", F.col("start") + F.col("earlier"))
    )
    words = F.greatest(F.lit(0), F.least(F.col("words"), F.round("target").cast("long") - F.col("start")))
    plan = (
        served.withColumn("read", F.floor(words / F.col("copies")).cast("long"))
        .withColumn("finish", F.try_divide(F.col("start") + F.col("words"), F.col("target")))
        .groupBy("key")
        .agg(
            F.first("source_size").alias("source_size"),
            F.first("target").alias("target"),
            F.sum("read").alias("taken"),
            F.sort_array(F.collect_list(F.when(F.col("read") > 0, F.struct("finish", F.col("read").alias("words"))))).alias("turns"),
        )
        .withColumnRenamed("key", "of")
    )
    return rows.join(plan, F.col(key).eqNullSafe(F.col("of"))).drop(key, "of")


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document of ``mix_sources`` is read, sorted by virtual finish time over all partitions."""
    turn = unused(mixed, "turn")
    return (
        mixed.withColumn(turn, F.explode("turns"))
        .repartitionByRange(F.col(turn)["finish"])
        .sortWithinPartitions(F.col(turn)["finish"])
        .drop(turn)
    )
