"""Ordered per-key scans that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to
one task. When a single user, sensor or order holds a large share of the
data, that task decides the run time of the whole job. The scans here split
such hot keys' timelines into buckets (by default one minute of event time):

1. rows are counted per key; all keys above ``hot_rows`` rows are split. Spark
   joins the list of them by its measured size, so it may grow with the data;
2. the scan runs inside each (key, bucket), in parallel;
3. each bucket of a hot key is reduced to a one-row summary (its total, or
   its last rows), and a window over a key's summaries carries the state
   across buckets -- at most one summary per bucket of the key's time span,
   however many rows it holds;
4. the carried state is joined back to the rows of the bucket.

The result equals the single-window scan exactly, whatever is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}

# Default of the ``hot_rows`` parameter: keys with more rows are split into time buckets.
HOT_ROWS = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into ``spark.checkpoint.dir`` and read it from there.

    A bucketed scan reads its input twice (rows and per-bucket summaries),
    and a chain of scans would multiply those reads down to the source.
    Detectors therefore checkpoint the narrow result of each scan before the
    next one; the checkpoint lives on shared storage, so a lost executor
    does not send the work back to the source either.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def _combine(how: str, inner: Column, carried: Column) -> Column:
    if how == "sum":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0))
    if how == "min":
        return F.least(inner, carried)
    return F.greatest(inner, carried)


def _with_buckets(df: DataFrame, keys: Sequence[str], bucket: Column, hot_rows: int | None) -> DataFrame:
    """Add ``_bkt``: ``bucket`` for the rows of hot keys, NULL (one bucket) for every other key.

    ``hot_rows`` None means ``HOT_ROWS``; 0 splits every key.
    """
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    if hot_rows == 0 or not keys:
        return df.withColumn("_bkt", bucket)
    hot = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_rows)
        .select(*keys, F.lit(True).alias("_hot"))
    )
    marked = df.join(hot, on=list(keys), how="left")
    return marked.withColumn("_bkt", F.when(F.col("_hot"), bucket)).drop("_hot")


def _ordering(order: Sequence[str], reverse: bool) -> list[Column]:
    return [F.col(c).desc() if reverse else F.col(c).asc() for c in order]


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join rows with their (key, bucket) summary.

    A plain equi-join on the columns the rows are already partitioned by, so
    only the small summary side moves. Rows of unsplit keys (NULL bucket)
    and first buckets find no summary and carry nothing. Keys must not be
    NULL (callers drop such rows first).
    """
    return df.join(summary, on=[*keys, "_bkt"], how="left")


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    out: str,
    *,
    how: str = "sum",
    bucket: Column | None = None,
    reverse: bool = False,
    inclusive: bool = True,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``out``: the running ``how`` (sum, min or max) of ``value`` per key.

    Rows are taken in ``order`` (or its reverse); ``inclusive`` decides
    whether a row's own value is part of its result. ``bucket`` must be
    monotone in ``order`` (default: the first order column, which callers make
    an event-time column in seconds, in one-minute buckets). ``keys`` must
    not be NULL. Only keys with more than ``hot_rows`` rows (default
    ``HOT_ROWS``; 0 splits every key) are split into buckets.
    """
    fn = _AGG[how]
    value = F.col(value) if isinstance(value, str) else value
    if bucket is None:
        first = F.col(order[0])
        bucket = first - F.pmod(first, F.lit(60))
    df = _with_buckets(df, keys, bucket, hot_rows).withColumn("_val", value)
    ords = _ordering(order, reverse)
    frame_end = Window.currentRow if inclusive else -1
    inner_w = Window.partitionBy(*keys, "_bkt").orderBy(*ords).rowsBetween(Window.unboundedPreceding, frame_end)
    df = df.withColumn("_inner", fn("_val").over(inner_w))
    totals = df.where(F.col("_bkt").isNotNull()).groupBy(*keys, "_bkt").agg(fn("_val").alias("_tot"))
    bucket_order = F.col("_bkt").desc() if reverse else F.col("_bkt").asc()
    carry_w = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_bkt", fn("_tot").over(carry_w).alias("_carry"))
    joined = _join_summary(df, carried, keys)
    return joined.withColumn(out, _combine(how, F.col("_inner"), F.col("_carry"))).drop(
        "_bkt", "_val", "_inner", "_carry"
    )


def previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    out: str,
    *,
    k: int = 1,
    bucket: Column | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``out``: the up to ``k`` rows before each row of its key, oldest first.

    ``out`` is an array of structs of ``cols``; it is shorter than ``k`` only
    at the start of a key. ``keys`` must not be NULL; only keys with more
    than ``hot_rows`` rows are split into buckets. For ``k = 1`` a bucket's
    last row is a ``max_by`` aggregate, combined map-side.
    """
    if bucket is None:
        first = F.col(order[0])
        bucket = first - F.pmod(first, F.lit(60))
    df = _with_buckets(df, keys, bucket, hot_rows)
    row = F.struct(*[F.col(c) for c in cols])
    asc = Window.partitionBy(*keys, "_bkt").orderBy(*_ordering(order, False))
    desc = Window.partitionBy(*keys, "_bkt").orderBy(*_ordering(order, True))
    # Inside the bucket: plain offsets, oldest first, missing ones dropped.
    inner = F.filter(F.array(*[F.lag(row, j).over(asc) for j in range(k, 0, -1)]), lambda x: x.isNotNull())
    df = df.withColumn("_inner", inner).withColumn("_pos", F.row_number().over(asc))
    split = df.where(F.col("_bkt").isNotNull())
    if k == 1:
        position = F.struct(*[F.col(c) for c in order])
        tails = split.groupBy(*keys, "_bkt").agg(F.array(F.max_by(row, position)).alias("_tail"))
    else:
        tails = (
            split.withColumn("_rk", F.row_number().over(desc))
            .where(F.col("_rk") <= k)
            .groupBy(*keys, "_bkt")
            .agg(F.collect_list(F.struct((-F.col("_rk")).alias("o"), row.alias("v"))).alias("_tail"))
            .withColumn("_tail", F.transform(F.sort_array("_tail"), lambda x: x["v"]))
        )
    carry_w = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(-k, -1)
    carried = tails.select(*keys, "_bkt", F.flatten(F.collect_list("_tail").over(carry_w)).alias("_carry"))
    joined = _join_summary(df, carried, keys)
    # Only the first k rows of a bucket reach back into earlier buckets.
    both = F.concat(F.coalesce(F.col("_carry"), F.array().cast(joined.schema["_inner"].dataType)), F.col("_inner"))
    merged = F.slice(both, F.greatest(F.lit(1), F.size(both) - k + 1), k)
    return joined.withColumn(out, F.when(F.col("_pos") > k, F.col("_inner")).otherwise(merged)).drop(
        "_bkt", "_inner", "_pos", "_carry"
    )
