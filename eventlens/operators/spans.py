"""The span fold shared by the login-burst and temperature detectors.

Each key's events are cut into runs that end at a stop event (a successful
login, a falling reading). Inside a run, hits (failures, rises) are walked in
time order: a hit opens a span ``[t, t + span]`` when the run has no span yet
or ``t`` is later than the previous span's end; later hits up to the end
belong to that span. A span is kept unless its run ends with a stop at or
before the span's end.

Each span start depends on the previous one, so this is neither a session
window nor a range frame. To keep every piece of work bounded however long a
run of hits lasts, the fold runs per block of event time (one hour):

1. hits are counted per second. With whole seconds the only state crossing
   a block boundary is the end of a span still open at the block start: one
   of ``span`` values, or none. Each (run, block) computes its exit (the
   open span's end after its hits) for every possible entry state;
2. a fold over each run's blocks (one small row per block) picks the actual
   entry state of every block from the previous block's exit;
3. each block folds its hits once, from its picked entry; hits that
   continue a span opened in the previous block are added to that span.

The result equals walking every run in one sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scans import materialize

NONE = -(2**62)
SPAN_T = "struct<start:bigint,end:bigint,last:bigint,cnt:bigint>"


def _fold_block(seq, entry, span: int):
    """Fold one block's sorted ``(sec, n)`` hits from the carried span end ``entry``."""

    def step(acc, x):
        joins = x["sec"] <= acc["end"]
        spans = acc["spans"]
        size = F.size(spans)
        carried = joins & (size == 0)
        grows = joins & (size > 0)
        last = F.try_element_at(spans, F.lit(-1))
        grown = F.struct(
            last["start"].alias("start"),
            last["end"].alias("end"),
            x["sec"].alias("last"),
            (last["cnt"] + x["n"]).alias("cnt"),
        )
        opened = F.struct(
            x["sec"].alias("start"),
            (x["sec"] + F.lit(span)).alias("end"),
            x["sec"].alias("last"),
            x["n"].alias("cnt"),
        )
        new_spans = (
            F.when(grows, F.concat(F.slice(spans, 1, size - 1), F.array(grown)))
            .when(carried, spans)
            .otherwise(F.concat(spans, F.array(opened)))
        )
        return F.struct(
            F.when(joins, acc["end"]).otherwise(x["sec"] + F.lit(span)).alias("end"),
            new_spans.alias("spans"),
            F.when(carried, x["sec"]).otherwise(acc["clast"]).alias("clast"),
            F.when(carried, acc["ccnt"] + x["n"]).otherwise(acc["ccnt"]).alias("ccnt"),
        )

    init = F.struct(
        entry.cast("bigint").alias("end"),
        F.array().cast(f"array<{SPAN_T}>").alias("spans"),
        F.lit(None).cast("bigint").alias("clast"),
        F.lit(0).cast("bigint").alias("ccnt"),
    )
    return F.aggregate(seq, init, step)


def fold_spans(
    hits: DataFrame,
    stops: DataFrame,
    keys: Sequence[str],
    span: int,
    *,
    min_hits: int = 1,
    block_s: int = 3600,
    with_run: bool = False,
) -> DataFrame:
    """Spans of each run, from per-second hit counts and run stop times.

    ``hits``: ``keys, run_id, sec, n`` -- one row per second with hits.
    ``stops``: ``keys, run_id, stop_s`` -- the time of the stop ending a run.
    Returns ``keys, start_s, end_s, last_s, hits`` for kept spans holding at
    least ``min_hits`` hits (and ``run_id`` when ``with_run`` is set).
    ``block_s`` must exceed ``span``.
    """
    if block_s <= span:
        raise ValueError("block_s must be longer than the span")
    run_keys = [*keys, "run_id"]
    blocks = materialize(
        hits.groupBy(*run_keys, (F.col("sec") - F.pmod("sec", F.lit(block_s))).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("sec", "n"))).alias("seq")
        )
    )
    # Exit of every block for every entry state: only the open span's end
    # matters, so this fold keeps one number.
    entries = F.array(F.lit(NONE).cast("bigint"), *[F.col("block") + F.lit(j) for j in range(span)])
    exits = blocks.select(
        *run_keys,
        "block",
        F.transform(
            entries,
            lambda e: F.aggregate(
                "seq", e, lambda end, x: F.when(x["sec"] <= end, end).otherwise(x["sec"] + F.lit(span))
            ),
        ).alias("exits"),
    )

    # Chain the blocks of each run: a block's entry is the previous block's
    # exit when that span is still open at the block start.
    def pick(acc, b):
        open_end = F.when(
            (acc["prev"] == b["block"] - F.lit(block_s)) & (acc["exit"] >= b["block"]), acc["exit"]
        )
        idx = F.coalesce(open_end - b["block"] + F.lit(1), F.lit(0)).cast("int")
        return F.struct(
            b["block"].alias("prev"),
            F.element_at(b["exits"], idx + 1).alias("exit"),
            F.concat(acc["picks"], F.array(F.struct(b["block"].alias("block"), idx.alias("idx"))))
            .alias("picks"),
        )

    chain_init = F.struct(
        F.lit(NONE).cast("bigint").alias("prev"),
        F.lit(NONE).cast("bigint").alias("exit"),
        F.array().cast("array<struct<block:bigint,idx:int>>").alias("picks"),
    )
    picks = (
        exits.select(*run_keys, F.struct("block", "exits").alias("b"))
        .groupBy(*run_keys)
        .agg(F.sort_array(F.collect_list("b")).alias("blocks"))
        .select(*run_keys, F.explode(F.aggregate("blocks", chain_init, pick)["picks"]).alias("p"))
        .select(*run_keys, F.col("p.block").alias("block"), F.col("p.idx").alias("idx"))
    )
    entry = F.when(F.col("idx") == 0, F.lit(NONE)).otherwise(F.col("block") + F.col("idx") - 1)
    chosen = blocks.join(picks, on=[*run_keys, "block"]).select(
        *run_keys, "block", _fold_block(F.col("seq"), entry, span).alias("f")
    )
    # Hits at the start of a block may continue the previous block's last span.
    by_run = Window.partitionBy(*run_keys).orderBy("block")
    linked = chosen.select(
        *run_keys,
        "block",
        F.col("f.spans").alias("spans"),
        F.lead("block").over(by_run).alias("_nb"),
        F.lead(F.col("f.ccnt")).over(by_run).alias("_nc"),
        F.lead(F.col("f.clast")).over(by_run).alias("_nl"),
    )
    exploded = linked.select(
        *run_keys, "block", "_nb", "_nc", "_nl", F.size("spans").alias("_n"), F.posexplode("spans").alias("_pos", "s")
    )
    continued = (
        (F.col("_pos") == F.col("_n") - 1)
        & (F.col("_nb") == F.col("block") + F.lit(block_s))
        & (F.coalesce(F.col("_nc"), F.lit(0)) > 0)
    )
    folded = exploded.select(
        *run_keys,
        F.col("s.start").alias("start_s"),
        F.col("s.end").alias("end_s"),
        F.when(continued, F.col("_nl")).otherwise(F.col("s.last")).alias("last_s"),
        (F.col("s.cnt") + F.when(continued, F.col("_nc")).otherwise(F.lit(0))).alias("hits"),
    ).where(F.col("hits") >= min_hits)
    kept = folded.join(stops, on=run_keys, how="left").where(
        F.col("stop_s").isNull() | (F.col("stop_s") > F.col("end_s"))
    )
    return kept.select(*(run_keys if with_run else keys), "start_s", "end_s", "last_s", "hits")
