"""Streaming sliding-window counts from pane counts kept in state.

Spark's own sliding ``window`` copies each event into every window it falls
in: 17,280 copies for a day sliding by 5 s. Here each event is counted once,
in its pane (one slide long). A ``transformWithStateInPandas`` processor
keeps the pane counts of the last window length and, once the watermark
passes a window end, derives that window's count from the panes with
vectorised arithmetic and emits it exactly once, as runs of window ends
with one count that Spark expands on the JVM side.

State is grouped by a hash bucket of the key rather than by the key itself,
so a job with millions of URLs makes a bounded number of state calls per
batch, and a handful of keys still spread over the buckets. Every key of a
bucket shares the bucket's watermark, so one "emitted up to" marker per
bucket suffices. All rows of a window end are emitted in the same
micro-batch: the first whose watermark reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Key buckets of the state; fixed for the life of a checkpoint, since it
# decides which state group a key's panes live in.
DEFAULT_BUCKETS = 256

# Each entry holds many panes, as every entry costs its own write. Keys are few, so they are numbered.
PANES = "names ARRAY<STRING>, key ARRAY<LONG>, pane ARRAY<LONG>, n ARRAY<LONG>"
PANES_IN_ENTRY = 50_000
MARK = "emitted LONG, timer LONG"
OUTPUT = "key STRING, first_end LONG, last_end LONG, count LONG"


def window_runs(panes: pd.DataFrame, size: int, slide: int, lo: int, hi: int) -> pd.DataFrame:
    """Runs of window ends in ``[lo, hi]`` with one count: ``key, first_end, last_end, count``.

    ``panes`` has ``key, pane, n`` (pane = end of the pane). A pane adds
    ``n`` to the ends ``pane .. pane + size - slide``.
    """
    if panes.empty or hi < lo:
        return pd.DataFrame({"key": [], "first_end": [], "last_end": [], "count": []}).astype(
            {"key": object, "first_end": "int64", "last_end": "int64", "count": "int64"}
        )
    codes, names = pd.factorize(panes["key"])
    pane, n = (panes[name].to_numpy(dtype="int64") for name in ("pane", "n"))
    key, at, change = np.tile(codes, 2), np.concatenate([pane, pane + size]), np.concatenate([n, -n])
    order = np.lexsort((at, key))
    key, at, change = key[order], at[order], change[order]
    new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (at[1:] != at[:-1])])
    key, at, change = key[new], at[new], np.add.reduceat(change, new)
    key, at, change = (values[change != 0] for values in (key, at, change))
    # The changes of a key add up to 0, so one running sum serves all keys.
    count = np.cumsum(change)
    first = np.maximum(at, lo)
    last = np.minimum(np.r_[at[1:], 0] - slide, hi)
    keep = (count > 0) & (last >= first)
    return pd.DataFrame(
        {
            "key": np.asarray(names, dtype=object)[key[keep]],
            "first_end": first[keep],
            "last_end": last[keep],
            "count": count[keep],
        }
    )


def _summed(panes: pd.DataFrame) -> pd.DataFrame:
    return panes.groupby(["key", "pane"], as_index=False, sort=False)["n"].sum()


class PaneWindowCounter(StatefulProcessor):
    """Per bucket: pane counts in list state, emitted window ends in value state.

    Input rows: ``bucket, key, t, counted`` with ``t`` the event time in the
    job's unit (the watermark is converted with ``unit_ms``). Rows with
    ``counted`` false only move the watermark.
    """

    def __init__(self, size: int, slide: int, unit_ms: int):
        self.size, self.slide, self.unit_ms = size, slide, unit_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.panes = handle.getListState("panes", PANES)
        self.mark = handle.getValueState("mark", MARK)

    def _load(self) -> pd.DataFrame:
        entries = self.panes.get() if self.panes.exists() else ()
        panes = [
            pd.DataFrame({"key": np.array(names, dtype=object)[key], "pane": pane, "n": n}) for names, key, pane, n in entries
        ]
        return pd.concat(panes, ignore_index=True) if panes else pd.DataFrame({"key": [], "pane": [], "n": []}).astype(
            {"key": object, "pane": "int64", "n": "int64"}
        )

    def _entries(self, panes: pd.DataFrame) -> Iterator[tuple]:
        for start in range(0, len(panes), PANES_IN_ENTRY):
            part = panes.iloc[start : start + PANES_IN_ENTRY]
            key, names = pd.factorize(part["key"])
            yield list(names), key.tolist(), part["pane"].tolist(), part["n"].tolist()

    def _flush(self, panes: pd.DataFrame, watermark_ms: int) -> Iterator[pd.DataFrame]:
        emitted, timer = self.mark.get() if self.mark.exists() else (None, None)
        wm = watermark_ms // self.unit_ms if watermark_ms >= 0 else -1
        hi = wm - wm % self.slide  # largest window end at or below the watermark
        lo = -(2**62) if emitted is None else emitted + self.slide
        # Runs of equal counts; Spark expands them to one row per window.
        out = window_runs(panes, self.size, self.slide, lo, hi)
        if len(out):
            yield out
        if emitted is None or hi > emitted:
            emitted = hi
        panes = panes[panes["pane"] + self.size - self.slide > emitted]
        self.panes.clear()
        if len(panes):
            self.panes.put(list(self._entries(panes)))
        if timer is not None:
            self.handle.deleteTimer(timer)
            timer = None
        if len(panes):
            due = max(int(panes["pane"].min()), emitted + self.slide)
            timer = due * self.unit_ms - 1  # fires once the watermark reaches ``due``
            self.handle.registerTimer(timer)
        self.mark.update((emitted, timer))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        panes, fresh = self._load(), []
        # Piece by piece, so memory holds pane counts and not all rows of a busy key.
        for piece in rows:
            counted = piece[piece["counted"]]
            if len(counted):
                t = counted["t"].astype("int64")
                fresh.append(_summed(pd.DataFrame({"key": counted["key"], "pane": t - t % self.slide + self.slide, "n": 1})))
            # Adding up is left until as many panes came as are known, so that it stays in proportion.
            if sum(map(len, fresh)) > len(panes):
                panes, fresh = _summed(pd.concat([panes, *fresh])), []
        if fresh:
            panes = _summed(pd.concat([panes, *fresh]))
        yield from self._flush(panes, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.mark.exists():
            emitted, _ = self.mark.get()
            self.mark.update((emitted, None))
        yield from self._flush(self._load(), timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def stream_count_runs(
    events: DataFrame,
    key: Column,
    t: Column,
    counted: Column,
    *,
    event_time: str,
    size: int,
    slide: int,
    unit_ms: int,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Runs of window ends with one count, ``key, first_end, last_end, count``, for a watermarked stream.

    ``event_time`` is the watermarked timestamp column; it is kept so that
    rows behind the watermark are dropped (and reported) before counting.
    All runs of a micro-batch cover the same window ends: those it closes.
    """
    keyed = events.select(
        F.pmod(F.hash(key), F.lit(buckets)).alias("bucket"),
        key.cast("string").alias("key"),
        t.cast("long").alias("t"),
        F.coalesce(counted, F.lit(False)).alias("counted"),
        F.col(event_time),
    )
    return keyed.groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=PaneWindowCounter(size, slide, unit_ms),
        outputStructType=OUTPUT,
        outputMode="Append",
        timeMode="EventTime",
    )


def stream_sliding_counts(events: DataFrame, key: Column, t: Column, counted: Column, *, slide: int, **options) -> DataFrame:
    """``key, window_end, count`` (``window_end`` in the time unit): the runs of ``stream_count_runs``, one row per window."""
    return stream_count_runs(events, key, t, counted, slide=slide, **options).select(
        "key", F.explode(F.sequence("first_end", "last_end", F.lit(slide).cast("bigint"))).alias("window_end"), "count"
    )


def key_struct_json(cols: Sequence[str]) -> Column:
    """Several key columns as one JSON text key (NULL fields omitted)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
