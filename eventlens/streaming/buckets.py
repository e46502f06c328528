"""Stateful processors that keep many keys in one group.

Each access to state from Python takes a fixed time, whatever it carries. With
one group per key, a micro-batch that brings rows for most keys -- a stored feed
read at once, a stream that catches up -- spends nearly all its time there.
Here a group is a hash bucket of keys, so the number of accesses depends on the
number of buckets and the days that the rows span, not on the number of keys.
The rules themselves are those of ``eventlens.streaming.processors``.

This module imports only numpy, pandas and pyspark: it is shipped to Python workers by value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.streaming.processors import Event, OrderedProcessor

# Rows of a bucket held in memory before they are saved.
HELD = 100_000
DAY_S = 86_400


class OrderedBuckets(StatefulProcessor):
    """Apply an ``OrderedProcessor``'s rule to every key of a bucket.

    Input rows are ``k, known, t, f, r, kind, v``; those with ``known`` false only
    move the watermark. Rows wait in state by day, each save under a number of
    its own, so nothing is read back before the watermark has passed it. They
    are then applied in (event time, stored order). Keys whose state is not empty are kept in one
    list, and one timer per bucket wakes it for its next waiting row or deadline.
    """

    def __init__(self, rule: OrderedProcessor, key_type: str):
        self.rule, self.key_type = rule, key_type

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState(
            "waiting",
            "day LONG, save LONG",
            f"k ARRAY<{self.key_type}>, t ARRAY<LONG>, files ARRAY<STRING>, f ARRAY<LONG>, r ARRAY<LONG>, "
            "kind ARRAY<STRING>, v ARRAY<DOUBLE>",
        )
        self.keys = handle.getListState("keys", f"k {self.key_type}, {self.rule.STATE}")
        self.mark = handle.getValueState("mark", "due LONG, saves LONG")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        due, saves = self.mark.get() or (None, 0)
        first, held, days = None, 0, defaultdict(list)
        for piece in rows:
            piece = piece[piece["known"]]
            for row in zip(*(piece[name].tolist() for name in ("t", "f", "r", "k", "kind", "v"))):
                days[row[0] // DAY_S].append(row)
            if len(piece):
                first = min(int(piece["t"].min()), first if first is not None else 2**62)
            held += len(piece)
            if held >= HELD:
                saves = self._save(days, saves)
                held, days = 0, defaultdict(list)
        if first is None:
            return
        saves = self._save(days, saves)
        if due is None or first * 1000 < due:
            if due is not None:
                self.handle.deleteTimer(due)
            due = first * 1000
            self.handle.registerTimer(due)
        self.mark.update((due, saves))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        _, saves = self.mark.get()
        states = {k: st for k, *st in self.keys.get()}
        by_day = defaultdict(list)
        for day, save in list(self.waiting.keys()):
            by_day[day].append(save)
        due = None
        for day in sorted(by_day):
            if day * DAY_S * 1000 >= watermark:
                due = day * DAY_S * 1000
                break
            rows = []
            for save in by_day[day]:
                rows += self._saved(day, save)
                self.waiting.removeKey((day, save))
            rows.sort(key=lambda row: row[:3])
            out, passed = [], 0
            for t, _, _, k, kind, v in rows:
                if t * 1000 >= watermark:
                    break
                passed += 1
                st = states.get(k)
                if st is None:
                    st = states[k] = self.rule.initial()
                self.rule.step((k,), st, Event(t, kind, v), out)
            yield from self._found(out)
            if passed < len(rows):
                saves = self._save({day: rows[passed:]}, saves)
                due = rows[passed][0] * 1000
                break
        out, left = [], []
        for k, st in states.items():
            self.rule.on_watermark((k,), st, watermark, out)
            if not self.rule.empty(st):
                left.append((k, *st))
                at = self.rule.deadline(st)
                due = at if due is None else due if at is None else min(due, at)
        yield from self._found(out)
        if left:
            self.keys.put(left)
        else:
            self.keys.clear()
        if due is not None:
            self.handle.registerTimer(due)
        self.mark.update((due, saves))

    def _save(self, days: dict[int, list[tuple]], saves: int) -> int:
        for day, rows in days.items():
            t, f, r, k, kind, v = map(list, zip(*rows))
            # Paths are long and few.
            files = {name: i for i, name in enumerate(dict.fromkeys(f))}
            self.waiting.updateValue((day, saves), (k, t, list(files), [files[name] for name in f], r, kind, v))
        return saves + 1

    def _saved(self, day: int, save: int) -> Iterator[tuple]:
        k, t, files, f, r, kind, v = self.waiting.getValue((day, save))
        return zip(t, (files[i] for i in f), r, k, kind, v)

    def _found(self, out: list[tuple]) -> Iterator[pd.DataFrame]:
        if out:
            yield pd.DataFrame(out, columns=list(self.rule.OUTPUT), dtype=object)

    def close(self) -> None:
        pass

class ClickCapBuckets(StatefulProcessor):
    """The rule of ``ClickCap`` for all (user, ad) pairs of a bucket and day.

    Clicks come in pieces. Of each pair at most ``cap + 1`` clicks are held, the
    earliest ones by (time, stored order); the others are dropped as they pass.
    The pairs' counts are forgotten at the end of the day.
    """

    PAIR = ["user_id", "advert_id"]

    def __init__(self, cap: int = 100, offset_s: int = 8 * 3600):
        self.cap, self.offset_s = cap, offset_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getValueState("counts", "user_id ARRAY<LONG>, advert_id ARRAY<LONG>, n ARRAY<LONG>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        day = key[1]
        known = self.counts.get()
        before = pd.DataFrame(dict(zip([*self.PAIR, "before"], known or ([], [], []))), dtype="int64")
        held, fresh, totals = None, [], before.rename(columns={"before": "n"})
        for piece in rows:
            fresh.append(piece)
            # Sorting is left until as many clicks came as are held, so that it stays in proportion.
            if sum(map(len, fresh)) >= max(HELD, 0 if held is None else len(held)):
                held, totals, dropped = self._rank(held, fresh, before, totals)
                fresh = []
                yield from self._tagged(dropped, day, "dropped")
        held, totals, dropped = self._rank(held, fresh, before, totals)
        yield from self._tagged(dropped, day, "dropped")
        yield from self._tagged(held[held["place"] < self.cap], day, "passed")
        yield from self._tagged(held[held["place"] == self.cap], day, "blacklisted")
        if known is None:
            self.handle.registerTimer(self._day_end(day) * 1000)
        self.counts.update(tuple(totals[name].tolist() for name in [*self.PAIR, "n"]))

    def _rank(self, held, fresh: list, before: pd.DataFrame, totals: pd.DataFrame):
        """Clicks that may still pass, the pairs' counts, and clicks that are over the cap whatever follows."""
        if fresh:
            new = pd.concat(fresh)
            counted = new.groupby(self.PAIR, as_index=False).size().rename(columns={"size": "n"})
            totals = pd.concat([totals, counted]).groupby(self.PAIR, as_index=False)["n"].sum()
            new = new.merge(before, on=self.PAIR, how="left") if len(before) else new.assign(before=0)
            held = new if held is None else pd.concat([held, new])
        held = held.sort_values([*self.PAIR, "epoch_s", "f", "r"])
        held["place"] = held.groupby(self.PAIR).cumcount() + held["before"].fillna(0).astype("int64")
        over = held["place"] > self.cap
        return held[~over], totals, held[over]

    def _tagged(self, clicks: pd.DataFrame, day: date, tag: str) -> Iterator[pd.DataFrame]:
        if len(clicks):
            yield clicks[[*self.PAIR, "epoch_s", "province"]].assign(day=day, tag=tag)[
                [*self.PAIR, "day", "epoch_s", "province", "tag"]
            ]

    def _day_end(self, day: date) -> int:
        return ((day - date(1970, 1, 1)).days + 1) * 86400 - self.offset_s

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.counts.clear()
        yield from ()

    def close(self) -> None:
        pass
