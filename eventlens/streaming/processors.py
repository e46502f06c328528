"""Stateful processors of the streaming detectors.

State is Spark's own, per key: a user, a sensor, an order. Rows of a key may
arrive out of order, within the watermark delay, and spread over micro-batches.
``OrderedProcessor`` keeps them in state until the watermark has
passed their second -- no on-time row can then still come before them -- and
applies them in (event time, stored order), with the detector's own deadlines
interleaved. One timer per key wakes it for its next waiting row or deadline,
so a micro-batch touches only keys with new rows or with something due.
Each access to state has its cost, so a key's few waiting rows lie in one value
with the rest of its state; only those of a busy key are spread over a map, by minute.

Event times are whole epoch seconds; the watermark is in milliseconds.
This module imports only pyspark: it is shipped to Python workers by value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from heapq import heappush, heappushpop
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

MINUTE = "minute LONG"
WAITING = "events ARRAY<STRUCT<t: LONG, f: STRING, r: LONG, kind: STRING, v: DOUBLE>>"
# Rows of a key taken from a batch at once.
PIECE = 10_000
# Waiting rows of a key that are kept in one value.
FEW = 1_000


class Event(NamedTuple):
    """A row as the detectors see it: its second, kind and value."""

    t: int
    kind: str | None
    v: float | None


class OrderedProcessor(StatefulProcessor):
    """Let rows wait in state, then run ``step`` on them in order behind the watermark.

    Rows are ``t, f, r, kind, v`` (time in s, stored order, payload). Subclasses
    define ``STATE`` (the columns of a key's state) and ``OUTPUT`` column names,
    ``initial()``, ``step(key, st, ev, out)``, ``on_watermark(key, st, wm_ms, out)``,
    ``deadline(st)`` (ms, or None) and ``empty(st)``; ``st`` is the list of the
    state's values, ``key`` a one-element tuple. ``on_watermark`` must act only
    once the watermark is past ``deadline``.
    """

    STATE = ""
    OUTPUT: tuple[str, ...] = ()

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", MINUTE, WAITING)
        self.state = handle.getValueState("state", f"due LONG, spread BOOLEAN, {WAITING}, {self.STATE}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is None:
            return
        due, spread, few, *st = self.state.get() or (None, False, [], *self.initial())
        few = _plain(few)
        first = None
        while piece := list(islice(rows, PIECE)):
            few += [(row.t, row.f, row.r, row.kind, row.v) for row in piece]
            first = min(row.t for row in piece) if first is None else min(first, *(row.t for row in piece))
            if spread or len(few) > FEW:
                self._spread(few, empty=not spread)
                spread, few = True, []
        if first is None:
            return
        if due is None or first * 1000 < due:
            if due is not None:
                self.handle.deleteTimer(due)
            due = first * 1000
            self.handle.registerTimer(due)
        self.state.update((due, spread, few, *st))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        _, spread, few, *st = self.state.get()
        left = None
        for minute in sorted(minute for (minute,) in self.waiting.keys()) if spread else ():
            if minute * 60_000 >= watermark:
                left = minute * 60_000
                break
            out, later = self._passed(key, st, self._waiting(minute), watermark)
            yield from self._rows(out)
            if later:
                self.waiting.updateValue((minute,), (later,))
                left = later[0][0] * 1000
                break
            self.waiting.removeKey((minute,))
        spread = left is not None
        out, few = self._passed(key, st, _plain(few), watermark)
        if few:
            left = few[0][0] * 1000
        self.on_watermark(key, st, watermark, out)
        yield from self._rows(out)
        due = min((at for at in (left, None if self.empty(st) else self.deadline(st)) if at is not None), default=None)
        if left is None and self.empty(st):
            self.state.clear()
            return
        if due is not None:
            self.handle.registerTimer(due)
        self.state.update((due if due is not None else NEVER, spread, few, *st))

    def _passed(self, key, st: list, events: list[tuple], watermark: int) -> tuple[list[tuple], list[tuple]]:
        """Apply the events behind the watermark: what was found, and the events that still wait."""
        events.sort(key=lambda event: event[:3])
        later = [event for event in events if event[0] * 1000 >= watermark]
        out: list[tuple] = []
        for t, _, _, kind, v in events[: len(events) - len(later)]:
            self.step(key, st, Event(t, kind, v), out)
        return out, later

    def _spread(self, events: list[tuple], *, empty: bool) -> None:
        """Add events to the map, which may be known to be empty."""
        minutes = defaultdict(list)
        for event in events:
            minutes[event[0] // 60].append(event)
        for minute, new in minutes.items():
            self.waiting.updateValue((minute,), (new if empty else [*self._waiting(minute), *new],))

    def _waiting(self, minute: int) -> list[tuple]:
        stored = self.waiting.getValue((minute,))
        return _plain(stored[0]) if stored else []

    def _rows(self, found: list[tuple]) -> Iterator[Row]:
        return (Row(**dict(zip(self.OUTPUT, values))) for values in found)

    def close(self) -> None:
        pass


def _plain(events) -> list[tuple]:
    """Nested rows can be read from state but not written back, plain tuples can."""
    return [tuple(event) for event in events]


# Due time of a key that waits for nothing but new rows.
NEVER = 2**62


class FailPairs(OrderedProcessor):
    """Alert when a failure follows a failure of the same user under ``gap_s``.

    A user's last attempt is kept only while a later attempt could still
    pair with it: once the watermark is ``gap_s`` past it, it is dropped.
    """

    STATE = "failed BOOLEAN, last_s LONG"
    OUTPUT = ("user_id", "first_s", "last_s")

    def __init__(self, gap_s: int = 2):
        self.gap_s = gap_s

    def initial(self):
        return [False, None]

    def step(self, key, st, ev, out):
        fail = ev.kind == "fail"
        if fail and st[0] and ev.t - st[1] < self.gap_s:
            out.append((key[0], st[1], int(ev.t)))
        st[0], st[1] = fail, int(ev.t)

    def on_watermark(self, key, st, wm_ms, out):
        if st[1] is not None and (st[1] + self.gap_s) * 1000 <= wm_ms:
            st[0], st[1] = False, None

    def deadline(self, st):
        return None if st[1] is None else (st[1] + self.gap_s) * 1000 - 1

    def empty(self, st):
        return st[1] is None


class SpanFold(OrderedProcessor):
    """Spans opened by hits, cancelled by a stop at or before their end.

    ``kind`` is ``hit``, ``stop`` or anything else; subclasses may derive
    it from the value (``classify``). A span is final once an event after
    its end is applied or the watermark passes its end. ``value`` is the
    previous reading of detectors that compare readings.
    """

    STATE = "value DOUBLE, start_s LONG, end_s LONG, last_s LONG, hits LONG"

    def __init__(self, span_s: int, min_hits: int):
        self.span_s, self.min_hits = span_s, min_hits

    def initial(self):
        return [None, None, None, None, 0]

    def classify(self, st, ev) -> str:
        return ev.kind

    def emit(self, key, st, out):
        raise NotImplementedError

    def _close(self, key, st, out, keep: bool):
        if keep and st[4] >= self.min_hits:
            self.emit(key, st, out)
        st[1] = st[2] = st[3] = None
        st[4] = 0

    def step(self, key, st, ev, out):
        kind = self.classify(st, ev)
        t = int(ev.t)
        if st[1] is not None and st[2] < t:
            self._close(key, st, out, keep=True)
        if kind == "stop" and st[1] is not None:
            self._close(key, st, out, keep=False)
        elif kind == "hit":
            if st[1] is not None:
                st[3], st[4] = t, st[4] + 1
            else:
                st[1], st[2], st[3], st[4] = t, t + self.span_s, t, 1

    def on_watermark(self, key, st, wm_ms, out):
        if st[1] is not None and st[2] * 1000 < wm_ms:
            self._close(key, st, out, keep=True)

    def deadline(self, st):
        return None if st[1] is None else st[2] * 1000

    def empty(self, st):
        return st[0] is None and st[1] is None


class FailBursts(SpanFold):
    """At least ``min_hits`` failures within ``span_s`` of a burst's first."""

    OUTPUT = ("user_id", "first_s", "last_s", "fail_count")

    def classify(self, st, ev):
        return "hit" if ev.kind == "fail" else "stop"

    def emit(self, key, st, out):
        out.append((key[0], st[1], st[3], st[4]))


class TemperatureRises(SpanFold):
    """A rise opens a hold of ``span_s``; a fall within it cancels the alert."""

    OUTPUT = ("sensor_id", "rise_s", "alert_s")

    def classify(self, st, ev):
        prev, value = st[0], float(ev.v)
        st[0] = value
        if prev is None:
            return "none"
        return "hit" if value > prev else "stop" if value < prev else "none"

    def emit(self, key, st, out):
        out.append((key[0], st[1], st[2]))


class CreateThenPay(OrderedProcessor):
    """Each create with the first later pay; a timeout once the deadline passes."""

    STATE = "creates ARRAY<BIGINT>"
    OUTPUT = ("order_id", "status", "create_s", "pay_s", "deadline_s")

    def __init__(self, timeout_s: int = 900):
        self.timeout_s = timeout_s

    def initial(self):
        return [[]]

    def _expire(self, key, st, now_s, out, inclusive_ms=None):
        keep = []
        for c in st[0]:
            d = c + self.timeout_s
            done = d <= now_s if inclusive_ms is None else d * 1000 <= inclusive_ms
            if done:
                out.append((key[0], "timeout", c, None, d))
            else:
                keep.append(c)
        st[0] = keep

    def step(self, key, st, ev, out):
        t = int(ev.t)
        self._expire(key, st, t, out)
        if ev.kind == "create":
            st[0] = list(st[0]) + [t]
        elif ev.kind == "pay":
            for c in st[0]:
                out.append((key[0], "paid", c, t, c + self.timeout_s))
            st[0] = []

    def on_watermark(self, key, st, wm_ms, out):
        self._expire(key, st, None, out, inclusive_ms=wm_ms)

    def deadline(self, st):
        return min(st[0]) * 1000 + self.timeout_s * 1000 - 1 if st[0] else None

    def empty(self, st):
        return not st[0]


class Reconcile(OrderedProcessor):
    """Earliest create and pay of an order, reconciled with a finite grace."""

    STATE = "create_s LONG, pay_s LONG, create_told BOOLEAN, pay_told BOOLEAN, forget LONG"
    OUTPUT = ("order_id", "status", "create_s", "pay_s")

    def __init__(self, timeout_s: int = 900, grace_s: int = 3600):
        self.timeout_s, self.grace_s = timeout_s, grace_s

    def initial(self):
        return [None, None, False, False, None]

    def _decide(self, key, st, out):
        c, p = st[0], st[1]
        if c is not None and p is not None and not (st[2] and st[3]):
            if not st[2] and not st[3] and c - self.grace_s <= p <= c + self.timeout_s + self.grace_s:
                status = "paid" if p < c + self.timeout_s else "paid_late"
                out.append((key[0], status, c, p))
            else:
                if not st[2]:
                    out.append((key[0], "timeout", c, None))
                if not st[3]:
                    out.append((key[0], "pay_without_create", None, p))
            st[2] = st[3] = True

    def step(self, key, st, ev, out):
        t = int(ev.t)
        if ev.kind == "create" and st[0] is None:
            st[0] = t
        elif ev.kind == "pay" and st[1] is None:
            st[1] = t
        else:
            return
        self._decide(key, st, out)
        last = max(v for v in (st[0], st[1]) if v is not None)
        st[4] = (last + self.timeout_s + self.grace_s) * 1000

    def on_watermark(self, key, st, wm_ms, out):
        c, p = st[0], st[1]
        if c is not None and p is None and not st[2] and (c + self.timeout_s + self.grace_s) * 1000 < wm_ms:
            out.append((key[0], "timeout", c, None))
            st[2] = True
        if p is not None and c is None and not st[3] and (p + self.grace_s) * 1000 < wm_ms:
            out.append((key[0], "pay_without_create", None, p))
            st[3] = True
        if st[4] is not None and st[4] < wm_ms:
            st[0] = st[1] = st[4] = None
            st[2] = st[3] = False

    def deadline(self, st):
        due = []
        if st[0] is not None and st[1] is None and not st[2]:
            due.append((st[0] + self.timeout_s + self.grace_s) * 1000)
        if st[1] is not None and st[0] is None and not st[3]:
            due.append((st[1] + self.grace_s) * 1000)
        if st[4] is not None:
            due.append(st[4])
        return min(due) if due else None

    def empty(self, st):
        return st[0] is None and st[1] is None


class ClickCap(StatefulProcessor):
    """Tag clicks passed, blacklisted (cap + 1) or dropped per (user, ad, day).

    With an ascending watermark every on-time click of a later batch comes
    after the earlier ones, so each batch is applied at once, in (time, stored
    order). At most ``cap + 1`` clicks of a key are held; all later ones are
    dropped as they pass. A key's count is forgotten at the end of its day.
    """

    def __init__(self, cap: int = 100, offset_s: int = 8 * 3600):
        self.cap, self.offset_s = cap, offset_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "n LONG")

    def _day_end(self, day: date) -> int:
        return ((day - date(1970, 1, 1)).days + 1) * 86400 - self.offset_s

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self.count.get()
        before = known[0] if known else 0
        total, held = before, []
        for row in rows:
            total += 1
            # The latest of the held clicks comes out first.
            click = (_Latest((row.epoch_s, row.f, row.r)), row)
            if len(held) <= self.cap - before:
                heappush(held, click)
                continue
            yield self._tagged(key, (heappushpop(held, click) if held else click)[1], "dropped")
        for place, (_, row) in enumerate(sorted(held, reverse=True), before + 1):
            yield self._tagged(key, row, "passed" if place <= self.cap else "blacklisted")
        if known is None:
            self.handle.registerTimer(self._day_end(key[2]) * 1000)
        self.count.update((total,))

    def _tagged(self, key, row, tag: str) -> Row:
        return Row(user_id=key[0], advert_id=key[1], day=key[2], epoch_s=row.epoch_s, province=row.province, tag=tag)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.count.clear()
        yield from ()

    def close(self) -> None:
        pass


class _Latest(tuple):
    """A place in time that sorts before all earlier ones."""

    def __lt__(self, other) -> bool:
        return tuple(self) > tuple(other)
