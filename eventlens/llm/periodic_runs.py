"""Find runs: stretches of text in which the same words come again and again.

A run is a stretch that repeats with its smallest period, holds at least two
periods, and cannot be made longer on either side with that period. Runs may
overlap and lie in each other.

Periods under 12 words are found by comparing the text with itself, moved by the
period. Longer ones are found at doubling scales. At scale t, places are chosen by
a rule that looks at the next 2t words only, so that equal passages are entered at
equal places (a string synchronising set): a place is chosen where the least hash
of the t-word passages around it begins at its edge. Two chosen places with the
same 2t words, 3t to 6t words apart, propose that distance as a period, and the
run is as long as both passages agree. No place is chosen inside passages that
repeat within a third of the scale. Their runs are known from smaller scales; a
longer period among them needs two of them that touch, and is read off these.

All texts of a slice are searched at once. Hashes have 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.text import NO_GRAM, SPACED, Words, covered, join_words, mix, sliding, spans, with_columns_from_text, words_of

FIRST_SCALE = 4
# Passages are compared in steps of up to 2^10 words.
_STEPS = 11
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _double(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of passages of twice ``size`` words, from those of ``size`` words."""
    count = max(len(hashes) - size, 0)
    return mix(hashes[:count] * _FACTOR + hashes[size : size + count])


def _agreeing(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on (``step`` 1), or before them (``step`` -1); a < b."""
    length = np.zeros(len(a), np.int64)

    def grow(some: np.ndarray, k: int) -> np.ndarray:
        """Lengthen those of ``some`` whose next 2^k words agree, and return them."""
        hashes, size = levels[k], 1 << k
        x, y = (a[some] + length[some], b[some] + length[some]) if step > 0 else (a[some] - length[some] - size, b[some] - length[some] - size)
        inside = (x >= 0) & (y < len(hashes))
        some, x, y = some[inside], x[inside], y[inside]
        some = some[hashes[x] == hashes[y]]
        length[some] += size
        return some

    going = np.arange(len(a))
    while len(going):
        going = grow(going, len(levels) - 1)
    for k in range(len(levels) - 2, -1, -1):
        grow(np.arange(len(a)), k)
    return length


def _smallest(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) in order, each stretch with its smallest period only."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _short_periods(words: np.ndarray) -> np.ndarray:
    """Runs with periods under three times the first scale."""
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(3 * FIRST_SCALE, len(words))):
        same = words[:-period] == words[period:]
        start, end = spans(same, np.array([0, len(same)]))
        long = end - start >= period
        found.append(np.column_stack([start[long], end[long] + period, np.full(long.sum(), period)]))
    return _smallest(np.concatenate(found))


def _proposed(hashes: np.ndarray, doubled: np.ndarray, scale: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that pairs of chosen places with equal words after them propose."""
    repeats = known[(3 * known[:, 2] <= scale) & (known[:, 1] - known[:, 0] >= scale)]
    own = np.where(covered(repeats[:, 0], repeats[:, 1] - scale + 1, len(hashes)), NO_GRAM, hashes)
    count = len(doubled)
    least = sliding(np.minimum, own, scale + 1, NO_GRAM)[:count]
    chosen = np.flatnonzero((least != NO_GRAM) & ((least == own[:count]) | (least == own[scale : scale + count])))
    order = chosen[np.argsort(doubled[chosen], kind="stable")]
    context = doubled[order]
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for lag in range(1, len(order)):
        apart = order[lag:] - order[:-lag]
        near = (context[lag:] == context[:-lag]) & (apart < 6 * scale)
        if not near.any():
            break
        near &= apart >= 3 * scale
        places.append(order[:-lag][near])
        periods.append(apart[near])
    place, period = np.concatenate(places), np.concatenate(periods)
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # Pairs whose equal words overlap lie in the same run.
    new = np.ones(len(place), bool)
    new[1:] = (period[1:] != period[:-1]) | (place[1:] - place[:-1] > 2 * scale)
    return place[new], period[new]


def _touching(hashes: np.ndarray, scale: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods proposed by two runs with the same small period that touch or overlap."""
    runs = known[(3 * known[:, 2] <= scale) & (known[:, 1] - known[:, 0] >= 3 * scale)]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    pair = np.flatnonzero((runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1]))
    none = np.empty(0, np.int64)
    if not len(pair):
        return none, none
    # Where the passage with the least hash begins within the first period tells the phase of a run.
    q = runs[:, 2]
    first = np.cumsum(q) - q
    values = hashes[np.repeat(runs[:, 0] - first, q) + np.arange(q.sum())]
    least = np.minimum.reduceat(values, first)
    hits = np.flatnonzero(values == np.repeat(least, q))
    phase = runs[:, 0] + hits[np.searchsorted(hits, first)] - first
    pair = pair[least[pair] == least[pair + 1]]
    left, right, q = runs[pair], runs[pair + 1], q[pair]
    lowest = 3 * scale + (phase[pair + 1] - phase[pair] - 3 * scale) % q
    highest = np.minimum(6 * scale - 1, np.minimum(left[:, 1] - left[:, 0], right[:, 1] - right[:, 0]))
    count = np.maximum((highest - lowest) // q + 1, 0)
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    period = np.repeat(lowest, count) + turn * np.repeat(q, count)
    return np.maximum(np.repeat(left[:, 0], count), np.repeat(right[:, 0], count) - period), period


def runs_of(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of word hashes, as rows (start, end, period) by start, then end.

    ``longest`` may tell the length of the longest text in it, to end the search earlier.
    """
    longest = len(words) if longest is None else longest
    known = _short_periods(words)
    levels = [words]
    while len(levels) < _STEPS and len(levels[-1]) > 1 << (len(levels) - 1):
        levels.append(_double(levels[-1], 1 << (len(levels) - 1)))
    scale, hashes = FIRST_SCALE, None
    while 6 * scale <= longest:
        if hashes is None:
            hashes = _double(_double(words, 1), 2)
        doubled = _double(hashes, scale)
        proposals = zip(_proposed(hashes, doubled, scale, known), _touching(hashes, scale, known))
        place, period = (np.concatenate(x) for x in proposals)
        start = place - _agreeing(levels, place, place + period, -1)
        end = place + period + _agreeing(levels, place, place + period, 1)
        real = end - start >= 2 * period
        known = _smallest(np.concatenate([known, np.column_stack([start, end, period])[real]]))
        scale, hashes = 2 * scale, doubled
    return known


def runs_of_texts(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and (start, length, period) of every run of at least ``least`` words; starts count from the text's first word."""
    # A value of its own after each text keeps runs from crossing into the next one.
    texts = len(words.counts)
    apart = mix(np.arange(texts).astype(np.uint64) + np.uint64(1 << 40))
    runs = runs_of(np.insert(words.hashes, words.rows[1:], apart), int(words.counts.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    first = words.rows[:-1] + np.arange(texts)
    text = np.searchsorted(first, runs[:, 0], side="right") - 1
    start = runs[:, 0] - first[text]
    order = np.lexsort((runs[:, 2], start, text))
    return text[order], np.column_stack([start, runs[:, 1] - runs[:, 0], runs[:, 2]])[order]


def find_runs(documents: DataFrame, *, text: str = "text", least: int = 12) -> DataFrame:
    """``documents`` with ``n_words``, ``runs`` and ``collapsed_text``.

    ``runs`` lists start, length and period, in words, of each run of at least
    ``least`` words, by start, then period. ``collapsed_text`` keeps the first period
    of every run: a word is left out if it stands after that in any run. Kept words are
    joined by single spaces. Words lie between white space and keep their case.

    NULL and empty texts have no words, no runs and an empty ``collapsed_text``.
    Repeated rows are each searched. Columns with the added names are replaced.
    """

    def search(part: pa.RecordBatch) -> list[pa.Array]:
        words = words_of(part.column(text), SPACED)
        owner, runs = runs_of_texts(words, least)
        begin = words.rows[owner] + runs[:, 0]
        gone = covered(begin + runs[:, 2], begin + runs[:, 1], len(words.hashes))
        offsets = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
        fields = [pa.array(runs[:, i]) for i in range(3)]
        listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return [pa.array(words.counts), listed, join_words(words, ~gone)]

    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    return with_columns_from_text(documents, text, search, added)
