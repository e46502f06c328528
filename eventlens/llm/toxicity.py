"""Score texts for toxic language with a small recurrent network.

The network reads windows of words, forwards and backwards (bidirectional
gated recurrent units), and an attention layer picks the words that matter. A
text is as toxic as its worst window. Windows overlap by half, so every phrase
stands whole in one of them.

Each word comes in as three numbers. They tell how much more often the word
itself, its most telling run of characters, and its runs of characters on
average stand in toxic documents than in others. Character runs recognise
words that training never saw.

Everything is trained here, in numpy, from a bounded sample of labelled texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import LETTERS, Words, mix, with_columns_from_text, words_of

# Labelled texts used for training, at most; longer ones are left out there.
TOXIC_SAMPLE = 4_000
CLEAN_SAMPLE = 8_000
LONGEST_SAMPLE = 20_000

WINDOW, STRIDE = 32, 16
UNITS = 8
INPUTS = 3
PIECES = (4, 7)
TABLE_BITS = 20
# A word's evidence is drawn towards none as if it had been seen so often more.
DOUBT = 3.0


class Evidence(NamedTuple):
    """Log odds of toxic documents for each class of words and of character runs, by hash."""

    words: np.ndarray
    pieces: np.ndarray


class Network(NamedTuple):
    """Weights of both reading directions, of attention, and of the result."""

    forward: tuple[np.ndarray, np.ndarray, np.ndarray]
    backward: tuple[np.ndarray, np.ndarray, np.ndarray]
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class Model(NamedTuple):
    evidence: Evidence
    network: Network


class Spelling(NamedTuple):
    """The different words of some texts: which one stands where, and the classes of their character runs."""

    which: np.ndarray
    word: np.ndarray
    pieces: np.ndarray
    first_piece: np.ndarray


def _spell(words: Words) -> Spelling:
    hashes, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    start, size = words.starts[example], words.ends[example] - words.starts[example]
    # Each word stands between two marks, filled up to the longest run.
    room = np.maximum(size + 2, max(PIECES))
    begin = np.cumsum(room) - room
    place = np.arange(room.sum()) - np.repeat(begin, room)
    length = np.repeat(size, room)
    at = np.clip(np.repeat(start, room) + place - 1, 0, max(len(words.data) - 1, 0))
    signs = np.where((place > 0) & (place <= length), LETTERS.values[words.data[at]], np.where(place <= length + 1, 1, 0).astype(np.uint64))
    found, owner = [], []
    for n in PIECES:
        run = np.zeros(max(len(signs) - n + 1, 0), np.uint64)
        for i in range(n):
            run = run * np.uint64(0x9E3779B97F4A7C15) + signs[i : len(signs) - n + 1 + i]
        whole = (place[: len(run)] == 0) | (place[: len(run)] + n <= length[: len(run)] + 2)
        found.append(mix(run[whole] + np.uint64(n)) >> np.uint64(64 - TABLE_BITS))
        owner.append(np.repeat(np.arange(len(size)), room)[: len(run)][whole])
    order = np.argsort(np.concatenate(owner), kind="stable")
    pieces = np.concatenate(found).astype(np.int64)[order]
    first = np.searchsorted(np.concatenate(owner)[order], np.arange(len(size)))
    return Spelling(which, (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), pieces, first)


def _inputs(words: Words, evidence: Evidence) -> np.ndarray:
    """Three numbers per word."""
    if not len(words.hashes):
        return np.zeros((0, INPUTS), np.float32)
    spelling = _spell(words)
    pieces = evidence.pieces[spelling.pieces]
    count = np.diff(np.append(spelling.first_piece, len(pieces)))
    return np.column_stack(
        [
            evidence.words[spelling.word],
            np.maximum.reduceat(pieces, spelling.first_piece),
            np.add.reduceat(pieces, spelling.first_piece) / count,
        ]
    ).astype(np.float32)[spelling.which]


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of each window; a text without words has none."""
    count = np.where(words.counts > 0, 1 + np.maximum(0, -(-(words.counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(count)), count)
    start = words.rows[text] + STRIDE * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    return text, start, np.minimum(WINDOW, words.rows[text + 1] - start)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, real: np.ndarray, weights: tuple, order: range, trace: list | None = None) -> np.ndarray:
    """States of one direction after each word; words past a window's end change nothing."""
    into, across, shift = weights
    states = np.zeros((*real.shape, UNITS), np.float32)
    state = np.zeros((len(real), UNITS), np.float32)
    for t in order:
        given = inputs[:, t] @ into + shift
        carried = state @ across
        gates = _sigmoid(given[:, : 2 * UNITS] + carried[:, : 2 * UNITS])
        keep, reset = gates[:, :UNITS], gates[:, UNITS:]
        fresh = np.tanh(given[:, 2 * UNITS :] + reset * carried[:, 2 * UNITS :])
        after = np.where(real[:, t, None], fresh + keep * (state - fresh), state)
        if trace is not None:
            trace.append((t, state, keep, reset, fresh, carried[:, 2 * UNITS :]))
        states[:, t] = state = after
    return states


def _attend(states: np.ndarray, real: np.ndarray, network: Network) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weight = np.where(real, states @ network.attention, -1e9)
    weight = np.exp(weight - weight.max(1, keepdims=True))
    weight /= weight.sum(1, keepdims=True)
    pooled = np.einsum("wt,wth->wh", weight, states)
    return weight, pooled, pooled @ network.output + network.bias[0]


def window_scores(inputs: np.ndarray, real: np.ndarray, network: Network) -> np.ndarray:
    """Log odds that each window is toxic."""
    steps = range(real.shape[1])
    states = [_read(inputs, real, network.forward, steps), _read(inputs, real, network.backward, steps[::-1])]
    return _attend(np.concatenate(states, axis=2), real, network)[2]


def _gather(inputs: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = start[:, None] + np.arange(WINDOW)
    real = np.arange(WINDOW) < size[:, None]
    return inputs[np.minimum(at, max(len(inputs) - 1, 0))], real


def slopes(inputs: np.ndarray, real: np.ndarray, labels: np.ndarray, network: Network) -> list[np.ndarray]:
    """Gradient of the mean log loss, in the order of the network's arrays."""
    steps = range(real.shape[1])
    traces = ([], [])
    states = np.concatenate(
        [_read(inputs, real, network.forward, steps, traces[0]), _read(inputs, real, network.backward, steps[::-1], traces[1])], axis=2
    )
    weight, pooled, odds = _attend(states, real, network)
    error = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
    to_pooled = error[:, None] * network.output
    to_weight = np.einsum("wh,wth->wt", to_pooled, states)
    to_weight = weight * (to_weight - (weight * to_weight).sum(1, keepdims=True))
    to_states = weight[:, :, None] * to_pooled[:, None, :] + to_weight[:, :, None] * network.attention
    result = []
    for side, (trace, (into, across, shift)) in enumerate(zip(traces, (network.forward, network.backward))):
        g_into, g_across, g_shift = np.zeros_like(into), np.zeros_like(across), np.zeros_like(shift)
        later = np.zeros((len(real), UNITS), np.float32)
        for t, before, keep, reset, fresh, carried in reversed(trace):
            later = later + to_states[:, t, side * UNITS : (side + 1) * UNITS]
            here = np.where(real[:, t, None], later, 0)
            d_fresh = here * (1 - keep) * (1 - fresh**2)
            d_keep = here * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * carried * reset * (1 - reset)
            given = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
            back = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
            g_into += inputs[:, t].T @ given
            g_across += before.T @ back
            g_shift += given.sum(0)
            later = (later - here) + here * keep + back @ across.T
        result += [g_into, g_across, g_shift]
    return [*result, np.einsum("wt,wth->h", to_weight, states), error @ pooled, np.array([error.sum()])]


def _network(arrays: list[np.ndarray]) -> Network:
    return Network(tuple(arrays[:3]), tuple(arrays[3:6]), *arrays[6:])


def train_network(words: Words, inputs: np.ndarray, labels: np.ndarray, rounds: int = 8, seed: int = 0) -> Network:
    """Fit to labelled texts: in each round, every text is taught by the window that now looks most toxic.

    Training ends after ``rounds``, or before a round in which no text would be judged wrongly.
    """
    random = np.random.default_rng(seed)
    shapes = [(INPUTS, 3 * UNITS), (UNITS, 3 * UNITS), (3 * UNITS,)] * 2 + [(2 * UNITS,), (2 * UNITS,), (1,)]
    arrays = [(random.normal(size=s) * (0.3 if len(s) > 1 or s[0] == 2 * UNITS else 0)).astype(np.float32) for s in shapes]
    mean, spread = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays]
    text, start, size = _windows(words)
    strongest = inputs[:, :2].max(1)
    odds = np.array([strongest[a : a + n].max() for a, n in zip(start, size)])
    turn = 0
    for again in range(rounds):
        if again:
            odds = _all_scores(inputs, start, size, _network(arrays))
            worst_odds = np.full(len(labels), -np.inf)
            np.maximum.at(worst_odds, text, odds)
            if np.array_equal(worst_odds > 0, labels == 1):
                break
        order = np.lexsort((odds, text))
        worst = order[np.append(text[order][1:] != text[order][:-1], True)] if len(order) else order
        for _ in range(4):
            for some in np.array_split(random.permutation(worst), max(1, len(worst) // 128)):
                turn += 1
                steps = slopes(*_gather(inputs, start[some], size[some]), labels[text[some]], _network(arrays))
                for a, m, s, g in zip(arrays, mean, spread, steps):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g**2 - s)
                    a -= 0.01 * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.999**turn)) + 1e-8)
    return _network(arrays)


def _all_scores(inputs: np.ndarray, start: np.ndarray, size: np.ndarray, network: Network) -> np.ndarray:
    parts = range(0, len(start), 8192)
    return np.concatenate([np.zeros(0), *(window_scores(*_gather(inputs, start[a : a + 8192], size[a : a + 8192]), network) for a in parts)])


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How much more likely than usual a document with each class is toxic."""
    chance = (np.maximum(toxic, 0) + DOUBT * share) / (np.maximum(toxic, 0) + np.maximum(clean, 0) + DOUBT)
    return (np.log(chance / (1 - chance)) - np.log(share / (1 - share))).astype(np.float32)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    toxic_sample: int = TOXIC_SAMPLE,
    clean_sample: int = CLEAN_SAMPLE,
) -> Model | None:
    """Train on at most so many toxic and clean documents, drawn by a hash of their ids.

    Only rows of ``labels`` are learnt from, so leaving some out holds them
    out. Returns None when either kind is missing.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("label")).where("id IS NOT NULL")
    drawn = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("id")).limit(most)
        for label, most in ((1, toxic_sample), (0, clean_sample))
    ]
    rows = (
        documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        .where(F.char_length("text") <= LONGEST_SAMPLE)
        .join(F.broadcast(drawn[0].union(drawn[1])), "id")
        .select("id", "text", "label")
        .toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending"), ("text", "ascending")])
        .combine_chunks()
    )
    label = rows.column("label").to_numpy()
    if len(np.unique(label)) < 2:
        return None
    sides = [words_of(rows.filter(pa.array(label == y)).column("text").combine_chunks(), LETTERS) for y in (0, 1)]
    counts = [_document_counts(words) for words in sides]
    share = float(label.mean())
    # A training text must not count as evidence for its own words.
    inputs = [
        _inputs(words, Evidence(*(_log_odds(t - y, c - (1 - y), share) for c, t in zip(*counts)))) for y, words in enumerate(sides)
    ]
    clean, bad = sides
    both = Words(
        np.concatenate([clean.data, bad.data]),
        np.concatenate([clean.starts, bad.starts + len(clean.data)]),
        np.concatenate([clean.ends, bad.ends + len(clean.data)]),
        np.concatenate([clean.hashes, bad.hashes]),
        np.concatenate([clean.rows[:-1], bad.rows + len(clean.hashes)]),
    )
    network = train_network(both, np.concatenate(inputs), np.repeat([0, 1], [len(clean.counts), len(bad.counts)]))
    return Model(Evidence(*(_log_odds(t, c, share) for c, t in zip(*counts))), network)


def _document_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """In how many of the texts each class of words, and of character runs, stands."""
    found = [np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)]
    spelling = _spell(words)
    ends = np.append(spelling.first_piece[1:], len(spelling.pieces))
    for low, high in zip(words.rows, words.rows[1:]):
        own = np.unique(spelling.which[low:high])
        found[0][np.unique(spelling.word[own])] += 1
        size = ends[own] - spelling.first_piece[own]
        at = np.arange(size.sum()) + np.repeat(spelling.first_piece[own] - (np.cumsum(size) - size), size)
        found[1][np.unique(spelling.pieces[at])] += 1
    return found[0], found[1]


def score_toxicity(documents: DataFrame, model: Model | None, *, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1: how likely the text is toxic.

    Every word of the text is read, in overlapping windows. NULL texts, texts
    without words, and all texts when there is no model score 0. Repeated texts
    score the same. A column ``score`` is replaced.
    """
    if model is None:
        return documents.drop("score").withColumn("score", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(part: pa.RecordBatch) -> list[pa.Array]:
        words = words_of(part.column(text), LETTERS)
        evidence, network = shared.value
        place, start, size = _windows(words)
        odds = np.full(part.num_rows, -np.inf)
        np.maximum.at(odds, place, _all_scores(_inputs(words, evidence), start, size, network))
        return [pa.array(np.where(np.isinf(odds), 0.0, _sigmoid(odds)), pa.float64())]

    return with_columns_from_text(documents, text, score, "score double")
