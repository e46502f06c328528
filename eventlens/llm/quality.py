"""Decide which documents are worth keeping, from the lines they are made of.

A linear-chain conditional random field labels every line of a document as
content or boilerplate. It weighs what a line looks like (symbols, capitals,
digits, repetition, length) together with the labels of its neighbours, and
the Viterbi algorithm finds the best labels for the whole document. A document
is kept when most of its words stand in content lines and a few plain rules on
its length and repetition hold.

The field is trained in numpy from a bounded sample of documents with known
quality; every line of such a document carries the document's label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import (
    NO_GRAM,
    SPACED,
    Words,
    covered,
    grams,
    hash_bytes,
    mix,
    rows_from_text,
    sums,
    with_columns_from_text,
    words_of,
)

# Labelled documents drawn for training, and the most chains of lines taken from them.
TRAINING_DOCUMENTS = 4_000
TRAINING_CHAINS = 12_000
# Longer documents are cut into chains of this many lines for training only.
CHAIN_LINES = 64

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".!?"))
_CHARACTER = (_BYTES & 0xC0) != 0x80


class LineModel(NamedTuple):
    """Weights of a line's features for content, scores of neighbouring labels, and of the first label."""

    weights: np.ndarray
    steps: np.ndarray
    first: np.ndarray


class Lines(NamedTuple):
    """Lines with at least one word: features, words per line, and each text's first line."""

    features: np.ndarray
    words: np.ndarray
    rows: np.ndarray


def _repeated(words: Words) -> np.ndarray:
    """True for words inside a run of three words that stands in the same text twice or more."""
    text = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    three = grams(words, 3)
    own = np.flatnonzero(three != NO_GRAM)
    keys = mix(three[own] + mix(text[own] + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return covered(own[twice], own[twice] + 3, len(words.hashes))


def _describe(texts: pa.Array) -> tuple[Words, dict[str, np.ndarray], Lines]:
    """Words, counts per text, and lines of the texts."""
    words = words_of(texts, SPACED)
    data = words.data
    sizes = np.diff(_offsets(texts))
    ends = np.cumsum(sizes)
    begins = ends - sizes

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([begins[sizes > 0], breaks + 1]))
    starts = np.unique(starts[starts < len(data)])
    stops = np.append(starts[1:], len(data))
    line = np.searchsorted(starts, words.starts, "right") - 1
    with_words = np.unique(line)
    starts, stops = starts[with_words], stops[with_words]
    stops = stops - (data[stops - 1] == 10)
    in_line = np.searchsorted(line, np.append(with_words, len(data) + 1))
    n_words = np.diff(in_line)
    text = np.searchsorted(words.rows, in_line[:-1], "right") - 1
    rows = np.searchsorted(text, np.arange(len(sizes) + 1))

    keys = mix(hash_bytes(data, starts, stops, SPACED.values) + mix(text.astype(np.uint64) + np.uint64(1)))
    _, earliest = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[earliest] = False
    repeated = _repeated(words)

    def in_lines(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return total[stops] - total[starts]

    symbols, upper, lower, digits, stop = (in_lines(k) for k in (_SYMBOL, _UPPER, _LOWER, _DIGIT, _STOP))
    size = np.maximum(stops - starts, 1)
    loud = upper / np.maximum(upper + lower, 1)
    repeats = sums(repeated, in_line) / np.maximum(n_words, 1)
    features = np.column_stack(
        [
            np.ones(len(starts)),
            np.minimum(symbols / size * 10, 3),
            symbols / np.maximum(n_words, 1) > 0.3,
            loud,
            loud > 0.5,
            np.minimum(digits / size * 5, 3),
            np.minimum(stop / np.maximum(n_words, 1), 1),
            repeats,
            repeats > 0.5,
            again,
            np.log1p(n_words) / 5,
            n_words < 3,
        ]
    ).astype(np.float32)

    inside = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CHARACTER[data], out=inside[1:])
    counts = {
        "n_words": words.counts,
        "word_chars": sums(inside[words.ends] - inside[words.starts], words.rows),
        "n_symbols": sums(_SYMBOL[data], np.append(begins, len(data))),
        "n_dup_lines": sums(again, rows),
        "n_repeat_words": sums(repeated, words.rows),
    }
    return words, counts, Lines(features, n_words, rows)


def _offsets(texts: pa.Array) -> np.ndarray:
    sizes = texts.cast(pa.large_binary()).fill_null(b"")
    return np.concatenate([[0], np.cumsum(pa.compute.binary_length(sizes).to_numpy(zero_copy_only=False))])


def _chains(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line of every chain, longest chain first, and how many chains have a line at each step."""
    sizes = np.diff(rows)
    order = np.argsort(-sizes, kind="stable")
    longest = sizes.max(initial=0)
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), "right")
    return rows[:-1][order], active


def content_lines(lines: Lines, model: LineModel) -> np.ndarray:
    """Viterbi decoding: True for the lines labelled as content."""
    score = np.column_stack([np.zeros(len(lines.words)), lines.features @ model.weights])
    first, active = _chains(lines.rows)
    came_from = np.zeros(score.shape, np.int8)
    for step, n in enumerate(active):
        at = first[:n] + step
        if step == 0:
            score[at] += model.first
            continue
        ways = score[at - 1][:, :, None] + model.steps
        came_from[at] = ways.argmax(1)
        score[at] += ways.max(1)
    label = score.argmax(1)
    for step in range(len(active) - 1, 0, -1):
        at = first[: active[step]] + step
        label[at - 1] = came_from[at, label[at]]
    return label == 1


def train(features: np.ndarray, rows: np.ndarray, labels: np.ndarray, rounds: int = 150) -> LineModel:
    """Maximum-likelihood weights by gradient steps, with forward-backward sums over the chains."""
    size = features.shape[1]
    weights = np.zeros(size + 6)
    mean, spread = np.zeros(size + 6), np.zeros(size + 6)
    first, active = _chains(rows)
    starts = first[: active[0]] if len(active) else first[:0]
    follows = np.ones(len(labels), bool)
    follows[starts] = False
    later = np.flatnonzero(follows)
    known = np.zeros(size + 6)
    known[:size] = features[labels == 1].sum(0)
    np.add.at(known, size + 2 * labels[later - 1] + labels[later], 1)
    np.add.at(known, size + 4 + labels[starts], 1)
    for turn in range(1, rounds + 1):
        own = np.column_stack([np.zeros(len(labels)), features @ weights[:size]])
        steps, begin = weights[size : size + 4].reshape(2, 2), weights[size + 4 :]
        ahead, behind = own.copy(), np.zeros(own.shape)
        ahead[starts] += begin
        for step, n in enumerate(active[1:], 1):
            at = first[:n] + step
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + steps, axis=1)
        for step in range(len(active) - 1, 0, -1):
            at = first[: active[step]] + step
            behind[at - 1] = np.logaddexp.reduce((own[at] + behind[at])[:, None, :] + steps, axis=2)
        whole = np.logaddexp.reduce(ahead + behind, axis=1)
        share = np.exp(ahead + behind - whole[:, None])
        pairs = np.exp(
            ahead[later - 1][:, :, None] + steps + (own[later] + behind[later])[:, None, :] - whole[later][:, None, None]
        )
        expected = np.concatenate([share[:, 1] @ features, pairs.sum(0).ravel(), share[starts].sum(0)])
        slope = (known - expected) / max(len(labels), 1) - 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return LineModel(weights[:size], weights[size : size + 4].reshape(2, 2), weights[size + 4 :])


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    good: str = "quality",
    sample: int = TRAINING_DOCUMENTS,
    chains: int = TRAINING_CHAINS,
) -> LineModel:
    """Train on at most ``sample`` documents whose ``good`` label is 1 or 0, drawn by a hash of their ids.

    Without labelled lines of both kinds the model calls every line content.
    """
    drawn = (
        labels.select(F.col(doc_id).alias("id"), F.col(good).cast("int").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("id"), "label")
        .limit(sample)
    )
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id")

    def describe(part: pa.RecordBatch) -> list:
        _, _, lines = _describe(part.column("text"))
        label = part.column("label").to_pylist()
        cut = [
            (label[i], lines.features[at : min(at + CHAIN_LINES, high)].ravel())
            for i, (low, high) in enumerate(zip(lines.rows, lines.rows[1:]))
            for at in range(low, high, CHAIN_LINES)
        ]
        return [[x for x, _ in cut], [x for _, x in cut]]

    rows = rows_from_text(texts, "text", describe, "label int, features array<float>").limit(chains).collect()
    size = len(_describe(pa.array(["a"]))[2].features[0])
    if len({r.label for r in rows}) < 2:
        return LineModel(np.eye(size)[0], np.zeros((2, 2)), np.zeros(2))
    features = [np.array(r.features, np.float32).reshape(-1, size) for r in rows]
    lengths = [len(x) for x in features]
    return train(
        np.concatenate(features),
        np.concatenate([[0], np.cumsum(lengths)]),
        np.repeat([r.label for r in rows], lengths),
    )


def apply_quality_rules(
    documents: DataFrame,
    model: LineModel,
    *,
    text: str = "text",
    least_words: int = 50,
    most_repeated: int = 50,
    least_content: float = 0.5,
) -> DataFrame:
    """``documents`` with counts of their text, ``base_failed``, ``content_share`` and ``kept``.

    * ``n_words``, ``word_chars``: words between white space, and the characters in them;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in runs of three that stand in the text twice or more;
    * ``base_failed``: fewer than ``least_words`` words, or more than
      ``most_repeated`` percent of them repeated;
    * ``content_share``: share of the words in lines that ``model`` labels as content;
    * ``kept``: the base rules hold and ``content_share`` is at least ``least_content``.

    NULL and empty texts have no words and fail. Every row is judged on its
    own. Columns of ``documents`` named like the added ones are replaced.
    """

    def judge(part: pa.RecordBatch) -> list[pa.Array]:
        words, counts, lines = _describe(part.column(text))
        content = sums(lines.words * content_lines(lines, model), lines.rows)
        return [*(pa.array(x, pa.int64()) for x in counts.values()), pa.array(content / np.maximum(words.counts, 1))]

    counted = with_columns_from_text(
        documents.drop("base_failed", "kept"),
        text,
        judge,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double",
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= least_content)
    )
