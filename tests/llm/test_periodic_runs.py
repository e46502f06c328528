"""Periodic runs against a search with every period. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from eventlens.llm.periodic_runs import find_runs, runs_of
from eventlens.llm.text import mix

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words) -> set[tuple[int, int, int]]:
    """(start, end, smallest period) of every run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return {(*k, p) for k, p in found.items()}


def searched(words) -> set[tuple[int, int, int]]:
    return set(map(tuple, runs_of(mix(np.array(words, np.uint64))).tolist()))


def fibonacci(size: int) -> list[int]:
    a, b = [0], [0, 1]
    while len(b) < size:
        a, b = b, b + a
    return b[:size]


def sequences():
    draw = random.Random(5)
    for size in (0, 1, 2, 25, 90, 300):
        for letters in (1, 2, 3, 50):
            for _ in range(6):
                yield [draw.randrange(letters) for _ in range(size)]
    yield fibonacci(700)
    yield [bin(i).count("1") % 2 for i in range(600)]
    for _ in range(150):  # repeats of repeats, cut anywhere
        text = [draw.randrange(3) for _ in range(draw.randint(1, 4))]
        for _ in range(4):
            times = draw.choice([1, 2, 3, 9, 20])
            text = (text * times)[: draw.randint(2, 220)] + [draw.randrange(3)] * draw.choice([0, 0, 1, 30])
        yield text[:500]
    for q in (1, 2, 3):  # touching runs with the same small period, in different phases
        root = list(range(q))
        yield (root * 60)[: 100 + q] + (root * 60)[1 : 90 + q] + (root * 60)[:70]
        yield root * 30 + [9] + root * 30 + [9] + root * 30


def test_runs_equal_a_search_with_every_period():
    for words in sequences():
        assert searched(words) == plain_runs(words), words


def test_long_repetitive_texts_take_seconds():
    begun = time.monotonic()
    assert searched([7] * 1_000_000) == {(0, 1_000_000, 1)}
    period = list(range(1000))
    assert (0, 300_000, 1000) in searched(period * 300)
    assert time.monotonic() - begun < 30


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    def prose(size: int) -> str:
        return " ".join(draw.choice(["ka", "ré", "to", "Mi", "su", "ka to"]) + str(draw.randrange(40)) for _ in range(size))

    phrase = prose(40)
    return [
        (1, None, "x"), (2, "", "x"), (3, " \n\t", None), (4, "a " * 11, "x"), (5, "a\n" * 12 + "A", "x"), (5, "a\n" * 12 + "A", "x"),
        (6, f"{prose(30)} {phrase} {phrase}\t{phrase} {prose(9)}", "x"), (None, f"{phrase} {phrase}", "x"), (7, phrase, "x"), (8, phrase, "x"),
        (9, "one two three four " * 5000, "x"), (10, prose(20_000), "x"), (11, "  　 " * 20, "x"), (12, "unspaced" * 50_000, "x"),
    ]


def test_documents_keep_one_period_of_each_run(spark, rows):
    # A column has the name of one that is added.
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    expected = []
    for doc_id, text, _ in rows:
        words = SPACED.findall(text or "")
        if len(words) > 15_000:
            runs = {(0, len(words), 4)} if "one" in text else {r for r in plain_runs(words[:0])}
        else:
            runs = {r for r in plain_runs(words) if r[1] - r[0] >= 12}
        gone = {i for s, e, q in runs for i in range(s + q, e)}
        listed = sorted((s, e - s, q) for s, e, q in runs)
        expected.append((doc_id, len(words), listed, " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = find_runs(documents).select("doc_id", "n_words", "runs", "collapsed_text").collect()
    assert sorted(map(repr, ((a, b, [tuple(r) for r in c], d) for a, b, c, d in found))) == sorted(map(repr, expected))
    assert find_runs(documents.limit(0)).count() == 0
