"""What the queries return on a folder with nulls and repeated rows, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [(r.doc_id, r.text or "") for r in queries.table(spark, odd, "documents").select("doc_id", "text").collect()]


def check(found, columns: list[str], expected: list[tuple]) -> None:
    rows = Counter(tuple(r) for r in found.select(*columns).collect())
    assert rows == Counter(expected), list((rows - Counter(expected)).items())[:3]


def test_mixed_sources(spark, odd):
    found = queries.mixed_sources(spark, odd).collect()
    documents = queries.table(spark, odd, "documents").select("doc_id", "source", "text").collect()
    sizes = Counter()
    for r in documents:
        sizes[r.source] += len(SPACED.findall(r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}
    # Share the budget out again and again until no target is above its limit.
    targets, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if weights[s] * unit > 2 * sizes[s]}
        for s in above or open_:
            targets[s] = 2.0 * sizes[s] if above else weights[s] * unit
        left -= sum(targets[s] for s in above)
        open_ = open_ - above if above else set()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(
        (r.doc_id, r.source, len(SPACED.findall(r.text or ""))) for r in documents
    )
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 + 0.001 * targets[s] for s in order)


def test_document_quality(spark, odd, texts):
    expected = []
    for doc_id, text in texts:
        words = SPACED.findall(text)
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = len({j for i in range(len(words) - 2) if threes[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)})
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed))
    found = queries.document_quality(spark, odd)
    check(found, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], expected)


def test_repeated_passages(spark, odd, texts):
    first = {}
    for doc_id, text in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        words = SPACED.findall(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc_id)
    expected = []
    for doc_id, text in texts:
        words = SPACED.findall(text)
        gone = set()
        for i in range(len(words) - 49):
            found = first.get(tuple(words[i : i + 50]))
            if found is not None and (doc_id is None or found < doc_id):
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), sha(kept)))
    check(queries.repeated_passages(spark, odd), ["doc_id", "n_words", "n_removed", "kept_sha256"], expected)


def test_license_notices(spark, odd, texts):
    expected = []
    for doc_id, text in texts:
        words = LETTERS.findall(text.translate(LOWER))
        places = [
            (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
    found = queries.license_notices(spark, odd).cache()
    check(found, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"], expected)
    for r in found.collect():
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_token_files(spark, odd, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_OF_TEXT], "<u4")
        expected.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    found = queries.token_files(spark, odd).cache()
    check(found, ["doc_id", "n_tokens", "ids_crc32"], expected)
    rows = found.orderBy("start").collect()
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)


def test_benchmark_overlap(spark, odd, texts):
    windows = {}
    for r in queries.table(spark, odd, "benchmark").collect():
        words = LETTERS.findall((r.text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(r.item_id)
    sizes = {len(w) for w in windows}
    expected = []
    for doc_id, text in texts:
        words = LETTERS.findall(text.translate(LOWER))
        hit, items = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i : i + size]))
                if found:
                    hit.update(range(i, i + size))
                    items |= found
        listed = ",".join(sorted(str(x) for x in items if x is not None))
        expected.append((doc_id, len(words), len(hit), sha(listed), bool(hit) and 20 * len(hit) >= len(words)))
    check(queries.benchmark_overlap(spark, odd), ["doc_id", "n_words", "n_hit", "items_sha256", "contaminated"], expected)


def test_toxic_documents(spark, odd, texts):
    found = queries.toxic_documents(spark, odd).cache()
    check(found.where("doc_id IS NOT NULL"), ["doc_id", "held_out"], [(i, zlib.crc32(str(i).encode()) % 5 == 0) for i, _ in texts if i is not None])
    assert found.count() == len(texts)
    assert found.where(~F.col("score").between(0, 1) | (F.col("predicted") != (F.col("score") >= 0.5).cast("int"))).count() == 0
