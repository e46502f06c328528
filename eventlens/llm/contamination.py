"""Find benchmark passages inside training documents.

A passage counts when ``window`` consecutive words of a benchmark item stand in
a document. Both sides keep only the smallest hash of every few neighbouring
word n-grams (winnowing). Any shared passage of ``window`` words is certain to
share one of these fingerprints. Each match is then extended to the windows of the
document around it, and those that no item has are dismissed. Places of a document
are looked up one by one and never paired with those of an item, so a page that
repeats one word for ever takes no longer than any other.

The benchmark is split into blocks of bounded size. Each block's fingerprints
are broadcast and joined with the documents where they lie, so documents are
never shuffled and a much-copied passage cannot overload one task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import LETTERS, NO_GRAM, Words, covered, grams, list_array, spans, sums, winnow, with_columns_from_text, words_of

# Benchmark text per broadcast block.
BLOCK_BYTES = 16_000_000

_ADDED = "n_words long, hit_spans array<struct<begin:long,end:long>>, hit_items array<string>"


class Passages(NamedTuple):
    """Hashes of all passages of ``size`` words, sorted, with an item that has each."""

    size: int
    hashes: np.ndarray
    items: np.ndarray


class Index(NamedTuple):
    """Fingerprints and windows of one block of items, and the items shorter than a window, by length."""

    ids: list[str]
    prints: np.ndarray
    windows: Passages
    short: list[Passages]


def _passages(hashes: np.ndarray, items: np.ndarray, size: int) -> Passages:
    """Each passage of each item once."""
    order = np.lexsort((items, hashes))
    hashes, items = hashes[order], items[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (items[1:] != items[:-1])
    return Passages(size, hashes[new], items[new])


def _index(items: list[tuple[str, str]], window: int, gram: int) -> Index:
    words = words_of(pa.array([text for _, text in items], pa.string()), LETTERS)
    hashes, whole = grams(words, gram), grams(words, window)
    item = np.repeat(np.arange(len(items)), words.counts)
    full = whole != NO_GRAM
    short = []
    for n in np.unique(words.counts[(words.counts > 0) & (words.counts < window)]).tolist():
        some = np.flatnonzero(words.counts == n)
        short.append(_passages(grams(words, n)[words.rows[some]], some, n))
    prints = np.unique(hashes[winnow(hashes, window - gram + 1)])
    return Index([i for i, _ in items], prints, _passages(whole[full], item[full], window), short)


def _known(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which hashes stand in ``table``, which is sorted."""
    at = np.searchsorted(table, hashes)
    return (table[np.minimum(at, len(table) - 1)] == hashes) & (hashes != NO_GRAM) if len(table) else np.zeros(len(hashes), bool)


def _occurring(words: Words, starts: np.ndarray, hashes: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of ``starts`` at which a passage stands, and each text and item that share one."""
    hit = _known(hashes, passages.hashes)
    starts, hashes = starts[hit], hashes[hit]
    text = np.searchsorted(words.rows, starts, "right") - 1
    # A passage that a text repeats is looked up once.
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[new], hashes[new]
    low, high = (np.searchsorted(passages.hashes, hashes, side) for side in ("left", "right"))
    n = high - low
    return starts, np.repeat(text, n), passages.items[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]


def _find(words: Words, index: Index, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, set[tuple[int, str]]]:
    """Begin and end of every passage of the texts that is also in an item, and the ids of each text's items."""
    hashes = grams(words, gram)
    match = np.flatnonzero(winnow(hashes, window - gram + 1))
    match = match[_known(hashes[match], index.prints)]
    # Any window that holds the match may be shared.
    around = np.flatnonzero(covered(np.maximum(match - (window - gram), 0), match + 1, len(hashes)))
    places = [(around, grams(words, window)[around] if len(around) else hashes[:0], index.windows)]
    places += [(np.arange(len(hashes)), grams(words, passages.size), passages) for passages in index.short]
    begins, ends, ids = [], [], set()
    for starts, found, passages in places:
        starts, text, item = _occurring(words, starts, found, passages)
        begins.append(starts)
        ends.append(starts + passages.size)
        ids |= {(r, index.ids[i]) for r, i in zip(text.tolist(), item.tolist())}
    return np.concatenate(begins), np.concatenate(ends), ids


def benchmark_hits(
    documents: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    gram: int = 7,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    ``hit_spans`` holds the maximal runs of words (from 0, end excluded) that
    lie in a passage of ``window`` words of some item, ``hit_items`` the
    distinct ids of those items, sorted. An item with fewer words than
    ``window`` is matched as a whole. Words are runs of letters and digits,
    without regard to the case of A-Z.

    NULL or empty texts have no words and no hits; NULL or empty items match
    nothing; an item without an id is reported as ''. Repeated documents each
    get their own result, repeated items count once per id. Without items,
    nothing is hit. Columns of ``documents`` named like the added ones are
    replaced.
    """
    spark = documents.sparkSession
    items = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")
    ).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    result = documents.drop("hit_spans", "hit_items")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(sorted((r.id, r.text) for r in rows))
        result = _search(result, text, shared, window, gram)
    return result


def _search(documents: DataFrame, text: str, shared, window: int, gram: int) -> DataFrame:
    built = []

    def search(part: pa.RecordBatch) -> list[pa.Array]:
        if not built:
            built.append(_index(shared.value, window, gram))
        index = built[0]
        words = words_of(part.column(text), LETTERS)
        begin, end, ids = _find(words, index, window, gram)
        if "hit_spans" in part.schema.names:
            for r, (earlier, names) in enumerate(zip(part.column("hit_spans").to_pylist(), part.column("hit_items").to_pylist())):
                ids |= {(r, x) for x in names}
                begin = np.append(begin, [words.rows[r] + x["begin"] for x in earlier]).astype(np.int64)
                end = np.append(end, [words.rows[r] + x["end"] for x in earlier]).astype(np.int64)
        begin, end = spans(covered(begin, end, len(words.hashes)), words.rows)
        row = np.searchsorted(words.rows, begin, "right") - 1
        ids = sorted(ids)
        texts = len(words.counts)
        return [
            pa.array(words.counts, pa.int64()),
            list_array(
                pa.StructArray.from_arrays(
                    [pa.array(begin - words.rows[row], pa.int64()), pa.array(end - words.rows[row], pa.int64())],
                    ["begin", "end"],
                ),
                np.bincount(row, minlength=texts),
            ),
            list_array(
                pa.array([x for _, x in ids], pa.string()),
                np.bincount(np.array([r for r, _ in ids], np.int64), minlength=texts),
            ),
        ]

    return with_columns_from_text(documents, text, search, _ADDED)


def hit_words() -> Column:
    """Number of a document's words inside benchmark passages, from a result of ``benchmark_hits``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])


def is_contaminated(one_in: int = 20) -> Column:
    """True when at least one in ``one_in`` words, and not none, lies inside a benchmark passage."""
    return (hit_words() > 0) & (one_in * hit_words() >= F.col("n_words"))
