"""Words and word n-grams of whole columns of texts, as numpy arrays.

Tasks receive texts as Arrow batches. The functions here find the words of all
texts of a batch at once, from the UTF-8 bytes, and give every word and every
run of n words a 64-bit hash that is the same in all tasks. Separators are
ASCII in both word rules, so bytes and characters agree on where words end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts of one Arrow batch are handled in slices of about this many bytes, so
# the working arrays stay small whatever the batch holds.
SLICE_BYTES = 2_000_000

# Bytes hashed at once.
_PART_BYTES = 500_000

NO_GRAM = np.uint64(2**64 - 1)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits of the input."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = np.arange(256)
_CASED = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_FOLDED = _CASED.copy()
_FOLDED[65:91] = _CASED[97:123]


class WordRule(NamedTuple):
    """Which bytes belong to words, and the value of each byte in a word's hash."""

    in_word: np.ndarray
    values: np.ndarray


# Words between white space, case kept.
SPACED = WordRule(~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))), _CASED)
# Runs of letters and digits, A-Z read as a-z; every non-ASCII character counts as a letter.
LETTERS = WordRule(
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122)),
    _FOLDED,
)


class Words(NamedTuple):
    """Words of several texts in order: byte spans in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least n of them."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return have


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of ``values``; equal spans give equal hashes wherever they stand."""
    if not len(starts):
        return np.empty(0, np.uint64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_ODD, len(values))[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_ODD_INVERSE, len(values))[starts])


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash per span of bytes, each byte taken by its value. Works through the data in small parts."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        until = max(at + 1, np.searchsorted(ends, base + _PART_BYTES))
        stop = ends[until - 1]
        if stop - base > 2 * _PART_BYTES:
            digest = hashlib.blake2b(_fold(data[base:stop], values).tobytes(), digest_size=8).digest()
            out[at] = int.from_bytes(digest, "little")
        else:
            out[at:until] = hash_spans(values[data[base:stop]], starts[at:until] - base, ends[at:until] - base)
        at = until
    return out


def _fold(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Bytes with capital letters lowered where ``values`` treats them alike."""
    return np.where((data >= 65) & (data <= 90), data + 32, data) if values[65] == values[97] else data


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each (one more than texts); NULL is empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True, cut where a text begins."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inside[first]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    closes[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


def words_of(texts: pa.Array, rule: WordRule) -> Words:
    data, offsets = text_bytes(texts)
    starts, ends = spans(rule.in_word[data], offsets)
    hashes = hash_bytes(data, starts, ends, rule.values)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def grams(words: Words, n: int) -> np.ndarray:
    """Hash of the n words from each word on; ``NO_GRAM`` where the text has fewer left."""
    total = len(words.hashes)
    out = np.full(total, NO_GRAM)
    if total >= n:
        at = np.arange(total - n + 1)
        out[: total - n + 1] = np.minimum(hash_spans(words.hashes, at, at + n), NO_GRAM - np.uint64(1))
    left = np.repeat(words.rows[1:], words.counts) - np.arange(total)
    out[left < n] = NO_GRAM
    return out


def sliding(best: Callable, x: np.ndarray, width: int, beyond: np.uint64) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of each value and the ``width - 1`` after it."""
    span = 1
    while span < width:
        step = min(span, width - span)
        x = best(x, np.concatenate([x[step:], np.full(min(step, len(x)), beyond)]))
        span += step
    return x


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """True where a hash is the smallest of some ``width`` neighbouring ones.

    Two texts that share ``width`` consecutive n-grams therefore keep a common
    one among them.
    """
    lowest = sliding(np.minimum, hashes, width, NO_GRAM)
    return (sliding(np.maximum, lowest[::-1], width, np.uint64(0))[::-1] == hashes) & (hashes != NO_GRAM)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def with_columns_from_text(
    df: DataFrame, column: str, make: Callable[[pa.RecordBatch], list[pa.Array]], added: str
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed by ``make`` from each slice of rows.

    A column of ``df`` that has the name of an added one is replaced.
    """
    fields = T.StructType.fromDDL(added).fields
    rows = df.drop(*(f.name for f in fields))
    names = [*rows.columns, *(f.name for f in fields)]

    kept = [i for i, name in enumerate(df.columns) if name in set(rows.columns)]

    def run(batches):
        for batch in batches:
            for part in slices(batch, column):
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *make(part)], names)

    return df.mapInArrow(run, T.StructType([*rows.schema.fields, *fields]))


def rows_from_text(df: DataFrame, column: str, make: Callable[[pa.RecordBatch], list], schema: str) -> DataFrame:
    """Rows that ``make`` finds in each slice of ``df``, given as one array per column of the DDL string ``schema``."""

    def run(slices_):
        for part in slices_:
            yield make(part)

    return rows_from_slices(df, column, run, schema)


def rows_from_slices(
    df: DataFrame, column: str, run: Callable[[Iterator[pa.RecordBatch]], Iterator[list]], schema: str
) -> DataFrame:
    """As ``rows_from_text``, but ``run`` gets all slices of a partition, one after another."""
    fields = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def task(batches):
        for found in run(part for batch in batches for part in slices(batch, column)):
            yield pa.RecordBatch.from_arrays(
                [x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(found, arrow)], schema=arrow
            )

    return df.mapInArrow(task, fields)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return hashes.view(np.int64)


def list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Lists of the given sizes over consecutive values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given where each text's values begin."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]


def covered(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True for the positions inside any of the half-open spans."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, begins, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's words for which ``kept`` is True, joined by single spaces."""
    word = np.flatnonzero(kept)
    rows = np.searchsorted(word, words.rows)
    sizes = words.ends[word] - words.starts[word] + 1
    last = rows[1:][np.diff(rows) > 0] - 1
    sizes[last] -= 1
    ends = np.cumsum(sizes)
    at = np.arange(sizes.sum()) + np.repeat(words.starts[word] - (ends - sizes), sizes)
    data = words.data[np.minimum(at, max(len(words.data) - 1, 0))]
    gap = np.ones(len(word), bool)
    gap[last] = False
    data[ends[gap] - 1] = 32
    offsets = np.concatenate([[0], ends])[rows].astype(np.int32)
    return pa.StringArray.from_buffers(len(rows) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
