"""Remove passages that repeat text of earlier documents.

Each document is parsed greedily relative to a reference (relative Lempel-Ziv
parsing): all documents with a smaller id. The parse writes the repeated parts
of a document as factors, each a copy of one stretch of an earlier document. A
factor is followed in that document as far as the copy goes.

A suffix index of the whole corpus would not fit any machine, so the reference
is indexed in blocks. Every window of ``window`` words has a smallest word
n-gram, its anchor; consecutive windows with the same anchor form a block.
Where blocks begin and end depends on the words alone, so copies of a passage
are cut into the same blocks wherever they stand. Looking up a document's
blocks gives the places from which its factors grow. Where a factor ends inside
a block that the reference has only in another version, the windows of that
block are looked up one by one.

Each version of a block is looked up once, at its first document. A passage
that stands in a third of all documents costs one row per document and block,
never a pair of documents, and these rows are dealt to many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored
from eventlens.llm.text import (
    NO_GRAM,
    SPACED,
    covered,
    grams,
    hash_spans,
    join_words,
    list_array,
    rows_from_text,
    signed,
    sliding,
    sums,
    unused,
    with_columns_from_text,
    words_of,
)

# Tasks over which the rows of a frequent block, anchor or window are dealt.
SPREAD = 64
# A key is frequent if it has more than one in so many rows, so there are never more such keys.
FREQUENT_KEYS = 10_000

# The bits of a place that hold the word number.
_WORD = 2**32 - 1

_BLOCKS = "anchor long, block long, id long, part int, start int, windows int"
_WINDOWS = "hash long, id long, part int, start int, block long, offset int"
_FACTORS = "array<struct<begin:int,end:int,source:long,source_begin:int>>"


def _blocks(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """One row per block: its anchor, the hash of all its words, and where it stands."""

    def cut(part: pa.RecordBatch) -> list[np.ndarray]:
        words = words_of(part.column("text"), SPACED)
        anchors = sliding(np.minimum, grams(words, gram), window - gram + 1, NO_GRAM)
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        whole = np.flatnonzero(words.rows[text + 1] - np.arange(len(text)) >= window)
        new = np.ones(len(whole), bool)
        new[1:] = (anchors[whole[1:]] != anchors[whole[:-1]]) | (text[whole[1:]] != text[whole[:-1]])
        start = whole[new]
        windows = np.diff(np.append(np.flatnonzero(new), len(whole)))
        text = text[start]
        return [
            signed(anchors[start]),
            signed(hash_spans(words.hashes, start, start + windows + window - 1)),
            part.column("id").to_numpy()[text],
            part.column("part").to_numpy()[text],
            start - words.rows[text],
            windows,
        ]

    return rows_from_text(texts, "text", cut, _BLOCKS)


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """The single windows of the blocks listed in ``blocks``."""

    def expand(part: pa.RecordBatch) -> list[np.ndarray]:
        words = words_of(part.column("text"), SPACED)
        listed = part.column("blocks")
        text = np.repeat(np.arange(part.num_rows), listed.value_lengths().to_numpy())
        flat = listed.flatten()
        start, size, block = (flat.field(i).to_numpy() for i in range(3))
        offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at = np.repeat(words.rows[text] + start, size) + offset
        return [
            signed(hash_spans(words.hashes, at, at + window)),
            np.repeat(part.column("id").to_numpy()[text], size),
            np.repeat(part.column("part").to_numpy()[text], size),
            at - np.repeat(words.rows[text], size),
            np.repeat(block, size),
            offset,
        ]

    return rows_from_text(texts, "text", expand, _WINDOWS)


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key: ``n`` rows, ``first_id`` and ``last_id`` of its documents, and its ``place`` in the first one.

    ``place`` packs the text's hash and the word number into one long.
    """
    place = F.shiftleft(F.col("part").cast("long"), 32).bitwiseOR(F.col("start").cast("long"))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min_by(place, "id").alias("place"),
    )


def _with_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with the ``totals`` of their key; the rows of a frequent key are dealt to ``SPREAD`` tasks."""
    everything = totals.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT_KEYS > everything
    marked = F.broadcast(totals.where(frequent).select(key, F.lit(SPREAD).alias("deals")))
    deal = F.when(F.col("deals").isNotNull(), F.pmod(F.xxhash64("id", "start"), F.lit(SPREAD))).otherwise(0).cast("int")
    deals = F.explode(F.sequence(F.lit(0), F.when(frequent, SPREAD - 1).otherwise(0)))
    dealt = rows.join(marked, key, "left").withColumn("deal", deal).drop("deals")
    return dealt.join(totals.withColumn("deal", deals).drop("n"), [key, "deal"]).drop("deal")


def _matches(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Stretches of each text that an earlier document, ``source``, has too.

    ``shift`` is the place there of the stretch's first word, less ``begin``.
    """
    several = "first_id < last_id"
    blocks = _blocks(texts, window, gram)
    # Most anchors occur in one document only; their blocks cannot be repeats.
    anchors = stored(_totals(blocks, "anchor").where(several).select("anchor", "n"), "shared_anchors")
    blocks = stored(_with_totals(blocks, anchors, "anchor"), "shared_blocks")

    versions = stored(_totals(blocks, "anchor", "block", "windows"), "block_versions")
    copies = (
        _with_totals(blocks, versions.where(several).select("block", "n", "first_id", "place"), "block")
        .where("first_id < id")
        .selectExpr("id", "part", "start AS begin", f"start + windows + {window - 1} AS end", "first_id AS source", "place - start AS shift")
    )

    firsts = versions.selectExpr(
        "anchor", "block", "windows", "first_id AS id", "int(shiftright(place, 32)) AS part", f"int(place & {_WORD}) AS start"
    )
    edged = stored(_totals(firsts, "anchor").where(several).select("anchor", "n"), "edge_anchors")
    listed = (
        _with_totals(firsts, edged, "anchor")
        .groupBy("id", "part")
        .agg(F.collect_list(F.struct("start", "windows", "block")).alias("blocks"))
    )
    windows = stored(_windows(texts.join(listed, ["id", "part"]), window), "block_windows")
    known = stored(_totals(windows, "hash").where(several).select("hash", "n", "first_id", "place"), "shared_windows")
    # Windows less than their own length apart that continue the same place are one stretch.
    stretches = (
        _with_totals(windows, known, "hash")
        .where("first_id < id")
        .groupBy("block", "id", "first_id", F.expr("place - offset").alias("shift"), F.expr(f"offset div {window}").alias("near"))
        .agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    )
    edges = blocks.join(stretches, ["block", "id"]).selectExpr(
        "id", "part", "start + low AS begin", f"start + high + {window} AS end", "first_id AS source", "shift - start AS shift"
    )
    return copies.union(edges)


def parse(begins: np.ndarray, ends: np.ndarray, origins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy parse of texts laid end to end, from the matches known in them.

    Matches of one origin continue each other in the same earlier document.
    Those that overlap or touch are joined, so that each reaches as far as the
    copy goes. From left to right, the parse then takes the match that reaches
    furthest of all that begin at or before the end of the last factor, or the
    next one if none leads on. A factor may thus begin inside the one before:
    this finds the windows across their boundary.

    Returns begin and end of each factor, and the index of a match it begins with.
    """
    if not len(begins):
        return begins, ends, np.empty(0, np.int64)
    order = np.lexsort((begins, origins))
    begin, end, origin = begins[order], ends[order], origins[order]
    # Ends grow along each origin; a match starts a new stretch where it lies beyond all before it.
    rank = np.cumsum(np.append(0, origin[1:] != origin[:-1])) * (ends.max() + 1)
    reach = np.maximum.accumulate(end + rank)
    new = np.append(True, (begin + rank)[1:] > reach[:-1])
    heads = np.flatnonzero(new)
    begin, end, match = begin[heads], (reach - rank)[np.append(heads[1:], len(new)) - 1], order[heads]

    order = np.argsort(begin, kind="stable")
    begin, end, match = begin[order], end[order], match[order]
    furthest = np.maximum.accumulate(end)
    best = np.maximum.accumulate(np.where(end > np.append(-1, furthest[:-1]), np.arange(len(end)), 0))
    # How many matches begin at or before the end of each one.
    within = np.searchsorted(begin, end, "right")
    taken = []
    at = best[np.searchsorted(begin, begin[0], "right") - 1]
    while True:
        taken.append(at)
        after = within[at]
        if end[best[after - 1]] > end[at]:
            at = best[after - 1]
        elif after < len(begin):
            at = best[np.searchsorted(begin, begin[after], "right") - 1]
        else:
            return begin[taken], end[taken], match[taken]


def remove_repeats(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 50, gram: int = 10
) -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed``, ``kept_text`` and ``factors``.

    A word is removed when it lies in ``window`` consecutive words that also
    stand in a document with a smaller id. Words are separated by white space
    and compared as they are. ``kept_text`` joins the other words by single
    spaces; repeats are judged on the original texts, not on what is left.
    ``factors`` lists the removed passages by their words, from 0: each equals the
    words from ``source_begin`` on of the document with id ``source``. Where that
    document has the words several times, this is any one of the places.

    NULL and empty texts have no words. A document without an id counts as the
    last one. Rows that share an id are never repeats of each other. Columns of
    ``documents`` named like the added ones are replaced.
    """
    key, part, found = (unused(documents, name) for name in ("id", "part", "repeats"))
    keyed = documents.withColumns(
        {key: F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)), part: F.hash(F.col(text))}
    )
    texts = keyed.select(F.col(key).alias("id"), F.col(part).alias("part"), F.col(text).alias("text"))
    repeats = (
        _matches(texts, window, gram)
        .groupBy("id", "part")
        .agg(F.collect_set(F.struct("begin", "end", "source", "shift")).alias(found))
        .select(F.col("id").alias(key), F.col("part").alias(part), found)
    )

    def cut(rows: pa.RecordBatch) -> list[pa.Array]:
        words = words_of(rows.column(text), SPACED)
        listed = rows.column(found)
        row = np.repeat(np.arange(rows.num_rows), listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        begins, ends, source, shift = (listed.flatten().field(i).to_numpy() for i in range(4))
        origins = np.unique(np.stack([row, source, shift]), axis=1, return_inverse=True)[1].reshape(-1)
        low, high, match = parse(begins + words.rows[row], ends + words.rows[row], origins)
        gone = covered(low, high, len(words.hashes))
        first = words.rows[row[match]]
        factors = pa.StructArray.from_arrays(
            [
                pa.array(low - first, pa.int32()),
                pa.array(high - first, pa.int32()),
                pa.array(source[match], pa.int64()),
                pa.array((shift + begins)[match] & _WORD, pa.int32()),
            ],
            ["begin", "end", "source", "source_begin"],
        )
        return [
            pa.array(words.counts, pa.int64()),
            pa.array(sums(gone, words.rows), pa.int64()),
            join_words(words, ~gone),
            list_array(factors, np.bincount(row[match], minlength=rows.num_rows)),
        ]

    joined = keyed.join(repeats, [key, part], "left")
    added = f"n_words long, n_removed long, kept_text string, factors {_FACTORS}"
    return with_columns_from_text(joined, text, cut, added).drop(key, part, found)
