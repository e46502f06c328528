"""Hard negatives for contrastive training: other labels that look almost as near as a true match.

An anchor's positives are the nearest vectors of its own label. A hard negative of
a positive has another label and a score from 80% to 100% of the positive's, so it is
hard to tell apart but not nearer than the true match. Scores are inner products of
whole numbers, so order and ties are exact.

Vectors are searched through an inverted multi-index. Each half of a vector belongs to
the nearest of a few centres, and the two centres form its cell. For an anchor, the
score in a cell is at most the sum of two bounds, one for each half: the score of the
centre, and the anchor's length times the distance of the cell's farthest member. A heap
walks through both sorted lists of bounds and gives the cells from the highest sum down.
The search ends as soon as no cell left can change the result, so it is exact.

Anchors are dealt into blocks of bounded size, and all vectors into a fixed number of
groups. Each block meets each group in one place, where the vectors stream by. No task
holds more than a block of anchors and one run of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The centres are fitted to so many vectors at most, drawn by a hash of their ids.
SAMPLE = 4096
CENTRES = 8
ANCHORS_IN_BLOCK = 16_384
GROUPS = 16
# Vectors searched at once in a task.
RUN = 32_768


def whole_numbers(vector: Column, steps: int = 256) -> Column:
    """``floor(steps * x)`` of each component; NULL for NULL vectors and those with a NULL or non-finite component."""
    value = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(value, lambda x: F.floor(steps * x)))


def fit_centres(vectors: np.ndarray, centres: int = CENTRES, rounds: int = 10) -> list[np.ndarray]:
    """Centres of the left and of the right halves (k-means)."""
    half = vectors.shape[1] // 2
    found = []
    for part in (vectors[:, :half], vectors[:, half:]):
        middle = part[np.random.default_rng(0).permutation(len(part))[:centres]].astype(np.float64)
        for _ in range(rounds if len(part) else 0):
            nearest = _nearest(part, middle)[0]
            middle = np.array([part[nearest == i].mean(0) if (nearest == i).any() else m for i, m in enumerate(middle)])
        found.append(middle)
    return found


def _nearest(part: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = np.stack([np.sqrt(((part - c) ** 2).sum(1)) for c in centres], axis=1)
    code = apart.argmin(1)
    return code, apart[np.arange(len(part)), code]


def as_doubles(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers as doubles, where these hold all inner products exactly; else unchanged."""
    return vectors.astype(np.float64) if float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2.0**53 else vectors


def products(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, up to 64 bits."""
    if vectors.dtype == other.dtype:
        return (vectors @ other).astype(np.int64)
    return vectors.astype(np.int64) @ other.astype(np.int64)


class Index:
    """A run of vectors, ordered by cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, centres: list[np.ndarray]):
        half = vectors.shape[1] // 2
        self.centres, self.half = centres, half
        (left, far_left), (right, far_right) = (
            _nearest(part, c) for part, c in zip((vectors[:, :half], vectors[:, half:]), centres)
        )
        self.radius = [np.full(len(c), -1.0) for c in centres]
        np.maximum.at(self.radius[0], left, far_left)
        np.maximum.at(self.radius[1], right, far_right)
        cell = left * len(centres[1]) + right
        order = np.argsort(cell, kind="stable")
        self.ids, self.vectors, self.labels = ids[order], as_doubles(vectors[order]), labels[order]
        self.first = np.searchsorted(cell[order], np.arange(len(centres[0]) * len(centres[1]) + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Bound, first and last row of each cell, from the highest bound down."""
        sides = []
        for part, centres, radius in zip((anchor[: self.half], anchor[self.half :]), self.centres, self.radius):
            taken = np.flatnonzero(radius >= 0)
            bound = centres[taken] @ part + np.sqrt(part @ part) * radius[taken]
            order = np.argsort(-bound)
            # A little room for the rounding of doubles.
            sides.append((taken[order].tolist(), (bound[order] + 1e-9 * (1 + np.abs(bound[order]))).tolist()))
        (left, left_bound), (right, right_bound) = sides
        heap = [(-left_bound[0] - right_bound[0], 0, 0)] if left and right else []
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(right):
                heappush(heap, (-left_bound[i] - right_bound[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-left_bound[i + 1] - right_bound[0], i + 1, 0))
            cell = left[i] * len(self.centres[1]) + right[j]
            if self.first[cell] < self.first[cell + 1]:
                yield -bound, self.first[cell], self.first[cell + 1]


class Found(NamedTuple):
    """Scores and ids, best first: higher scores, then smaller ids."""

    scores: np.ndarray
    ids: np.ndarray

    def with_more(self, scores: np.ndarray, ids: np.ndarray) -> Found:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))
        return Found(scores[order], ids[order])

    def some(self, rows) -> Found:
        return Found(self.scores[rows], self.ids[rows])


NOTHING = Found(np.empty(0, np.int64), np.empty(0, np.int64))


def nearest_of_label(index: Index, anchor: np.ndarray, own: int, label: int, most: int, best: Found) -> Found:
    """``best`` and the vectors of the index with the anchor's label, cut to the first ``most``."""
    for bound, low, high in index.cells(anchor):
        if len(best.ids) == most and bound < best.scores[-1]:
            break
        rows = low + np.flatnonzero((index.labels[low:high] == label) & (index.ids[low:high] != own))
        if len(rows):
            best = best.with_more(products(index.vectors[rows], anchor), index.ids[rows]).some(slice(most))
    return best


def first_in_windows(found: Found, tops: np.ndarray, floors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First row, and end of the first ``most`` rows, of each window from a top score down to a floor."""
    start = np.searchsorted(-found.scores, -tops, side="left")
    return start, np.minimum(start + most, np.searchsorted(-found.scores, -floors, side="right"))


def nearest_in_windows(
    index: Index, anchor: np.ndarray, label: int, tops: np.ndarray, floors: np.ndarray, most: int, best: Found
) -> Found:
    """``best`` and the vectors of the index with other labels, cut to the first ``most`` of every window."""
    if not len(tops):
        return best
    certain = last_places(best, tops, floors, most)
    for bound, low, high in index.cells(anchor):
        if bound < certain.min():
            break
        scores = products(index.vectors[low:high], anchor)
        rows = np.flatnonzero((index.labels[low:high] != label) & (scores <= tops.max()) & (scores >= certain.min()))
        if len(rows):
            best = best.with_more(scores[rows], index.ids[low:high][rows])
            best = best.some(covered_rows(*first_in_windows(best, tops, floors, most), len(best.ids)))
            certain = last_places(best, tops, floors, most)
    return best


def last_places(found: Found, tops: np.ndarray, floors: np.ndarray, most: int) -> np.ndarray:
    """What a score must reach to enter each window: its last place, or its floor while places are free."""
    start, end = first_in_windows(found, tops, floors, most)
    full = end - start == most
    last = floors.copy()
    last[full] = found.scores[end[full] - 1]
    return last


def covered_rows(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    inside = np.zeros(size, bool)
    for a, b in zip(start, end):
        inside[a:b] = True
    return inside


class Anchors:
    """The anchors of a block: their positives' scores as windows, and what was found for each so far."""

    def __init__(self, batches: list[pa.RecordBatch], width: int, least: int, most: int):
        rows = pa.Table.from_batches(batches)
        self.ids, self.labels = (rows.column(name).to_pylist() for name in ("id", "label"))
        self.vectors = as_doubles(_matrix(rows.column("vector"), width))
        self.positives = [[(x["rank"], x["id"], x["score"]) for x in own or []] for own in rows.column("positives").to_pylist()]
        scores = [[s for *_, s in own] for own in self.positives]
        self.tops = [np.array([most * s // 100 for s in own], np.int64) for own in scores]
        self.floors = [np.array([-(-least * s // 100) for s in own], np.int64) for own in scores]
        self.found = [NOTHING] * len(self.ids)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[pa.RecordBatch]]]:
    """Cut rows sorted by place and turn into the anchors of a place, runs of its vectors, and its end."""
    held, key = [], None
    for batch in batches:
        keys = batch.column("place").to_numpy() * 2 + batch.column("turn").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            full = sum(part.num_rows for part in held) >= RUN
            if held and (keys[low] != key or (full and key % 2)):
                yield ("vectors" if key % 2 else "anchors"), held
                held = []
            if key is not None and keys[low] // 2 != key // 2:
                yield "end", []
            key = keys[low]
            held.append(batch.slice(low, high - low))
    if held:
        yield ("vectors" if key % 2 else "anchors"), held
        yield "end", []


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    vec_id: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    most: int = 100,
    sample: int = SAMPLE,
    centres: int = CENTRES,
    anchors_in_block: int = ANCHORS_IN_BLOCK,
    groups: int = GROUPS,
) -> DataFrame:
    """The first hard negatives of each anchor and positive.

    ``vector`` holds whole numbers (see ``whole_numbers``); ``is_anchor`` picks the
    anchors. Higher scores come first, ties by smaller id. An anchor's ``positives``
    are its first other rows of its label. A hard negative's score is ``least`` to
    ``most`` percent of the positive's.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score, positive_rank``; pairs without hard negatives have no row. Rows with a NULL id,
    vector or label take no part. Ids should be unique: of several anchors with one id,
    the one with the smallest label and vector counts, and rows with an anchor's id are
    never its positives. Shorter vectors count as filled up with zeros. An empty table
    gives no rows. Other columns may have any name.
    """
    known = vectors.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
        F.col(label).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("id IS NOT NULL AND vector IS NOT NULL AND label IS NOT NULL")
    size, anchors = known.agg(F.max(F.size("vector")), F.count_if("anchor")).head()
    width = max(2, size or 0)
    known = known.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow().column(0).combine_chunks()
    fitted = fit_centres(drawn.flatten().to_numpy().reshape(-1, width).astype(np.float64), centres)
    blocks = max(1, -(-anchors // anchors_in_block))

    def place(block: Column, group: Column) -> Column:
        return (block * groups + group).cast("int").alias("place")

    every_group, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, blocks))
    dealt = known.select("id", "vector", "label", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), every_block.alias("block"))
    searched = dealt.select(place(F.col("block"), F.col("group")), F.lit(1).alias("turn"), "id", "vector", "label")

    def meet(wanted: DataFrame, search, result: str) -> DataFrame:
        """Rows that ``search`` finds for the anchors in ``wanted``, from every group of vectors."""
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
        sent = wanted.select("*", block, every_group.alias("group")).select(
            place(F.col("block"), F.col("group")), F.lit(0).alias("turn"), "id", "vector", "label", "positives"
        )
        both = sent.unionByName(searched, allowMissingColumns=True)
        return both.repartition(blocks * groups, "place").sortWithinPartitions("place", "turn").mapInArrow(search, result)

    def search_with(find, rows_of, names: list[str]):
        def search(batches):
            block = None
            for what, rows in _meetings(batches):
                if what == "anchors":
                    block = Anchors(rows, width, least, most)
                elif block is not None and what == "vectors":
                    table = pa.Table.from_batches(rows)
                    ids, labels = (table.column(name).to_numpy() for name in ("id", "label"))
                    index = Index(ids, _matrix(table.column("vector"), width), labels, fitted)
                    for i in range(len(block.ids)):
                        block.found[i] = find(index, block, i)
                elif block is not None:
                    found = [row for i in range(len(block.ids)) for row in rows_of(block, i)]
                    columns = zip(*found) if found else [[]] * len(names)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)
                    block = None

        return search

    def find_positives(index: Index, block: Anchors, i: int) -> Found:
        return nearest_of_label(index, block.vectors[i], block.ids[i], block.labels[i], positives, block.found[i])

    def find_negatives(index: Index, block: Anchors, i: int) -> Found:
        return nearest_in_windows(index, block.vectors[i], block.labels[i], block.tops[i], block.floors[i], negatives, block.found[i])

    def positive_rows(block: Anchors, i: int):
        return [(block.ids[i], x, s) for s, x in zip(*(column.tolist() for column in block.found[i]))]

    def negative_rows(block: Anchors, i: int):
        found = block.found[i]
        for own, a, b in zip(block.positives[i], *first_in_windows(found, block.tops[i], block.floors[i], negatives)):
            for s, x in zip(found.scores[a:b].tolist(), found.ids[a:b].tolist()):
                yield block.ids[i], *own, x, s

    chosen = known.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.vector", "row.label")
    near = meet(
        chosen.withColumn("positives", F.lit(None).cast("array<struct<rank: long, id: long, score: long>>")),
        search_with(find_positives, positive_rows, ["id", "positive_id", "score"]),
        "id long, positive_id long, score long",
    )
    best_first = Window.partitionBy("id").orderBy(F.desc("score"), "positive_id")
    nearest = (
        near.withColumn("rank", F.row_number().over(best_first).cast("long"))
        .where(F.col("rank") <= positives)
        .groupBy("id")
        .agg(F.collect_list(F.struct("rank", F.col("positive_id").alias("id"), "score")).alias("positives"))
    )
    names = ["anchor_id", "positive_rank", "positive_id", "positive_score", "negative_id", "negative_score"]
    hard = meet(
        chosen.join(nearest, "id"),
        search_with(find_negatives, negative_rows, names),
        ", ".join(f"{name} long" for name in names),
    )
    hardest = Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(hardest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", "positive_rank")
    )
