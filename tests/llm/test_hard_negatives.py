"""Hard negatives against a search of all vectors. All vectors are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import hard_negatives
from eventlens.llm.hard_negatives import Index, fit_centres, mine_hard_negatives, whole_numbers


def plain(rows, anchors, least=80, positives=5, negatives=5):
    known = [r for r in rows if None not in r[:3]]
    width = max((len(v) for _, v, _ in known), default=0)
    known = [(i, list(v) + [0] * (width - len(v)), y) for i, v, y in known]
    for own, vector, label in sorted(set((i, tuple(v), y) for i, v, y in known if i in anchors)):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, v, y in known)
        same = [(i, -s) for s, i, y in scored if y == label and i != own][:positives]
        for other, score in same:
            hard = [(i, -s) for s, i, y in scored if y != label and least * score <= -100 * s <= 100 * score][:negatives]
            for rank, (i, s) in enumerate(hard, 1):
                yield own, other, rank, i, score, s


def clustered(seed: int, size: int, width: int) -> list:
    draw = random.Random(seed)
    middle = [[draw.randint(-60, 60) for _ in range(width)] for _ in range(6)]
    return [(i, [x + draw.randint(-9, 9) for x in draw.choice(middle)], draw.randrange(3)) for i in range(size)]


@pytest.mark.parametrize("options", [{}, {"groups": 3, "anchors_in_block": 7, "centres": 3, "sample": 50}])
def test_hard_negatives_equal_a_search_of_all_vectors(spark, monkeypatch, options):
    rows = clustered(1, 400, 9)
    rows += [(1000 + i, [5, 5], 0) for i in range(8)] + [(1100 + i, [5, 5, 0], 1) for i in range(8)]  # ties, short vectors
    rows += [(2000, None, 1), (2001, [1] * 9, None), (None, [1] * 9, 1), (2002, [], 1), (2003, [10**9] * 9, 2), (2004, [-1] * 9, 2)]
    rows += [(7, rows[7][1], rows[7][2])]  # a repeated row
    anchors = {*range(0, 400, 10), 1000, 1104, 2000, 2001, 2002, 2003, 2004}
    monkeypatch.setattr(hard_negatives, "RUN", 40)
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, label int").withColumn("place", F.lit("x")).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id").isin(list(anchors)), **options)
    expected = Counter(plain(rows, anchors))
    assert Counter(map(tuple, found.drop("positive_rank").collect())) == expected and len(expected) > 300
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


def test_cells_come_from_the_highest_bound_down_and_hold_what_it_says():
    vectors = np.array([v for _, v, _ in clustered(2, 3000, 10)])
    index = Index(np.arange(3000), vectors, np.zeros(3000, int), fit_centres(vectors.astype(float)))
    visited, last = 0, np.inf
    for bound, low, high in index.cells(vectors[0].astype(float)):
        assert bound <= last and (index.vectors[low:high] @ vectors[0]).max() <= bound
        visited, last = visited + high - low, bound
    assert visited == 3000


def test_a_search_of_clustered_vectors_ends_early(monkeypatch):
    vectors = np.array([v for _, v, _ in clustered(3, 3000, 10)])
    index = Index(np.arange(3000), vectors, np.zeros(3000, int), fit_centres(vectors.astype(float)))
    looked = []
    exact = hard_negatives.products
    monkeypatch.setattr(hard_negatives, "products", lambda v, a: looked.append(len(v)) or exact(v, a))
    hard_negatives.nearest_of_label(index, vectors[0].astype(float), 0, 0, 5, hard_negatives.NOTHING)
    assert 0 < sum(looked) < 1500


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(whole_numbers(F.col("v"))).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None, []]
