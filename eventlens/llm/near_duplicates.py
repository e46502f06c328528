"""Group documents whose texts are equal or nearly so.

Texts are compared as weighted sets of shingles, runs of five words. A
shingle's weight is its count in the text times its inverse document frequency
(TF-IDF), so wording that many documents share counts for less.

Candidates come from improved consistent weighted sampling. Shingles are dealt
into bins, and each bin keeps one shingle, drawn so that two texts keep the
same one with a probability equal to their weighted Jaccard similarity there.
Texts that agree in all bins of some band meet in a bucket. A second set of
bands is drawn with equal weights: copies of a common text that each have
wording of their own are alike in most shingles, but not in most of the weight.
Candidate pairs are then compared by both similarities of their whole texts.

A bucket can hold a large share of all texts. In small buckets every pair is
compared. In larger ones each text is compared with the bucket's centre, the
text that shares most buckets with others; copies of one original link to it
there. Where that leaves several classes in a large bucket, the texts outside
its main class are compared with all others of the bucket, in blocks of texts
that tasks take independently. A link that misses the centre is found there.
Equal texts are one text from the start, and copies that the centre has linked
are not compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.storage import stored
from eventlens.llm.text import LETTERS, NO_GRAM, Words, grams, hash_spans, mix, rows_from_slices, rows_from_text, signed, unused, words_of

SHINGLE = 5
# Bands and samples per band, by TF-IDF weight and with equal weights. Equal
# weights let wording that many texts share decide more bins, so these bands are
# longer, to keep texts apart that have only such wording in common.
WEIGHTED_BANDS = 20, 3
EQUAL_BANDS = 25, 4
# Document frequencies are kept for so many classes of shingles, by hash.
FEATURE_BITS = 18
# Buckets up to this size have all their pairs compared.
SMALL_BUCKET = 8
# Texts of a large bucket that a task compares at once with as many others.
BLOCK = 64

_GRAM_BITS = np.uint64(44)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, shingle and count of the distinct shingles, sorted. A shorter text is one shingle."""
    hashes = grams(words, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    hashes[words.rows[short]] = hash_spans(words.hashes, words.rows[short], words.rows[short + 1])
    text = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    real = hashes != NO_GRAM
    keys, counts = np.unique(text[real] << _GRAM_BITS | hashes[real] >> np.uint64(64) - _GRAM_BITS, return_counts=True)
    return (keys >> _GRAM_BITS).astype(np.int64), keys & (np.uint64(1) << _GRAM_BITS) - np.uint64(1), counts


def _feature(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> _GRAM_BITS - np.uint64(FEATURE_BITS)).astype(np.int64)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of every class of shingles: ln((1 + n) / (1 + with it)) + 1."""

    def count(parts):
        found = np.zeros(1 << FEATURE_BITS, np.int64)
        documents = 0
        for part in parts:
            text, shingle, _ = _shingles(words_of(part.column("text"), LETTERS))
            found += np.bincount(np.unique(text << FEATURE_BITS | _feature(shingle)) & (1 << FEATURE_BITS) - 1, minlength=len(found))
            documents += part.num_rows
        some = np.flatnonzero(found)
        yield [np.append(some, -1), np.append(found[some], documents)]

    counts = rows_from_slices(texts, "text", count, "feature int, documents long")
    # At most 2^18 + 1 rows, whatever the size of the corpus.
    rows = counts.groupBy("feature").agg(F.sum("documents").alias("documents")).toPandas()
    known = rows[rows.feature >= 0]
    frequency = np.zeros(1 << FEATURE_BITS)
    frequency[known.feature] = known.documents
    total = rows.documents[rows.feature < 0].sum()
    return (np.log((1 + total) / (1 + frequency)) + 1).astype(np.float32)


def _uniform(hashes: np.ndarray, draw: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers between 0 and 1 for each hash."""
    bits = mix(hashes + np.uint64(draw * 0xD1342543DE82EF95 % 2**64))
    return ((bits >> np.uint64(32)) + 0.5) / 2**32, ((bits & np.uint64(2**32 - 1)) + 0.5) / 2**32


def sample(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, bins: int) -> np.ndarray:
    """Improved consistent weighted sampling: one sample per text and bin.

    A bin without shingles takes over the sample of another bin of its text,
    in an order that is the same for all texts. Rows of texts without shingles
    are zero.
    """
    gamma, scale = (-np.log(a * b) for a, b in (_uniform(shingle, 1), _uniform(shingle, 2)))
    shift, _ = _uniform(shingle, 3)
    step = np.floor(np.log(weight) / gamma + shift)
    rank = np.log(scale) - gamma * (step - shift) - gamma
    cell = text * bins + (shingle * np.uint64(bins) >> _GRAM_BITS).astype(np.int64)
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(cell)))) if len(cell) else rank
    won = rank == best
    samples = np.zeros(texts * bins, np.uint64)
    samples[cell[won]] = mix(shingle[won] + step[won].astype(np.int64).astype(np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)
    samples = samples.reshape(texts, bins)
    original = samples != 0
    for turn in range(1, 1000):
        row, bin_ = np.nonzero((samples == 0) & original.any(1, keepdims=True))
        if not len(row):
            break
        other = (mix(np.uint64(turn * bins) + bin_.astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        other = other if turn < 500 else (bin_ + turn) % bins
        samples[row, bin_] = np.where(original[row, other], samples[row, other], 0)
    return samples


def band_keys(texts: pa.Array, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key per text and band, and whether each text has shingles at all."""
    text, shingle, count = _shingles(words_of(texts, LETTERS))
    keys, first = [], 0
    for weight, (bands, rows) in (
        (count * frequency[_feature(shingle)], WEIGHTED_BANDS),
        (np.ones(len(count)), EQUAL_BANDS),
    ):
        samples = sample(text, shingle, weight, len(texts), bands * rows)
        key = np.repeat(np.arange(first, first + bands, dtype=np.uint64)[None, :], len(texts), 0)
        for row in range(rows):
            key = mix(key + samples[:, row::rows])
        keys.append(key)
        first += bands
    return np.concatenate(keys, 1), np.bincount(text, minlength=len(texts)) > 0


def _texts(documents: DataFrame, frequencies) -> DataFrame:
    """One row per different text: ``id``, ``digest``, its first document, and its bands."""

    def bands(part: pa.RecordBatch) -> list:
        keys, some = band_keys(part.column("text"), frequencies.value)
        return [part.column("digest"), part.column("doc_id"), [signed(x) if s else [] for x, s in zip(keys, some)]]

    found = rows_from_text(documents, "text", bands, "digest binary, doc_id long, bands array<long>")
    return stored(
        found.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
        .withColumn("id", F.monotonically_increasing_id()),
        "different_texts",
    )


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """``id``, ``bucket`` and the bucket's ``size``, where it holds several texts."""
    placed = texts.select("id", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(placed.join(buckets, "bucket"), "shared_buckets")


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of ids: all pairs of small buckets, and each text of a large one with its centre."""
    small = shared.where(F.col("size") <= SMALL_BUCKET)
    pairs = small.alias("x").join(small.alias("y"), "bucket").where("x.id < y.id").selectExpr("x.id AS a", "y.id AS b")

    # Who shares most buckets with others is closest to what they are copies of.
    company = shared.groupBy("id").agg(F.sum("size").alias("company"))
    large = shared.where(F.col("size") > SMALL_BUCKET).join(company, "id")
    centres = large.groupBy("bucket").agg(F.max_by("id", F.struct("company", "id")).alias("centre"))
    spokes = large.join(centres, "bucket").where("id <> centre")
    return pairs.union(spokes.selectExpr("least(id, centre)", "greatest(id, centre)")).distinct()


def _blocks_between(shared: DataFrame, found: DataFrame, wording: DataFrame) -> DataFrame:
    """Blocks of texts, ``some`` and ``others``, that still have to be compared with each other.

    ``found`` has the ``component`` of every text linked so far. In each large
    bucket with several classes, the texts outside its largest class meet all
    texts of the bucket. Buckets that hold a single class are settled.
    """
    large = (
        shared.where(F.col("size") > SMALL_BUCKET)
        .join(found, "id", "left")
        .select("bucket", "size", "id", F.coalesce("component", "id").alias("component"))
    )
    mixed = (
        large.groupBy("bucket", "component")
        .agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("bucket")
        .agg(F.max(F.struct("texts", "component")).alias("main"), F.count(F.lit(1)).alias("classes"))
        .where("classes > 1")
    )
    unsettled = stored(large.join(mixed, "bucket").join(wording, "id"), "unsettled_buckets")

    def blocks(rows: DataFrame, texts: Column, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.ceil(texts / BLOCK))
        return rows.groupBy("bucket", block.alias(f"{name}_block")).agg(
            F.collect_list(F.struct("id", "component", "text")).alias(name)
        )

    outside = unsettled.where(F.col("component") != F.col("main.component"))
    return blocks(outside, F.col("size") - F.col("main.texts"), "some").join(blocks(unsettled, F.col("size"), "others"), "bucket")


def block_similarities(left: pa.Array, right: pa.Array, frequency: np.ndarray) -> np.ndarray:
    """The larger of weighted and plain Jaccard similarity, for each text of ``left`` (rows) and of ``right``.

    The n-th occurrence of a shingle counts as an element of its own, which
    turns the weighted similarity into sums over common elements, and these
    into products of matrices.
    """
    text, shingle, count = _shingles(words_of(pa.concat_arrays([left, right]), LETTERS))
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    text, shingle = np.repeat(text, count), np.repeat(shingle, count)
    order = np.lexsort((turn, shingle))
    text, shingle, turn = text[order], shingle[order], turn[order]
    element = np.cumsum((np.diff(shingle, prepend=shingle[:1]) != 0) | (np.diff(turn, prepend=turn[:1]) != 0))
    weights = np.stack([frequency[_feature(shingle)].astype(float), (turn == 0).astype(float)])
    n = len(left) + len(right)
    total = np.stack([np.bincount(text, w, n) for w in weights])
    # What only one text holds counts in its total, but is never shared.
    common = np.bincount(element)[element] > 1
    text, weights = text[common], weights[:, common]
    element = np.unique(element[common], return_inverse=True)[1]
    shared = np.zeros((2, len(left), len(right)))
    # Few elements at a time, so that long texts do not make large matrices.
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        a, b = np.searchsorted(element, [low, low + 4096])
        width = element[b - 1] - low + 1
        present = np.zeros((n, width))
        present[text[a:b], element[a:b] - low] = 1
        for kind in range(2):
            weight = np.zeros(width)
            weight[element[a:b] - low] = weights[kind, a:b]
            shared[kind] += (present[: len(left)] * weight) @ present[len(left) :].T
    either = total[:, : len(left), None] + total[:, None, len(left) :] - shared
    return (shared / np.maximum(either, 1e-9)).max(0)


def similarities(left: pa.Array, right: pa.Array, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted and plain Jaccard similarity of each pair of texts."""
    keys, weights = [], []
    for texts in (left, right):
        text, shingle, count = _shingles(words_of(texts, LETTERS))
        keys.append(text.astype(np.uint64) << _GRAM_BITS | shingle)
        weights.append(count * frequency[_feature(shingle)])
    both, at_left, at_right = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    pair = [(k >> _GRAM_BITS).astype(np.int64) for k in (*keys, both)]
    n = len(left)

    def ratio(one, other, common):
        shared = np.bincount(pair[2], common, n)
        return shared / np.maximum(np.bincount(pair[0], one, n) + np.bincount(pair[1], other, n) - shared, 1e-9)

    weighted = ratio(*weights, np.minimum(weights[0][at_left], weights[1][at_right]))
    return weighted, ratio(np.ones(len(keys[0])), np.ones(len(keys[1])), np.ones(len(both)))


def _classified(documents: DataFrame, doc_id: str, text: str, least_similarity: float) -> tuple[DataFrame, str]:
    """``documents`` with their classes, and the name of the added column with a digest of each text."""
    spark = documents.sparkSession
    digest = unused(documents, "digest")
    keyed = documents.drop("class_id", "class_links", "class_first").withColumn(
        digest, F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    )
    narrow = keyed.select(F.col(digest).alias("digest"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    frequency = inverse_frequencies(narrow.select("text"))
    frequencies = spark.sparkContext.broadcast(frequency)
    texts = _texts(narrow, frequencies)

    shared = _shared_buckets(texts)
    ids = texts.select("id", "digest").join(shared.select("id").distinct(), "id")
    wording = stored(
        narrow.select("digest", "text").join(ids, "digest").dropDuplicates(["digest"]).select("id", "text"), "candidate_texts"
    )

    def compare(part: pa.RecordBatch) -> list[np.ndarray]:
        weighted, plain = similarities(part.column("text"), part.column("other"), frequencies.value)
        linked = np.maximum(weighted, plain) >= least_similarity
        return [part.column(c).to_numpy()[linked] for c in ("a", "b")]

    def compare_blocks(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                some, others = (batch.column(c)[row].values for c in ("some", "others"))
                near = block_similarities(some.field("text"), others.field("text"), frequencies.value) >= least_similarity
                (a, a_class), (b, b_class) = ([x.field(c).to_numpy() for c in ("id", "component")] for x in (some, others))
                i, j = np.nonzero(near & (a_class[:, None] != b_class))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a[i], b[j])), pa.array(np.maximum(a[i], b[j]))], ["a", "b"]
                )

    pairs = stored(_candidates(shared), "candidate_pairs")
    compared = pairs.join(wording.selectExpr("id AS a", "text"), "a").join(wording.selectExpr("id AS b", "text AS other"), "b")
    links = stored(rows_from_text(compared, "text", compare, "a long, b long"), "text_links")
    found = components(links)
    between = _blocks_between(shared, found, wording).select("some", "others")
    more = stored(between.mapInArrow(compare_blocks, "a long, b long").distinct(), "text_links")
    if not more.isEmpty():
        links = links.union(more).distinct()
        found = components(links)
    degree = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("class_links"))
    member = (
        texts.select("id", "digest", "doc_id")
        .join(found, "id", "left")
        .join(degree, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    firsts = member.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("first"))
    classes = member.join(firsts, "component").select(
        F.col("digest").alias(digest),
        F.col("first.doc_id").alias("class_id"),
        F.coalesce("class_links", F.lit(0)).alias("class_links"),
        (F.col("id") == F.col("first.id")).alias("class_first"),
    )
    first = F.col("class_first") & F.col(doc_id).cast("long").eqNullSafe(F.col("class_id"))
    return keyed.join(classes, digest).withColumn("class_first", first), digest


def near_duplicates(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least_similarity: float = 0.8
) -> DataFrame:
    """``documents`` with ``class_id``, ``class_links`` and ``class_first``.

    Documents are in one class if their texts are equal or linked, directly or
    over others. Two texts are linked when their TF-IDF weighted Jaccard
    similarity, or the plain one of the same shingles, is at least
    ``least_similarity``; the plain one keeps links between copies of wording
    that has become common by being copied. ``class_id`` is the smallest id in
    the class, ``class_links`` the number of different texts found to be linked
    to the document's (at least one in every class of several texts), and ``class_first`` is True for the document of the class
    with the smallest id, or for all rows that repeat it.

    NULL counts as empty, and texts without letters or digits are only
    compared for equality. Documents without an id never come first, unless
    the whole class has none. Columns named like the added ones are replaced.
    """
    classified, digest = _classified(documents, doc_id, text, least_similarity)
    return classified.drop(digest)


def without_near_duplicates(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least_similarity: float = 0.8
) -> DataFrame:
    """One row of ``documents`` for each class of ``near_duplicates``: one with the smallest id, whole and unchanged."""
    classified, digest = _classified(documents, doc_id, text, least_similarity)
    return classified.where("class_first").dropDuplicates([digest]).select(*(F.col(f"`{c}`") for c in documents.columns))
