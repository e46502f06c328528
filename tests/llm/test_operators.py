"""Each operator on small rows, against a plain version of the same rule.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import token_files, toxicity
from eventlens.llm.components import components
from eventlens.llm.contamination import benchmark_hits, hit_words, is_contaminated
from eventlens.llm.licenses import find_licenses
from eventlens.llm.mixing import count_words, in_mixed_order, mix_sources, rotating_weights
from eventlens.llm.near_duplicates import block_similarities, near_duplicates, similarities, without_near_duplicates
from eventlens.llm.quality import apply_quality_rules, fit_line_model
from eventlens.llm.repeats import parse, remove_repeats
from eventlens.llm.text import covered
from eventlens.llm.token_counts import PieceCounter, Vocabulary, count_tokens
from eventlens.llm.token_files import WordIds, read_token_files, write_token_files
from eventlens.llm.urls import judge_urls

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The last column has a name that operators use themselves.
SCHEMA = "doc_id long, text string, source string, n_words string"


def prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "ré", "to", "Mi", "su"]) for _ in range(draw.randint(2, 5))) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    passage = prose(1, 60)
    return [
        (1, f"{prose(2, 30)} {passage}\n{prose(3, 80)}", "a", "x"),
        (2, f"{passage} {prose(4, 90)}", "b", None),
        (3, prose(5, 120), "a", "x"),
        (4, prose(5, 118) + " end", None, "x"),
        (5, prose(5, 120), "b", "x"),
        (6, None, "a", "x"),
        (7, "", None, None),
        (8, " \n\t ", "b", "x"),
        (9, "Word.\n\nWord.\nMIT License, Kelvin", "b", "x"),
        (None, f"{passage} tail", "a", "x"),
        (3, prose(5, 120), "a", "x"),
        (11, prose(6, 9000), "c", "x"),
        (12, "same words again " * 60, "c", "x"),
    ]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def same(found, expected) -> None:
    assert Counter(map(tuple, found)) == Counter(expected)


def test_benchmark_hits_equal_a_search_for_every_window(spark, documents, nothing, rows):
    items = [("a", prose(1, 60)[40:]), ("b", "mit license"), ("c", ""), ("d", None), ("a", prose(1, 60)[40:]), ("e", prose(6, 400))]
    table = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, text in items:
        words = LETTERS.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(name)
    expected = []
    for doc_id, text, *_ in rows:
        words = LETTERS.findall((text or "").translate(LOWER))
        hit, names = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(words[i : i + size])]
        expected.append((doc_id, len(words), len(hit), ",".join(sorted(names)), len(hit) > 0 and 20 * len(hit) >= len(words)))
    columns = ["doc_id", "n_words", hit_words(), F.array_join("hit_items", ","), is_contaminated()]
    for block_bytes in (10**6, 500):
        same(benchmark_hits(documents, table, block_bytes=block_bytes).select(*columns).collect(), expected)
    assert benchmark_hits(nothing, table).count() == 0
    assert benchmark_hits(documents, table.limit(0)).where("size(hit_spans) > 0").count() == 0


def test_texts_of_one_repeated_word_take_seconds(spark):
    documents = spark.createDataFrame([(1, "spam " * 100_000), (2, "spam " * 12), (3, "x " + "spam " * 13)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "spam " * 400), ("b", "spam " * 13), ("c", "spam " * 14 + "egg"), ("d", "spam " * 9)], "item_id string, text string")
    begun = time.monotonic()
    found = {r.doc_id: r for r in benchmark_hits(documents, items).select("doc_id", hit_words().alias("n"), "hit_items").collect()}
    assert time.monotonic() - begun < 30
    assert {i: (r.n, r.hit_items) for i, r in found.items()} == {1: (100_000, ["a", "b", "c", "d"]), 2: (12, ["d"]), 3: (13, ["a", "b", "c", "d"])}


def test_a_source_without_words_is_left_out_of_the_mix(spark):
    rows = [(1, "one two three", "a"), (2, "", "empty"), (3, None, "empty"), (4, " ", None)]
    sized = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", count_words())
    mixed = mix_sources(sized, rotating_weights(sized, [5, 2, 1]))
    assert {r.doc_id: r.taken > 0 for r in mixed.collect()} == {1: True, 2: False, 3: False, 4: False}
    assert {r.doc_id for r in in_mixed_order(mixed).collect()} == {1}


def test_long_texts_without_spaces_take_little_memory():
    counter = PieceCounter(Vocabulary([("▁", -3.0), ("字", -1.0), ("字母", -1.5), ("a", -1.0)], True))
    tracemalloc.start()
    text = "字母" * 300_000
    held = tracemalloc.get_traced_memory()[0]
    assert counter.count(text) == 300_001
    assert tracemalloc.get_traced_memory()[1] - held < 8 * len(text)
    tracemalloc.stop()
    assert not counter


def test_remembered_words_are_bounded_in_bytes(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = WordIds(file.read())
    texts = ["<|endoftext|> a <|endoftext|>", "a\xa0b c\u3000d", "x  y \n z", " lead", "trail ", "", None, "it's 's 't", "a b\nc\n\nd e\n f", "a\tb c", "\t a b\x85 c \x1c d e"]
    for room in (10**9, 0):
        monkeypatch.setattr(token_files, "REMEMBERED_BYTES", room)
        for _ in range(2):
            ids = [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts)]
            assert ids == [encoder.tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
    encoder.encode([])
    assert not encoder and encoder.held == 0


def test_ids_of_words_are_those_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = WordIds(file.read())
    # Texts made up of what begins and ends words, and of white space of all kinds.
    parts = [*" \n\t\r.,;:!?)('\"-_|0", "  ", "\n\n", "\x0b", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u205f", "\u3000",
             "a", "Word", "'s", "'ll", "é", "à", "ß", "²", "…", "“", "’", "语", "か", "、", "한", "ế", "🙂", "e\u0301", "\x00", "<|endoftext|>", "12"]
    draw = random.Random(8)
    texts = ["".join(draw.choices(parts, [6, 3] + [1] * (len(parts) - 2), k=draw.randrange(14))) for _ in range(30_000)]
    for some in (texts[:10], texts[10:]):
        expected = encoder.tokenizer.encode_batch(some, add_special_tokens=False)
        wrong = [text for text, ids, whole in zip(some, encoder.encode(some), expected, strict=True) if ids.tolist() != whole.ids]
        assert not wrong


def test_words_are_remembered_without_what_follows_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = WordIds(file.read())
    encoder.encode(["a cat, a cat. a cat\nis a cat"])
    assert set(encoder) == {"a", " a", " cat", ",", ".", "\n", "is"}


def test_removed_repeats_equal_a_search_for_every_window(documents, nothing, rows):
    last = 2**63
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: last if r[0] is None else r[0]):
        words = SPACED.findall(text or "")
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), last if doc_id is None else doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        words = SPACED.findall(text or "")
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < (last if doc_id is None else doc_id):
                gone.update(range(i, i + 50))
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    same(remove_repeats(documents).select("doc_id", "n_words", "n_removed", "kept_text").collect(), expected)
    assert sum(x[2] > 0 for x in expected) >= 3
    assert remove_repeats(nothing).count() == 0


def test_factors_name_the_passages_they_copy(spark):
    a, b = prose(21, 400).split(), prose(22, 200).split()
    loop = ("round and round it goes " * 60).split()
    texts = {
        1: a,
        2: b,
        # Two long copies that touch, then one too short to count.
        3: [*a[50:300], *b[20:120], "new", *a[10:59]],
        # Copies of copies, with edges elsewhere; every text has its own surroundings.
        **{i: [f"own{i}", *a[100 + i : 250 + i], f"end{i}"] for i in range(4, 40)},
        40: loop,
        41: ["x", *loop[:130]],
    }
    rows = [(i, "  ".join(words)) for i, words in texts.items()]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    for doc_id, row in found.items():
        for x in row.factors:
            copied = texts[x.source][x.source_begin : x.source_begin + x.end - x.begin]
            assert x.source < doc_id and x.end - x.begin >= 50 and texts[doc_id][x.begin : x.end] == copied
        assert row.n_removed == len({i for x in row.factors for i in range(x.begin, x.end)})
    assert [(x.begin, x.end, x.source, x.source_begin) for x in found[3].factors] == [(0, 250, 1, 50), (250, 350, 2, 20)]
    assert all(found[i].n_removed == 150 for i in range(4, 40)) and found[41].n_removed == 130
    assert found[1].factors == found[2].factors == found[40].factors == []


def test_the_parse_covers_all_matches_with_few_factors():
    draw = np.random.default_rng(1)
    for _ in range(300):
        begins = draw.integers(0, 60, draw.integers(0, 12))
        ends, origins = begins + draw.integers(3, 12, len(begins)), draw.integers(0, 4, len(begins))
        low, high, match = parse(begins, ends, origins)
        assert (covered(low, high, 80) == covered(begins, ends, 80)).all()
        assert (np.diff(low) > 0).all() and (np.diff(high) > 0).all() and (low[2:] > high[:-2]).all()
        for a, b, origin in zip(low, high, origins[match]):
            assert covered(begins[origins == origin], ends[origins == origin], 80)[a:b].all()


def test_quality_counts_and_verdicts(spark, documents, nothing, rows):
    labels = [(100 + i, i % 2) for i in range(40)] + [(None, 1), (3, None)]
    junk = "\n".join(["ka## to$$ su%% mi** " * 4] * 3)
    taught = [(100 + i, prose(50 + i, 80) if i % 2 else junk + prose(i, 3), "a", None) for i in range(40)]
    known = spark.createDataFrame(taught, SCHEMA)
    model = fit_line_model(known, spark.createDataFrame(labels, "doc_id long, quality int"))
    judged = apply_quality_rules(known, model).select("doc_id", "content_share").collect()
    assert all((share >= 0.5) == bool(doc_id % 2) for doc_id, share in judged)
    expected = []
    for doc_id, text, *_ in rows:
        words = SPACED.findall(text or "")
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if threes[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        seen, again = set(), 0
        for line in (text or "").split("\n"):
            if SPACED.search(line):
                again += line in seen
                seen.add(line)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), again, len(repeated), failed))
    found = apply_quality_rules(documents, model)
    same(found.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed").collect(), expected)
    assert found.where("kept AND base_failed").count() == 0
    untaught = fit_line_model(nothing, spark.createDataFrame([], "doc_id long, quality int"))
    assert apply_quality_rules(documents, untaught).where("kept").count() == sum(not x[-1] for x in expected)


def test_licenses_are_found_word_for_word_and_with_changes(spark, documents, nothing):
    changed = (
        "x Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated"
        " documentation files, to deal in the Software without restriction, including without any limitation the rights to"
        " use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    )
    texts = [(1, changed), (2, "the Apache\nLicense and the MIT license; mit license"), (3, "mit and license"), (4, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: [(x.first_word, x.label, x.phrase) for x in r.finds] for r in find_licenses(table).collect()}
    assert found == {1: [(1, "mit", False)], 2: [(1, "apache", True), (5, "mit", True), (7, "mit", True)], 3: [], 4: []}
    assert find_licenses(documents).count() == documents.count()
    assert find_licenses(nothing).count() == 0


def test_short_license_notices_may_have_one_word_added_or_changed(spark):
    texts = {
        "Licensed under the CC BY 4.0": ["cc-by"],
        "Licensed under CC BY 3.0": ["cc-by"],
        "Licensed under the CC BY-SA 4.0": ["cc-by-sa"],
        "Licensed under CC BY-SA 4.0": ["cc-by-sa"],
        "Licensed under the CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "Licensed under CC BY-ND 4.0": ["cc-by-nd"],
        "Licensed under the terms of the Apache License, Version 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under the Mozilla License, Version 2.0": [],
        "Licensed under XY 4.0": [],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_licenses(table).orderBy("doc_id").collect()
    assert [[x.label for x in r.finds if not x.phrase] for r in found] == list(texts.values())


def test_url_rules_and_models(spark):
    urls = [
        ("http://a.Example.org/es/1?x", "block", "example.org/es/"),
        ("https://example.org/en/12", "block", "example.org/en/1"),
        ("https://x.org/en/2#a", "allow", "org/"),
        ("https://notorg/en", None, None),
        ("no scheme", None, None),
        (None, None, None),
        ("http://org", None, None),
    ]
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id int, url string, address string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    for i, (_, verdict, rule) in enumerate(urls):
        assert found[i].rule == rule and found[i].verdict in ([verdict] if verdict else ["allow", "block"])
    assert (found[0].host, found[0].path, found[4].host, found[5].path) == ("a.example.org", "/es/1", "", "")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_token_counts_equal_a_unigram_tokenizer(documents, nothing, rows):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [("▁", -3.0), ("ka", -2.0), ("▁ka", -5.0), ("k", -1.0), ("a", -1.0), ("to", -1.5), ("toka", -3.5), ("▁Mi", -2.0), ("ré", -2.5)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    # The unknown piece takes part in finding the lowest score, as any other.
    expected = [(doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text, *_ in rows]
    same(count_tokens(documents, Vocabulary(pieces, False)).select("doc_id", "n_tokens").collect(), expected)
    assert count_tokens(nothing, Vocabulary([], True)).count() == 0


def test_token_files_give_back_every_id(spark, documents, nothing, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    write_token_files(documents, f"{tmp_path}/some", path, end_id=2)
    found = read_token_files(spark, f"{tmp_path}/some").orderBy("start").collect()
    expected = [(r[0], tuple(tokenizer.encode(r[1] or "").ids + [2])) for r in rows]
    assert Counter((r.doc_id, tuple(r.tokens)) for r in found) == Counter(expected)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in found[1:]] == sorted(r.doc_id for r in found[1:])
    assert read_token_files(spark, f"{tmp_path}/some", [3]).count() == 2
    write_token_files(nothing, f"{tmp_path}/none", path, end_id=2)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_mixed_sources_reach_their_targets(documents, nothing):
    sized = documents.withColumn("size", count_words())
    mixed = mix_sources(sized, rotating_weights(sized, [5, 2, 1])).cache()
    sources = mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")
    ).collect()
    assert mixed.count() == documents.count()
    assert sum(s.target for s in sources) == pytest.approx(1.5 * sum(s["size"] for s in sources))
    assert all(s.target <= 2 * s["size"] + 1e-6 and abs(s.taken - s.target) <= 2 for s in sources)
    assert mixed.where("taken > 2 * size").count() == 0
    assert in_mixed_order(mixed).count() == mixed.select(F.sum(F.size("turns"))).first()[0]
    again = mix_sources(sized.repartition(5), rotating_weights(sized, [5, 2, 1]))
    same(again.select("doc_id", "taken").collect(), [tuple(r) for r in mixed.select("doc_id", "taken").collect()])
    empty = nothing.withColumn("size", count_words())
    assert mix_sources(empty, rotating_weights(empty, [1])).count() == 0


def test_near_duplicates_group_copies(spark, documents, nothing):
    found = {r.doc_id: r.class_id for r in near_duplicates(documents).collect()}
    assert found[4] == found[5] == found[3] == 3 and found[7] == found[6] == 6
    assert {i for i, c in found.items() if i is not None and i == c} == {1, 2, 3, 6, 8, 9, 11, 12}
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 6, 8, 9, 11, 12]
    assert near_duplicates(nothing).count() == 0
    base = prose(9, 300).split()
    copies = [(i, " ".join(w if j != 7 * i % 300 else f"new{i}" for j, w in enumerate(base)), "a", None) for i in range(60)]
    assert near_duplicates(spark.createDataFrame(copies, SCHEMA)).select("class_id").distinct().count() == 1


def test_near_duplicates_follow_links_beyond_the_centre_of_a_large_bucket(spark):
    # Each text is nearly equal to the next few only, and all share much wording; two series stay apart.
    series = [prose(60, 1000).split(), prose(61, 1000).split()]
    common = prose(62, 150)
    texts = [f"{common} {' '.join(words[12 * i : 12 * i + 150])}" for words in series for i in range(40)]

    def shingles(text):
        words = text.translate(LOWER).split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets = [shingles(t) for t in texts]
    expected = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if len(one & sets[j]) >= 0.8 * len(one | sets[j]) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    assert set(expected) == {0, 40}
    documents = spark.createDataFrame([(i, t, "a", "x") for i, t in enumerate(texts)], SCHEMA)
    assert [r.class_id for r in near_duplicates(documents).orderBy("doc_id").collect()] == expected


def test_near_duplicates_link_copies_of_a_common_text_with_wording_of_their_own(spark):
    # Most shingles of a copy are common and weigh little, its own ones weigh much. Copies only link to the original.
    base = prose(90, 800)
    copies = [f"{base} {prose(1000 + i, 190)}" for i in range(150)]
    texts = [base] * 100 + copies + [prose(2000 + i, 30) for i in range(200)]
    documents = spark.createDataFrame([(i, t, "a", "x") for i, t in enumerate(texts)], SCHEMA)
    found = [r.class_id for r in near_duplicates(documents).orderBy("doc_id").collect()]
    assert found == [0] * 250 + list(range(250, 450))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_toxicity_slopes_match_small_steps():
    draw = np.random.default_rng(3)
    shapes = [(3, 24), (8, 24), (24,)] * 2 + [(16,), (16,), (1,)]
    arrays = [draw.normal(size=s) * 0.5 for s in shapes]
    inputs, real = draw.normal(size=(5, 6, 3)), np.arange(6) < np.array([[6], [4], [1], [6], [3]])
    labels = np.array([1, 0, 1, 0, 1])

    def loss():
        odds = toxicity.window_scores(inputs, real, toxicity._network(arrays))
        return np.mean(np.logaddexp(0, odds) - labels * odds)

    for array, slope in zip(arrays, toxicity.slopes(inputs, real, labels, toxicity._network(arrays))):
        at = tuple(draw.integers(0, n) for n in array.shape)
        array[at] += 1e-3
        above = loss()
        array[at] -= 2e-3
        below = loss()
        array[at] += 1e-3
        assert slope[at] == pytest.approx((above - below) / 2e-3, abs=2e-4)


def test_toxic_documents_are_recognised_unseen(spark, documents, nothing):
    insults = ["zorgface", "zorghead", "blimtwit"]
    rows = [(i, prose(i, 60) + (f" {insults[i % 3]} " if i % 4 == 0 else " ") + prose(i + 999, 20), "a", None) for i in range(600)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    unseen = toxicity.score_toxicity(table.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in unseen]) > 0.95
    assert toxicity.score_toxicity(documents, model).where("score between 0 and 1").count() == documents.count()
    assert toxicity.fit_toxicity(nothing, labels) is None
    assert toxicity.score_toxicity(documents, None).where("score = 0").count() == documents.count()


def test_similarities_in_blocks_equal_those_of_pairs():
    texts = [None, "", "one two", *(f"{prose(70, 40)} {prose(i, 20)} {prose(70, 12)}" for i in range(5)), prose(7, 9000)]
    left, right = pa.array(texts), pa.array(texts[::-1])
    frequency = np.random.default_rng(0).uniform(1, 5, 1 << 18).astype(np.float32)
    found = block_similarities(left, right, frequency)
    for i, one in enumerate(texts):
        weighted, plain = similarities(pa.array([one] * len(texts), pa.string()), right, frequency)
        assert np.allclose(found[i], np.maximum(weighted, plain))
