"""Secrets in texts. All passwords, keys and tokens here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import queries, secret_scan
from eventlens.llm.secret_scan import calibrate, find_secrets, fit_secret_model, free_stretches, rule_findings, slopes, start_network, windows

HEX = "0123456789abcdef"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def made_up(draw: random.Random, letters: str, size: int) -> str:
    return "".join(draw.choice(letters) for _ in range(size))


def prose(draw: random.Random, size: int) -> str:
    parts = ["inter", "national", "com", "pre", "hen", "sion", "ability", "été", "schließ"]
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 4))) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    found = []
    for i in range(900):
        secret = [f"password={made_up(draw, HEX, 18)}", f'API_KEY : "{made_up(draw, HEX + UPPER, 24)}"', f"AKIA{made_up(draw, UPPER, 16)}", made_up(draw, HEX, 40)]
        mail = f"someone.{draw.randint(10, 99)}@mail{i}.example.com"
        found.append((i, f"{prose(draw, 12)} {draw.choice([*secret, mail, '10.20.30.40', ''])} {prose(draw, 12)}", "x"))
    return found


@pytest.fixture(scope="module")
def model(spark, rows):
    return fit_secret_model(spark.createDataFrame(rows, "doc_id long, text string, secrets string"))


def plain(text: str) -> list:
    """The rules as they are written down, one by one."""
    rules = [
        (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, group, size) in enumerate(rules) for m in re.finditer(rule, text) if len(m[group]) >= size)


ODD = [
    "", "password=short", "PassWD'  :  'abcdefghijkl", "paſſword=abcdefghijklmnop", "toKen=abcdefghijklmnop", "token=token=abcdefghijkl",
    "secret=a, secret = bbbbbbbbbbbbbb", "AKIAAKIA" + "B" * 14, "AKIA" + "7" * 13, "AKIA" + "7" * 14, "xAKIA" + "é" + "0" * 16,
    "api_key=" + "f" * 16 + " APIKEY='" + "0" * 15, "🙂 token: " + "a1" * 20, "token =\n" + "a" * 15, "f" * 15 + "F" + "f" * 16,
]


def test_rules_find_what_they_say(rows):
    for text in ODD + [text for _, text, _ in rows]:
        assert rule_findings(text) == plain(text), text


def test_rules_stay_and_the_model_adds_likely_secrets(spark, rows, model):
    draw = random.Random(9)
    known = {f"doc{i}": text for i, text in enumerate(ODD)}
    # Findings of no rule: upper-case hexadecimal and mixed keys without a name before them.
    hidden = {f"new{i}": f"{prose(draw, 9)} {made_up(draw, '0123456789ABCDEF', 32)} {prose(draw, 9)}" for i in range(40)}
    clean = {f"clean{i}": prose(draw, 200) for i in range(40)}
    table = [(k, t, 1) for k, t in (known | hidden | clean).items()] + [("null", None, 1), ("long", "x" * 500_000, 1), ("long", "x" * 500_000, 1)]
    documents = spark.createDataFrame(table, "name string, text string, secrets int").repartition(3)
    found = {r.name: r.secrets for r in find_secrets(documents, model).collect()}
    for name, text, _ in table:
        rules = [(s.start, secret_scan.KINDS.index(s.kind), s.end) for s in found[name] if s.kind != "likely"]
        assert rules == plain(text or "")
        assert all(0 <= s.score <= 1 and s.start < s.end <= len(text) for s in found[name])
        assert [s.start for s in found[name]] == sorted(s.start for s in found[name])
    assert found["null"] == []
    assert sum(len(found[name]) > 0 for name in hidden) >= 20
    assert sum(len(found[name]) > 0 for name in clean) <= 2
    assert find_secrets(documents.limit(0), model).count() == 0
    assert {s.kind for r in find_secrets(documents, None).collect() for s in r.secrets} == set(secret_scan.KINDS)


def test_query_lists_and_digests_all_findings(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").collect()}
    found = queries.leaked_secrets(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        rules = plain(texts[r.doc_id])
        listed = [f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in rules]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in rules) for i in range(3)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_no_model_without_findings(spark):
    table = spark.createDataFrame([(1, "nothing internationalisation"), (2, None), (None, "")], "doc_id long, text string")
    assert fit_secret_model(table) is None and fit_secret_model(table.limit(0)) is None


def test_secrets_of_any_document_are_learnt_from(spark):
    ids = spark.range(25_000)
    last = ids.orderBy(F.xxhash64("id").desc()).limit(60).withColumn("secret", F.concat(F.lit("key "), F.sha1(F.col("id").cast("string"))))
    texts = ids.join(last, "id", "left").select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("internationalisation"), F.col("id") % 900, "secret").alias("text")
    )
    assert fit_secret_model(texts) is not None


def test_groups_learn_one_model_in_any_order(spark, rows, monkeypatch):
    monkeypatch.setattr(secret_scan, "GROUP_WINDOWS", 400)
    documents = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    model, again = fit_secret_model(documents), fit_secret_model(documents.repartition(5))
    assert all(np.array_equal(a, b) for a, b in zip(model.network, again.network)) and model[1:] == again[1:]
    draw = random.Random(3)
    hidden = [(i, f"{prose(draw, 9)} {made_up(draw, '0123456789ABCDEF', 32)} {prose(draw, 9)}") for i in range(40)]
    clean = [(i, prose(draw, 200)) for i in range(40, 80)]
    found = {r.doc_id for r in find_secrets(spark.createDataFrame(hidden + clean, "doc_id long, text string"), model).collect() if r.secrets}
    assert sum(i < 40 for i in found) >= 20 and sum(i >= 40 for i in found) <= 2


def test_kinds_are_those_of_the_first_finding_that_touches():
    draw = random.Random(5)
    for _ in range(200):
        found = sorted((a, draw.randrange(3), a + draw.randint(1, 30)) for a in (draw.randrange(100) for _ in range(draw.randrange(6))))
        cuts = sorted(draw.sample(range(130), 8))
        stretches = list(zip(cuts[::2], cuts[1::2]))
        expected = [next((k for s, k, e in found if s < b and a < e), -1) for a, b in stretches]
        assert secret_scan.touching_kinds(np.array(stretches), found).tolist() == expected


def test_free_stretches_touch_no_finding():
    text = "aaaaaaaaaaaaaa password=bbbbbbbbbbbbbb cccccccccccccc-" + "0" * 20 + " dddddddddddddd"
    free = free_stretches(text, rule_findings(text))
    assert [text[a:b] for a, b in free] == ["a" * 14, "d" * 14]


def test_windows_cover_long_stretches_whole():
    view = windows("é" * 5 + "x" * 1000, [(5, 1005), (900, 912)])
    assert view.inside[view.stretch == 0].sum() >= 1000 and (view.characters[view.inside] == ord("x")).all()
    assert view.inside[view.stretch == 1].sum() == 12 and (view.stretch == 1).sum() == 1


def test_slopes_are_those_of_the_loss():
    draw = np.random.default_rng(1)
    seen, inside = draw.integers(0, 128, (6, 64)).astype(np.uint8), draw.random((6, 64)) < 0.5
    labels, weights = np.array([0, 1, 0, 1, 1, 0]), draw.random(6)
    arrays = [a.astype(np.float64) for a in start_network(3)]

    def loss() -> float:
        p = secret_scan._sigmoid(secret_scan.odds(seen, inside, secret_scan.Network(*arrays)))
        return float(-(weights * np.where(labels == 1, np.log(p), np.log(1 - p))).sum() / weights.sum())

    for array, slope in zip(arrays, slopes(seen, inside, labels, weights, secret_scan.Network(*arrays))):
        for _ in range(12):
            at = tuple(draw.integers(0, n) for n in array.shape)
            before, array[at] = array[at], array[at] + 1e-5
            high = loss()
            array[at] = before - 1e-5
            low = loss()
            array[at] = before
            assert abs((high - low) / 2e-5 - slope[at]) < 1e-3


def test_calibrated_odds_match_the_labels():
    draw = np.random.default_rng(2)
    scores = draw.normal(size=20_000) * 3
    labels = (draw.random(20_000) < secret_scan._sigmoid(0.5 * scores - 1)).astype(int)
    slope, offset = calibrate(scores, labels)
    assert abs(slope - 0.5) < 0.05 and abs(offset + 1) < 0.1


def test_long_texts_take_seconds():
    text = "word " * 400_000 + "a-b_c.d" * 100_000
    begun = time.monotonic()
    rule_findings(text)
    view = windows(text, free_stretches(text, []))
    secret_scan.odds(view.characters, view.inside, start_network())
    assert time.monotonic() - begun < 20
