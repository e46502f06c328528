"""Find passwords, keys and tokens in texts.

Fixed rules find secrets that announce themselves: values assigned to names like
``password``, access keys and long hexadecimal numbers. A small convolutional network
then looks at every other stretch of 12 or more characters that could be a secret,
with the characters around it, and adds those that look like the rules' findings.

The network is trained here, in numpy, on the labelled stretches of all documents. They
are dealt to groups that tasks learn from side by side, and the results are averaged. A
part of the stretches is kept from training. On these, scores are turned into
probabilities, and the threshold is set so that enough findings of every kind pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored
from eventlens.llm.text import rows_from_text, with_columns_from_text

KINDS = ("assign", "access", "hex")
LIKELY = "likely"
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{12,}={0,2}")

# About how many windows one group learns from, and how often the first group sees its own.
GROUP_WINDOWS = 16_000
FIRST_ROUNDS = 8
# A label is repeated until the other one has at most about so many times its windows.
MOST_TO_ONE = 3
# Scores of held-out windows are counted in steps of this part of a unit.
SCORE_STEPS = 100
# Share of held-out findings of every kind that must pass the threshold.
RECALL = 0.95

# Characters seen at once, how many of them come before a stretch, and the step to the next window of a long one.
WIDTH, BEFORE, STEP = 64, 16, 32
SIGNS, FILTERS, REACH = 8, 16, 5


class Network(NamedTuple):
    """Vectors of characters, filters over neighbouring ones, and the weights of their highest answers."""

    signs: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class Model(NamedTuple):
    """A network, the line that turns its odds into calibrated ones, and the least probability of a secret."""

    network: Network
    slope: float
    offset: float
    threshold: float


def rule_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, place of its kind in ``KINDS``, end) of each secret that a rule finds, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Windows(NamedTuple):
    """Windows over stretches: characters, which of them belong to the stretch, and the stretch's number."""

    characters: np.ndarray
    inside: np.ndarray
    stretch: np.ndarray


def windows(text: str, stretches: list[tuple[int, int]]) -> Windows:
    """All windows over each stretch of a text. Characters beyond ASCII look alike."""
    start, end = np.array(stretches, np.int64).reshape(-1, 2).T
    signs = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 127).astype(np.uint8)
    signs = np.concatenate([np.zeros(BEFORE, np.uint8), signs, np.zeros(WIDTH, np.uint8)])
    count = 1 + np.maximum(0, -(-(end - start - (WIDTH - BEFORE)) // STEP))
    stretch = np.repeat(np.arange(len(start)), count)
    first = start[stretch] + STEP * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    # Both the text and its windows are moved by BEFORE characters.
    at = first[:, None] + np.arange(WIDTH)
    inside = (at - BEFORE >= start[stretch][:, None]) & (at - BEFORE < end[stretch][:, None])
    return Windows(signs[np.minimum(at, len(signs) - 1)], inside, stretch)


def _answers(seen: np.ndarray, inside: np.ndarray, network: Network) -> tuple[np.ndarray, np.ndarray]:
    """What the filters see at each place, and what they answer."""
    given = np.concatenate([network.signs[seen], inside[:, :, None].astype(np.float32)], axis=2)
    near = np.concatenate([given[:, i : WIDTH - REACH + 1 + i] for i in range(REACH)], axis=2)
    return near, np.maximum(near @ network.filters + network.shift, 0)


def odds(seen: np.ndarray, inside: np.ndarray, network: Network) -> np.ndarray:
    """Log odds that each window shows a secret."""
    parts = [np.zeros(0, np.float32)]
    for a in range(0, len(seen), 2048):
        answers = _answers(seen[a : a + 2048], inside[a : a + 2048], network)[1]
        parts.append(answers.max(1) @ network.output + network.bias[0])
    return np.concatenate(parts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def slopes(seen: np.ndarray, inside: np.ndarray, labels: np.ndarray, weights: np.ndarray, network: Network) -> list[np.ndarray]:
    """Gradient of the weighted log loss, in the order of the network's arrays."""
    near, answers = _answers(seen, inside, network)
    place = answers.argmax(1)
    row = np.arange(len(seen))[:, None]
    highest = answers[row, place, np.arange(FILTERS)]
    error = ((_sigmoid(highest @ network.output + network.bias[0]) - labels) * weights / weights.sum()).astype(np.float32)
    back = error[:, None] * network.output * (highest > 0)
    to_near = (back[:, :, None] * network.filters.T).reshape(len(seen), FILTERS, REACH, SIGNS + 1)
    to_signs = np.zeros_like(network.signs)
    np.add.at(to_signs, seen[row[:, :, None], place[:, :, None] + np.arange(REACH)], to_near[..., :SIGNS])
    return [to_signs, np.einsum("nf,nfk->kf", back, near[row, place]), back.sum(0), error @ highest, np.array([error.sum()])]


def start_network(seed: int = 0) -> Network:
    draw = np.random.default_rng(seed)
    shapes = [(128, SIGNS), (REACH * (SIGNS + 1), FILTERS), (FILTERS,), (FILTERS,), (1,)]
    return Network(*((draw.normal(size=s) * (0.3 if i != 2 and i != 4 else 0)).astype(np.float32) for i, s in enumerate(shapes)))


def train_network(seen: np.ndarray, inside: np.ndarray, labels: np.ndarray, start: Network, rounds: int, seed: int = 0) -> Network:
    """Fit ``start`` to labelled windows; both labels weigh the same.

    Half of the findings are shown between the neighbours of another stretch, so
    that the network learns what secrets look like, not only what announces them.
    """
    draw = np.random.default_rng(seed)
    arrays = [a.copy() for a in start]
    mean, spread = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays]
    weights = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    others = np.flatnonzero(labels == 0)
    turn = 0
    for _ in range(rounds):
        for some in np.array_split(draw.permutation(len(labels)), -(-len(labels) // 128)):
            shown = seen[some]
            if len(others):
                moved = (labels[some] == 1) & (draw.random(len(some)) < 0.5)
                around = seen[draw.choice(others, len(some))]
                shown = np.where(moved[:, None] & ~inside[some], around, shown)
            turn += 1
            for a, m, s, g in zip(arrays, mean, spread, slopes(shown, inside[some], labels[some], weights[some], Network(*arrays))):
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                a -= 0.01 * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.999**turn)) + 1e-8)
    return Network(*arrays)


def calibrate(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Slope and offset that make ``slope * score + offset`` the log odds of the labels (logistic regression).

    ``counts`` tells how often each score occurs with its label.
    """
    slope, offset = 1.0, 0.0
    # Labels drawn a little towards the middle keep the slope finite where scores part them.
    findings, others = (counts * labels).sum(), (counts * (1 - labels)).sum()
    wanted = np.where(labels == 1, (findings + 1) / (findings + 2), 1 / (others + 2))
    for _ in range(50):
        p = _sigmoid(slope * scores + offset)
        w, error = counts * (p * (1 - p) + 1e-6), counts * (wanted - p)
        bend = np.array([[(w * scores**2).sum(), (w * scores).sum()], [(w * scores).sum(), w.sum()]]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, [(error * scores).sum(), error.sum()])
        slope, offset = slope + float(np.clip(step[0], -1, 1)), offset + float(np.clip(step[1], -5, 5))
    return max(slope, 1e-3), offset


def touching_kinds(stretches: np.ndarray, found: list[tuple[int, int, int]]) -> np.ndarray:
    """Kind of the first finding that touches each stretch (-1: none)."""
    if not found:
        return np.full(len(stretches), -1)
    start, kind, end = np.array(found).T
    first = np.searchsorted(np.maximum.accumulate(end), stretches[:, 0], side="right")
    near = np.minimum(first, len(found) - 1)
    return np.where((first < len(found)) & (start[near] < stretches[:, 1]), kind[near], -1)


def _as_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a table of bytes as one value."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _from_binary(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Characters and insides of labelled windows."""
    seen, inside = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8) for c in ("seen", "inside"))
    return seen.reshape(-1, WIDTH), np.unpackbits(inside).reshape(-1, WIDTH).astype(bool)


def labelled_stretches(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Windows of all candidates in ``documents``, with the kind of the rule that finds them (-1: none)."""

    def label(part: pa.RecordBatch) -> list:
        kinds, seen, inside = [np.empty(0, np.int64)], [np.empty((0, WIDTH), np.uint8)], [np.empty((0, WIDTH), bool)]
        for value in part.column(text).to_pylist():
            stretches = [m.span() for m in CANDIDATE.finditer(value or "")]
            if not stretches:
                continue
            view = windows(value, stretches)
            kinds.append(touching_kinds(np.array(stretches), rule_findings(value))[view.stretch])
            seen.append(view.characters)
            inside.append(view.inside)
        return [np.concatenate(kinds), _as_binary(np.concatenate(seen)), _as_binary(np.packbits(np.concatenate(inside), axis=1))]

    return rows_from_text(documents.select(text), text, label, "kind long, seen binary, inside binary")


def teach(examples: DataFrame, network: Network, rounds: int) -> Network:
    """Train ``network`` on each group of ``examples`` by itself, and return the average of the results.

    The result does not depend on how the rows are spread over tasks.
    """

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by([(c, "ascending") for c in ("seen", "inside", "kind", "copy")])
        labels = (part.column("kind").to_numpy() >= 0).astype(np.int64)
        taught = train_network(*_from_binary(part), labels, network, rounds, seed=part.column("group")[0].as_py())
        values = np.concatenate([a.ravel() for a in taught]).astype(np.float64)
        # Whole numbers have the same sum in any order.
        return pa.table({"place": np.arange(len(values)), "value": np.round(values * 2**30).astype(np.int64)})

    taught = examples.groupBy("group").applyInArrow(learn, "place long, value long")
    rows = taught.groupBy("place").agg(F.avg("value").alias("value")).toArrow().sort_by("place")
    values = (rows.column("value").to_numpy() / 2**30).astype(np.float32)
    cuts = np.cumsum([a.size for a in network])[:-1]
    return Network(*(x.reshape(a.shape) for x, a in zip(np.split(values, cuts), network)))


def fit_secret_model(documents: DataFrame, *, text: str = "text", recall: float = RECALL) -> Model | None:
    """Train on the labelled stretches of all documents; equal windows count once.

    One group is learnt from first. All groups then go on from there, each by
    itself, so that every window kept for training takes part. Returns None when
    there are too few findings or other stretches to train on and to set a
    threshold with.
    """
    # Equal characters are hashed alike, so none are both learnt from and held out.
    held = (F.pmod(F.xxhash64("seen"), F.lit(4)) == 0).alias("held")
    stretches = stored(labelled_stretches(documents, text=text).distinct().select("*", held), "secret_windows")
    sizes = {(r.held, r.found): r["count"] for r in stretches.groupBy("held", (F.col("kind") >= 0).alias("found")).count().collect()}
    if min(sizes.get((part, found), 0) for part in (True, False) for found in (True, False)) < 2:
        return None
    findings, others = sizes[False, True], sizes[False, False]
    copies = [max(1, others // (MOST_TO_ONE * findings)), max(1, findings // (MOST_TO_ONE * others))]
    groups = max(1, round((findings * copies[0] + others * copies[1]) / GROUP_WINDOWS))
    times = F.when(F.col("kind") >= 0, copies[0]).otherwise(copies[1])
    examples = (
        stretches.where("NOT held")
        .select("kind", "seen", "inside", F.explode(F.sequence(F.lit(1), times)).alias("copy"))
        .withColumn("group", F.pmod(F.xxhash64("seen", "inside", "copy"), F.lit(groups)))
    )
    network = teach(examples.where("group = 0"), start_network(), FIRST_ROUNDS)
    if groups > 1:
        network = teach(examples, network, 1)
    return _with_threshold(network, stretches.where("held"), recall)


def _with_threshold(network: Network, held: DataFrame, recall: float) -> Model:
    """Calibrate on held-out windows, and let at least the share ``recall`` of the findings of every kind pass."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            steps = np.floor(odds(*_from_binary(part), network).astype(np.float64) * SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("kind"), pa.array(steps)], ["kind", "step"])

    counted = held.select("kind", "seen", "inside").mapInArrow(score, "kind long, step long").groupBy("kind", "step").count()
    rows = counted.toArrow().sort_by([("kind", "ascending"), ("step", "ascending")])
    kind, step, count = (rows.column(c).to_numpy() for c in ("kind", "step", "count"))
    scores = step / SCORE_STEPS
    slope, offset = calibrate(scores, (kind >= 0).astype(np.int64), count)
    least = []
    for k in np.unique(kind[kind >= 0]):
        below = np.cumsum(count[kind == k])
        least.append(scores[kind == k][np.searchsorted(below, int((below[-1] - 1) * (1 - recall)), side="right")])
    return Model(network, slope, offset, float(_sigmoid(slope * min(least) + offset)))


def find_secrets(documents: DataFrame, model: Model | None, *, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: kind, start, end and score of each, by start, then kind.

    Places count characters from 0; ``end`` is the first one after. Kinds are those of
    the rules, with score 1, then ``likely`` for what the model adds beside them, with
    its probability. Every text is searched whole. NULL and empty texts have none, and
    without a model only the rules apply. A column ``secrets`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def search(part: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        found, open_, views = [], [], []
        for row, value in enumerate(part.column(text).to_pylist()):
            rules = rule_findings(value or "")
            found.append([(start, kind, end, 1.0) for start, kind, end in rules])
            free = free_stretches(value or "", rules) if model else []
            if free:
                view = windows(value, free)
                views.append(view._replace(stretch=view.stretch + len(open_)))
                open_ += [(row, *span) for span in free]
        if views:
            seen, inside, stretch = (np.concatenate(x) for x in zip(*views))
            best = np.full(len(open_), -np.inf)
            np.maximum.at(best, stretch, odds(seen, inside, model.network))
            chance = _sigmoid(model.slope * best + model.offset)
            for i in np.flatnonzero(chance >= model.threshold):
                row, start, end = open_[i]
                found[row].append((start, len(KINDS), end, float(chance[i])))
        names = (*KINDS, LIKELY)
        listed = [[{"kind": names[k], "start": a, "end": b, "score": s} for a, k, b, s in sorted(own)] for own in found]
        fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
        return [pa.array(listed, pa.list_(pa.struct(fields)))]

    return with_columns_from_text(documents, text, search, "secrets array<struct<kind: string, start: long, end: long, score: double>>")


def free_stretches(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Candidates that no finding touches."""
    free, at, reached = [], 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(found) and found[at][0] < end:
            reached = max(reached, found[at][2])
            at += 1
        if reached <= start:
            free.append((start, end))
    return free
