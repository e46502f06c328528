"""Write documents as token ids to ORC files, and read them back.

Files hold the documents in ascending order of their ids, each file one range
of them. ORC keeps the ids of tokens as run-length encoded integers in stripes
that tasks read in parallel. Row indexes and a Bloom filter on the document id
let a reader that looks for a few documents skip whole stripes and row groups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text import list_array, rows_from_slices, text_bytes

# Bytes of words and their ids that a worker remembers; it then starts afresh.
REMEMBERED_BYTES = 96 << 20
# About what a dictionary entry takes besides its characters and ids.
_ENTRY_BYTES = 180
# New words encoded in one call.
_TOGETHER = 1_000

# Words that stay apart when they are joined: one space, then none, and no other white space at the ends.
_JOINABLE = re.compile(r" \S(?:[^ ]*\S)?\Z")

_BYTES = np.arange(256)
_SOLID = (_BYTES > 32) & (_BYTES < 127)
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in _BYTES])
# First bytes of characters that are no white space. Those that some white space begins with are left out.
_OPENS_SOLID = _SOLID | ((_BYTES > 0xC2) & ~np.isin(_BYTES, (0xE1, 0xE2, 0xE3)))
# Marks that end words.
_MARKS = ".,;:!?)"

_ORC = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _after_solid(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely no white space. Places are those of ASCII characters."""
    last, second, third = (data[np.maximum(at - i, 0)] for i in (1, 2, 3))
    # White space beyond ASCII takes two bytes after 0xC2, or three that begin like these.
    wide = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A)))
    return (at > 0) & (_SOLID[last] | ((last >= 128) & ~wide))


def word_starts(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Places where texts can be cut so that the ids of the parts are those of the whole.

    Byte-level tokenizers start a new word at a single space before a word, at a
    line break and after a single one, and at a mark after an ASCII letter or digit.
    """
    following = np.append(data[1:], 0)
    spaces = np.flatnonzero((data == 32) & _OPENS_SOLID[following])
    breaks = np.flatnonzero(data == 10)
    breaks = breaks[_after_solid(data, breaks)]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _ALNUM[data[:-1]] & marks[data[1:]]
    cut[spaces[_after_solid(data, spaces)]] = True
    cut[breaks] = True
    cut[breaks[_OPENS_SOLID[following[breaks]]] + 1] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class WordIds(dict):
    """Token ids, as 32-bit integers, of words with the space before them."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        # Spark runs a worker for each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Byte-level tokenizers write a space as this letter. Within joined words it opens each of them.
        pieces = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(pieces.values(), default=0) + 1, bool)
        self.opens[[i for piece, i in pieces.items() if piece.startswith("Ġ")]] = True
        # Added tokens are found before words are, so they must stay whole.
        added = "".join(x.content for x in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = np.isin(_BYTES, [ord(x) for x in _MARKS if x not in added])
        self.held = 0

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: list[str], ids: list[bytes]) -> None:
        self.update(zip(words, ids, strict=True))
        self.held += sum(map(len, ids)) + sum(map(len, words)) + _ENTRY_BYTES * len(words)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, joinable ones together."""
        joined = [word for word in words if _JOINABLE.match(word)]
        for i in range(0, len(joined), _TOGETHER):
            some = joined[i : i + _TOGETHER]
            ids = self._ids(["".join(some)])[0]
            begins = 4 * np.flatnonzero(self.opens[ids])
            data = ids.tobytes()
            self._remember(some, [data[a:b] for a, b in pairwise([*begins.tolist(), len(data)])])
        alone = [word for word in words if word not in self]
        self._remember(alone, [x.tobytes() for x in self._ids(alone)])

    def encode(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        """The ids of each text. Every word is encoded once; NULL texts have no ids."""
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        data, offsets = text_bytes(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
        if not len(data):
            return [np.empty(0, np.int32)] * len(texts)
        starts = word_starts(data, offsets, self.marks)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in different if word not in self])
        ids = pa.array([self[word] for word in different], pa.large_binary()).take(words.indices)
        _, ends, found = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(starts, offsets)] // 4
        found = np.frombuffer(found, np.int32)
        return [found[a:b] for a, b in pairwise(ends.tolist())]


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The encoder of this worker process; later tasks find the words of earlier ones in it."""
    return WordIds(tokenizer)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, *, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text and write its ids, followed by ``end_id``, to new ORC files in ``folder``.

    ``tokenizer`` is the path of a byte-level tokenizer in JSON form. The files
    hold ``doc_id``, ``n_tokens``, ``before`` (tokens before the document in
    its file) and ``tokens``, ordered by document id, NULL first. A NULL or
    empty text is written as the end id alone. Repeated ids stand side by side.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    ordered = (
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = word_ids(shared.value)
        end = np.array([end_id], np.int32)
        # Tokens of the rows before, which stand before in the file too.
        total = 0
        for part in parts:
            ids = encoder.encode(part.column("text"))
            sizes = np.array([len(x) + 1 for x in ids])
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield [part.column("doc_id"), sizes, before, list_array(pa.array(np.concatenate([x for own in ids for x in (own, end)])), sizes)]

    kind = ordered.schema["doc_id"].dataType.simpleString()
    encoded = rows_from_slices(ordered, "text", encode, f"doc_id {kind}, n_tokens long, before long, tokens array<int>")
    encoded.write.options(**_ORC).orc(folder)


def read_token_files(spark: SparkSession, folder: str, doc_ids: list | None = None) -> DataFrame:
    """Documents of the files in ``folder``: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the tokens of all documents before, over all files. With
    ``doc_ids``, stripes and row groups without these documents are skipped.
    """
    rows = spark.read.orc(folder).withColumn("file", F.col("_metadata.file_name"))
    # One row per file, which the driver has listed anyway, so it can be broadcast:
    # its tokens, and with them those of all files before it.
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    files = sizes.selectExpr("file", "sum(size) OVER (ORDER BY length(file), file) - size AS earlier")
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(doc_ids))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "tokens"
    )
