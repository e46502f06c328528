"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. Dynamic
programming over the word's characters then carries, for each position, the
best score and the number of pieces that reach it. Ties are broken as unigram
tokenizers do: of equal scores, the path whose last piece starts first wins.
"""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.text import with_columns_from_text

SPACE = "▁"
# Score of an unknown character, below the worst piece.
_UNKNOWN_PENALTY = 10.0
# Characters of words whose counts a task remembers; it then starts afresh. Longer words than the second figure are not kept.
REMEMBERED_CHARACTERS = 4_000_000
REMEMBERED_LENGTH = 200


class Vocabulary(NamedTuple):
    """Pieces with their scores; ``by_byte``: an unknown character costs one token per UTF-8 byte."""

    pieces: list[tuple[str, float]]
    by_byte: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The ordinary pieces of a SentencePiece model file, with the scores it holds."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [
        (model.id_to_piece(i), model.get_score(i))
        for i in ids
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    return Vocabulary(pieces, any(model.is_byte(i) for i in ids))


class PieceCounter(dict):
    """Number of pieces of each word asked for, computed on first use."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.by_byte = vocabulary.by_byte
        self.unknown = min((score for _, score in vocabulary.pieces), default=0.0) - _UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # A place is reached from so many places before it at most.
        self.reach = max((len(piece) for piece, _ in vocabulary.pieces), default=1) + 1
        self.held = 0

    def __missing__(self, word: str) -> int:
        marked, reach = SPACE + word, self.reach
        # Only the last places are kept, each at its number modulo their count.
        best, pieces, unknown = [0.0] * reach, [0] * reach, [False] * reach
        matches = self.automaton.iter(marked) if len(self.automaton) else iter(())
        match = next(matches, None)
        for end in range(1, len(marked) + 1):
            found = []
            while match is not None and match[0] == end - 1:
                found.append(match[1])
                match = next(matches, None)
            score, start = None, end
            known = False
            for size, own in sorted(found, reverse=True):
                known |= size == 1
                total = best[(end - size) % reach] + own
                if score is None or total > score:
                    score, start = total, end - size
            outside = False
            if not known:
                total = best[(end - 1) % reach] + self.unknown
                if score is None or total > score:
                    score, start, outside = total, end - 1, True
            if not outside:
                cost = 1
            elif self.by_byte:
                cost = len(marked[end - 1].encode("utf-8", "surrogatepass"))
            else:
                cost = 0 if unknown[start % reach] else 1
            at = end % reach
            best[at], pieces[at], unknown[at] = score, pieces[start % reach] + cost, outside
        count = pieces[len(marked) % reach]
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = count
            # A short word takes about as much room as ten characters.
            self.held += len(word) + 10
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a text: words begin at spaces, and a first word without one gets it."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        total = sum(map(self.__getitem__, words))
        if self.held > REMEMBERED_CHARACTERS:
            self.clear()
            self.held = 0
        return total


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``, the length of each text under ``vocabulary``.

    NULL and empty texts have no tokens. A column ``n_tokens`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    built = []

    def count(part: pa.RecordBatch) -> list[pa.Array]:
        if not built:
            built.append(PieceCounter(shared.value))
        return [pa.array([built[0].count(x) for x in part.column(text).to_pylist()], pa.int64())]

    return with_columns_from_text(documents, text, count, "n_tokens long")
