"""SentencePiece ids of whole texts, and texts from ids.

The ids of a byte-pair vocabulary are those that its merges leave, best-ranked merge first.
They can be read off without merging: every prefix of a text ends in exactly one piece, so a
table of last pieces is filled from left to right and followed backwards from the end. An
automaton names the pieces that end at a place; the right one fits the last piece before it,
that is, the merges of both pieces together never join them across their border.
"""

from __future__ import annotations

import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from gymlytics.llm.storage import with_results
from gymlytics.llm.word_memory import WordMemory

SPACE = "▁"  # how the vocabulary writes a space
KNOWN_WORDS = 500_000  # words whose ids a worker remembers
KNOWN_PAIRS = 500_000


class Fits(dict):
    """Whether piece b may follow piece a, by a << 16 | b; worked out when first asked for."""

    def __init__(self, pieces: list[str], ranks: dict[str, float]) -> None:
        self.pieces, self.ranks = pieces, ranks
        self.edges: dict[int, tuple[list[tuple[float, str]], list[tuple[float, str]]]] = {}

    def _edges(self, piece: int) -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
        """What stands first and what stands last in a piece while it is merged, with the rank that brought it there."""
        if piece in self.edges:
            return self.edges[piece]
        parts = list(self.pieces[piece])
        first, last = [(-1.0, parts[0])], [(-1.0, parts[-1])]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                first.append((rank, parts[0]))
            if i == len(parts) - 1:
                last.append((rank, parts[-1]))
        self.edges[piece] = first, last
        return first, last

    def __missing__(self, pair: int) -> bool:
        left, right = self._edges(pair >> 16)[1], self._edges(pair & 0xFFFF)[0]
        i = j = 0
        fits = True
        while fits:
            next_left = left[i + 1][0] if i + 1 < len(left) else np.inf
            next_right = right[j + 1][0] if j + 1 < len(right) else np.inf
            across = self.ranks.get(left[i][1] + right[j][1], np.inf)
            # Of equal ranks the leftmost merge comes first: in the left piece, across, in the right piece.
            fits = across >= next_left or across > next_right
            if next_left == next_right == np.inf:
                fits = across == np.inf
                break
            if next_left <= next_right:
                i += 1
            else:
                j += 1
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        self[pair] = fits
        return fits


class PieceEncoder:
    """Encodes texts like the library does with the same model file.

    The model must split by byte pairs, keep texts as they are but for a space put in front,
    and write unknown characters as bytes. No piece goes on after a word's end, so words with
    the spaces before them are encoded on their own and remembered.
    """

    def __init__(self, model_file: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(n)]
        usual = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_unknown(i)
                                             or self.library.is_byte(i) or self.library.is_unused(i))]
        if n > 1 << 16 or any(SPACE in pieces[i].lstrip(SPACE) for i in usual) or self.library.normalize("  a ") != f"{SPACE * 3}a{SPACE}":
            raise ValueError(f"{model_file} isn't a byte-pair vocabulary of words with untouched spaces")
        self.fits = Fits(pieces, {pieces[i]: -self.library.get_score(i) for i in usual})
        self.lengths = [len(p) for p in pieces]
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for i in usual:
            self.automaton.add_word(pieces[i], i)
        self.automaton.make_automaton()
        self.known = WordMemory(self.word_ids, KNOWN_WORDS)

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit numbers; none for an empty text."""
        return b"".join(self.known.look_up(self.words(text))) if text else b""

    @staticmethod
    def words(text: str) -> list[str]:
        """The words of a text, each without one of the spaces before it."""
        text = text.replace(SPACE, " ")
        if text.startswith(" ") or "  " in text:
            return [w[1:] for w in re.findall(" +[^ ]*", f" {text}")]
        return text.split(" ")

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words, each with one more space before it."""
        border = "\n" + SPACE  # no piece has the first character
        text = border + border.join(words).replace(" ", SPACE)
        last = self._last_pieces(text)
        lengths, ids, end, out = self.lengths, [], len(text), []
        for word in reversed(words):
            start = end - len(word) - 1
            while end > start:
                piece = last[end]
                if piece:
                    ids.append(piece)
                    end -= lengths[piece]
                else:  # a character that no piece has
                    end -= 1
                    ids.extend(self.byte_ids[b] for b in reversed(text[end].encode()))
            end -= 1
            ids.reverse()
            out.append(array("i", ids).tobytes())
            ids.clear()
        out.reverse()
        return out

    def _last_pieces(self, text: str) -> array:
        """The last piece of every prefix, by its length; 0 after unknown characters."""
        last, fits, lengths, done = array("i", bytes(4 * len(text) + 4)), self.fits, self.lengths, -1
        for end, piece in self.automaton.iter(text):
            if end != done:
                before = last[end + 1 - lengths[piece]]
                if not before or fits[before << 16 | piece]:
                    last[end + 1] = piece
                    done = end
        return last


@cache
def piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its known words from task to task."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """docs with the ids of every text, without ids for its begin or end.

    `model_file` must be readable on every executor. A null or empty text has no ids. Every row
    is encoded by itself, so ties, repeated rows and other columns don't matter; a column of
    docs named ids is replaced.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder = piece_encoder(model_file)
        parts = [encoder.encode(text or "") for text in batch.column(text_col).to_pylist()]
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))]

    return with_results(docs, "ids array<int>", compute)


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """docs with the text of every row's ids as `decoded`; null for null, empty for no ids.

    Bytes that don't form a character become U+FFFD, as in the library.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        library = piece_encoder(model_file).library
        return [pa.array([None if ids is None else library.decode(ids) for ids in batch.column(ids_col).to_pylist()], pa.string())]

    return with_results(docs, "decoded string", compute)
