"""Ids of whole texts from a byte-level vocabulary, word by word.

The tokenizer cuts a text at words, numbers, punctuation and white space before it merges
anything, and every cut-out part has ids of its own. So each part goes to the tokenizer's merges
once, and texts are put together from the ids of their words.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from itertools import chain, islice

import regex

from gymlytics.llm.word_memory import WordMemory

# The pattern that byte-level vocabularies of this kind are trained with.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

AFTER_WHITE_SPACE = [f"{chr(c)} " for c in range(0x3001) if chr(c).isspace()]  # a space behind each kind of white space


@cache
def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteEncoder:
    """Encodes texts like the library does with the same tokenizer file, without ids for begin or end."""

    def __init__(self, file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(file)
        self.specials = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.model = self.library.model
        self.letters = dict(enumerate(byte_letters()))
        self.parts = WordMemory(self._part_ids)
        self.known = WordMemory(self.word_ids, 500_000)
        odd = " It's  12 ﬁne,\tÄ　x\n\n y "
        if self.library.normalizer is not None or self.plain(odd) != array("I", self.library.encode(odd, add_special_tokens=False).ids).tobytes():
            raise ValueError(f"{file} isn't a byte-level vocabulary with the usual parts")

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit numbers. The names of special tokens in the text stand for those tokens."""
        if any(name in text for name in self.specials):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        """The ids as 32-bit numbers; names of special tokens are ordinary text."""
        first, *words = self.words(text)
        return b"".join([*self.parts.look_up(PARTS.findall(first)), *self.known.look_up(words)])

    @staticmethod
    def words(text: str) -> list[str]:
        """The text cut at, and without, the spaces that follow anything but white space."""
        if text.startswith(" ") or any(pair in text for pair in AFTER_WHITE_SPACE):
            return re.split(r"(?<=\S) ", text)
        return text.split(" ")

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words, each with a space before it."""
        cut = [PARTS.findall(f" {word}") for word in words]
        ids = self.parts.look_up(list(chain.from_iterable(cut)))
        return [b"".join(islice(ids, len(parts))) for parts in cut]

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        tokenize, letters = self.model.tokenize, self.letters
        written = [part.replace(" ", letters[0x20]) if part.isascii() and part.isprintable()
                   else part.encode().decode("latin-1").translate(letters) for part in parts]
        return [array("I", [token.id for token in tokenize(part)]).tobytes() for part in written]


@cache
def byte_encoder(file: str) -> ByteEncoder:
    """The encoder of this Python worker, which keeps its known words from task to task."""
    return ByteEncoder(file)
