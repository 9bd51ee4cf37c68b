"""Results per word, remembered by a Python worker from text to text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

T = TypeVar("T")


class WordMemory(Generic[T]):
    """What `compute` gives for words, each word being asked for once while memory lasts.

    Bounded by the number of words and by their characters. Frequent words are met early, so
    when it is full the half that was learned last goes.
    """

    def __init__(self, compute: Callable[[list[str]], list[T]], words: int = 300_000, characters: int = 10_000_000) -> None:
        self.compute, self.most_words, self.most_characters = compute, words, characters
        self.known: dict[str, T] = {}
        self.characters = 0

    def look_up(self, words: list[str]) -> Iterator[T]:
        """The results of the words, in order."""
        known = self.known
        if len(known) > self.most_words or self.characters > self.most_characters:
            self._make_room()
        new = list(set(words).difference(known))
        if new:
            known.update(zip(new, self.compute(new)))
            self.characters += sum(map(len, new))
        return map(known.__getitem__, words)

    def _make_room(self) -> None:
        for word in list(self.known)[len(self.known) // 2:]:
            del self.known[word]
        self.characters = sum(map(len, self.known))
        if self.characters > self.most_characters // 2:
            self.known.clear()
            self.characters = 0
