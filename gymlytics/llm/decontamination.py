"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every window of 13 consecutive words of a benchmark item is a pattern; an item with fewer
words is one pattern. Patterns of equal length share one search table: the last words of the
current position (a block) say how far the search may move on without missing a pattern, and
where they can end a pattern, the bucket of that block holds the patterns to compare directly.

Tables are arrays of numbers, about five times as large as the items' text. The benchmark is
searched in blocks of bounded size, each in a stage of its own, so a task holds the tables of a
few megabytes of items however large the benchmark is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymlytics.llm.hashing import mix, word_hashes
from gymlytics.llm.storage import stored, with_results

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13
BLOCK_WORDS = 3
ITEM_BYTES = 16 << 20
UPPER_HALF = np.uint64(0xFFFFFFFF00000000)


@cache
def in_word() -> np.ndarray:
    """Bytes that belong to words; A-Z count as a-z."""
    return np.array([WORD.match(bytes([b]).lower()) is not None for b in range(256)])


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lowered."""
    return WORD.findall(text.lower())


def run_hashes(words: np.ndarray, length: int, places: np.ndarray | None = None) -> np.ndarray:
    """The hash of every `length` consecutive words, or of those that start at the given places."""
    n = max(0, len(words) - length + 1)
    runs = np.zeros(n if places is None else len(places), np.uint64)
    for i in range(length):
        runs += (words[i:i + n] if places is None else words[places + i]) * np.uint64(pow(0xD6E8FEB86659FD93, i, 1 << 64))
    return mix(runs)


def bucket_keys(suffixes: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Keys that put patterns with the same last words side by side, in order of their own hash."""
    return (suffixes & UPPER_HALF) | (patterns >> np.uint64(32))


class SearchTable:
    """Patterns of one length: shifts by block, and where the patterns of each bucket start."""

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray, items: np.ndarray) -> None:
        """`words` are the hashes of all items' words; a pattern of `items` begins at each of `starts`."""
        self.length, self.block = length, min(BLOCK_WORDS, length)
        blocks, patterns = run_hashes(words, self.block), run_hashes(words, length)[starts]
        self.mask = np.uint64((1 << max(12, (4 * len(starts)).bit_length())) - 1)
        last = length - self.block
        self.shifts = np.full(int(self.mask) + 1, last + 1, np.uint8)
        for i in range(last + 1):  # later blocks of a pattern allow smaller shifts and overwrite larger ones
            self.shifts[blocks[starts + i] & self.mask] = last - i
        keys = bucket_keys(blocks[starts + last], patterns)
        order = np.lexsort((items, patterns, keys))
        same = np.zeros(len(order), bool)  # a pattern that an item repeats
        same[1:] = np.all([x[order[1:]] == x[order[:-1]] for x in (items, patterns, keys)], axis=0)
        order = order[~same]
        self.keys, self.starts = keys[order], starts[order]

    def candidates(self, words: np.ndarray, blocks: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(text, place, starts of patterns to compare) wherever a text can hold a pattern.

        `texts` says at which word each text starts; the search moves through one text at a time.
        """
        shifts = self.shifts[blocks & self.mask].tobytes()
        reached = []
        for first, end in zip(texts[:-1].tolist(), texts[1:].tolist()):
            at, last = first + self.length - self.block, end - self.block
            while at <= last:
                shift = shifts[at]
                if not shift:
                    reached.append(at)
                at += shift or 1
        ends = np.array(reached, np.int64)
        places = ends - (self.length - self.block)
        keys = bucket_keys(blocks[ends], run_hashes(words, self.length, places))
        first, end = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        known = np.flatnonzero(first < end)
        of = np.searchsorted(texts, places[known], "right") - 1
        for text, place, a, b in zip(of.tolist(), (places[known] - texts[of]).tolist(), first[known], end[known]):
            yield text, place, self.starts[a:b]


class Patterns:
    """The windows of benchmark items (id, text), ready to be searched for."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        self.ids = [item for item, _ in items]
        texts, lengths, counts = [], [np.zeros(1, np.int64)], [0]
        for _, text in items:
            words = words_of((text or "").encode())
            texts.append(b"".join(w + b" " for w in words))
            lengths.append(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            counts.append(len(words))
        self.text = b"".join(texts)
        self.offsets = np.cumsum(np.concatenate(lengths))  # where each word starts in the text
        self.first = np.cumsum(counts)  # first word of each item
        hashes, _ = word_hashes(pa.array([self.text], pa.large_binary()).cast(pa.large_string()), in_word())
        sizes = np.diff(self.first)
        of = np.repeat(np.arange(len(items)), sizes)
        left = self.first[1:][of] - np.arange(len(of))  # words from here to the item's end
        self.tables = []
        for length in np.unique(np.minimum(sizes, window)):
            if length:
                starts = np.flatnonzero((np.minimum(sizes, window)[of] == length) & (left >= length))
                self.tables.append(SearchTable(int(length), hashes, starts, of[starts]))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text its number of words, the word ranges that equal a pattern, and the ids of the items."""
        hashes, firsts = word_hashes(texts, in_word())
        blocks = {size: run_hashes(hashes, size) for size in {t.block for t in self.tables}}
        reached: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        for table in self.tables:
            for text, place, starts in table.candidates(hashes, blocks[table.block], firsts):
                reached.setdefault(text, []).append((place, place + table.length, starts))
        for text, n in enumerate(np.diff(firsts).tolist()):
            yield n, *(self.compare(texts[text].as_py().encode(), reached[text]) if text in reached else ([], set()))

    def compare(self, text: bytes, reached: list[tuple[int, int, np.ndarray]]) -> tuple[list[tuple[int, int]], set[str]]:
        """The word ranges (start, end) that equal one of their patterns, and the ids of the items of those."""
        inside = np.pad(in_word()[np.frombuffer(text, np.uint8)], 1)
        edges = np.flatnonzero(inside[1:] != inside[:-1])  # starts and ends of words in turn
        compared, ranges, found = {}, [], set()
        for place, end, starts in reached:
            words = b"".join(w + b" " for w in words_of(text[edges[2 * place]:edges[2 * end - 1]]))
            if words not in compared:
                equal = [s for s in starts if self.text[self.offsets[s]:self.offsets[s + end - place]] == words]
                found.update(self.ids[i] for i in np.searchsorted(self.first, equal, "right") - 1)
                compared[words] = bool(equal)
            if compared[words]:
                ranges.append((place, end))
        return ranges, found - {None}


def _search(patterns):
    """Add one block's hits (word ranges, joined) and items to those found so far."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column = lambda name: batch.column(batch.schema.get_field_index(name))
        counts, hits, items = [], [], []
        for (n, ranges, found), old, known in zip(patterns.value.search(column("_text")), column("_hits").to_pylist(),
                                                  column("_items").to_pylist()):
            joined = []
            for start, end in sorted([*(tuple(r.values()) for r in old), *ranges]):
                if joined and start <= joined[-1]["end"]:
                    joined[-1]["end"] = max(end, joined[-1]["end"])
                else:
                    joined.append({"start": start, "end": end})
            counts.append(n)
            hits.append(joined)
            items.append(sorted(found.union(known)))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]

    return compute


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, least_percent: int = 5) -> DataFrame:
    """docs with n_words, n_hit, items (ids with occurring windows, sorted as strings) and contaminated.

    A word is hit when it lies inside any occurrence of a window; a document is contaminated
    when at least `least_percent` of its words are hit. Words are runs of letters, digits and
    non-ASCII characters with A-Z lowered. A null or empty text has no words and is clean; an
    item without words matches nothing; an item without an id marks words but is not listed.
    Columns of docs named like a result column are replaced. Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / ITEM_BYTES))
    found = docs.withColumns({"_text": F.col(text_col), "_hits": F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"),
                              "_items": F.expr("cast(array() as array<string>)")})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        patterns = Patterns(list(zip(*(c.to_pylist() for c in rows.columns))), window)
        found = with_results(found if block == 0 else stored(found, "benchmark-hits"),
                             "_n long, _hits array<struct<start:bigint,end:bigint>>, _items array<string>",
                             _search(spark.sparkContext.broadcast(patterns)))
    hit = F.aggregate("_hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return (found.withColumns({"n_words": F.col("_n"), "n_hit": hit, "items": F.col("_items")})
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * least_percent))
            .drop("_text", "_n", "_hits", "_items"))


def item_digest(ids: str) -> Column:
    """SHA-256 of a column of item ids, joined by commas."""
    return F.sha2(F.array_join(ids, ","), 256)
