"""Which tokens of two vocabularies stand for the same bytes of a corpus, and how often.

Both tokenizers encode a text; where tokens of both end at one byte, the text is cut into
groups. In most groups one token of each side stands alone with the same bytes, so the second
id follows from the first by a fixed table, and those links are counted in one vector as long
as the vocabulary. Only links within the other, irregular groups are shuffled as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymlytics.llm.byte_encoding import byte_encoder, byte_letters
from gymlytics.llm.piece_encoding import SPACE, piece_encoder
from gymlytics.llm.storage import stored, with_results
from gymlytics.llm.word_memory import WordMemory

PAIRS_AT_ONCE = 2_000_000  # distinct pairs that a task counts before it hands them on
FREQUENT_PAIRS = 500_000  # pairs at most whose figures every task gets as a table
KNOWN_WORDS = 300_000  # words whose groups a worker remembers
TEXT_BYTES = 512 << 10  # of texts aligned at once; their groups and links take several times as much


class Aligner:
    """Groups and links of texts between a byte-level vocabulary (a) and a piece vocabulary (b)."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a, self.b = byte_encoder(byte_file), piece_encoder(piece_file)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = self.a.library.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte_of[letter] for letter in token) if token not in self.a.specials else b""
        pieces = [piece.replace(SPACE, " ").encode() for piece in self.b.fits.pieces]
        for byte, i in enumerate(self.b.byte_ids):
            pieces[i] = bytes([byte])
        if len(tokens) * len(pieces) >= 1 << 31:
            raise ValueError("these vocabularies have too many pairs for 32-bit numbers")
        self.n_b = len(pieces)
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in side]) for side in (tokens, pieces))
        single = set(self.b.byte_ids)
        by_bytes = {pieces[i]: i for i in self.b.byte_ids} | {p: i for i, p in enumerate(pieces) if i not in single}
        self.same = np.array([by_bytes.get(token, -1) if token else -1 for token in tokens])
        self.same_text = [f"{a}|{b}" for a, b in enumerate(self.same.tolist())]
        self.known = WordMemory(self._words, KNOWN_WORDS)

    def align(self, text: str) -> tuple[str, bytes, bytes, int]:
        """Groups as text, a-ids of tokens with the same bytes as a b-token, other links, and the number of a-tokens."""
        if not text or SPACE in text:  # the pieces of a text with this character spell another text
            return "", b"", b"", 0
        groups, same, links, n = zip(*self.known.look_up(self.a.words(text)))
        return ";".join(groups), b"".join(same), b"".join(links), sum(n)

    def _words(self, words: list[str]) -> list[tuple[str, bytes, bytes, int]]:
        ids_a, ids_b = self.a.word_ids(words), self.b.word_ids(words)
        a, b = (np.frombuffer(b"".join(ids), np.int32) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        # Between two neighbouring ends lie bytes of one token of each side: a link.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        closed = np.flatnonzero((ends_a[at_a] == ends) & (ends_b[at_b] == ends))  # last links of groups
        opened = np.concatenate([[0], closed[:-1] + 1])
        alone = closed[(opened == closed) & (self.same[a[at_a[closed]]] == b[at_b[closed]])]
        regular = np.zeros(len(ends), bool)
        regular[alone] = True
        links = (a[at_a] * self.n_b + b[at_b])[~regular].astype(np.int32).tobytes()
        same = a[at_a[alone]].tobytes()
        groups = list(map(self.same_text.__getitem__, a[at_a[closed]].tolist()))
        for group in np.flatnonzero(~regular[closed]).tolist():
            first, last = opened[group], closed[group]
            sides = (a[at_a[first]:at_a[last] + 1], b[at_b[first]:at_b[last] + 1])
            groups[group] = "|".join([",".join(map(str, side.tolist())) for side in sides])

        # Cut everything at the ends of the words, which are ends of groups too.
        n_a = np.array([len(ids) // 4 for ids in ids_a])
        last_links = np.searchsorted(ends, ends_a[np.cumsum(n_a) - 1])
        n_groups = np.searchsorted(closed, last_links) + 1
        n_same = np.cumsum(regular)[last_links]
        cuts = np.stack([n_groups, 4 * n_same, 4 * (last_links + 1 - n_same)], axis=1).tolist()
        out, i, j, k = [], 0, 0, 0
        for (to_i, to_j, to_k), n in zip(cuts, n_a.tolist()):
            out.append((";".join(groups[i:to_i]), same[j:to_j], links[k:to_k], n))
            i, j, k = to_i, to_j, to_k
        return out


@cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of this Python worker, which keeps its known words from task to task."""
    return Aligner(byte_file, piece_file)


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def align_vocabularies(docs: DataFrame, byte_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """docs with n_a, n_b, n_groups, n_links, groups, same and links.

    Every text is encoded with a space put in front. `groups` lists the ids of both sides by
    group as `a1,a2|b1;a3|b2,b3`. `same` has the a-ids whose one partner has the same bytes,
    `links` every other pair of overlapping tokens as a * vocabulary size + b. Null and empty
    texts, and those with the character U+2581, which pieces can't spell, have no tokens. Every
    row is aligned by itself; columns of docs named like a result column are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        align = aligner(byte_file, piece_file).align
        groups, same, links, n_a = zip(*(align(text or "") for text in batch.column(text_col).to_pylist()))
        n_groups = [g.count(";") + 1 if g else 0 for g in groups]
        n_b = [g.count(",") + 2 * n - a for g, n, a in zip(groups, n_groups, n_a)]
        n_links = [(len(s) + len(o)) // 4 for s, o in zip(same, links)]
        return [*(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_links)), pa.array(groups, pa.string()), _lists(same), _lists(links)]

    return with_results(docs, "n_a long, n_b long, n_groups long, n_links long, groups string, same array<int>, links array<int>", compute, TEXT_BYTES)


def count_links(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """a, b, n (links between the two ids in all texts), same (in groups of their own) and best (no a has more with b)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = aligner(byte_file, piece_file)
        alone = np.zeros(len(maps.same), np.int64)
        links, counts = np.empty(0, np.int32), np.empty(0, np.int64)

        def pairs(a: np.ndarray, b: np.ndarray, n: np.ndarray, same: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(n, pa.int64()),
                                               pa.array(np.full(len(a), same))], names=["a", "b", "n", "same"])

        for batch in batches:
            alone += np.bincount(batch.column("same").flatten().to_numpy(), minlength=len(alone))
            found, n = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            links, place = np.unique(np.concatenate([links, found]), return_inverse=True)
            sums = np.zeros(len(links), np.int64)
            np.add.at(sums, place, np.concatenate([counts, n]))
            counts = sums
            if len(links) > PAIRS_AT_ONCE:
                yield pairs(links // maps.n_b, links % maps.n_b, counts, False)
                links, counts = links[:0], counts[:0]
        yield pairs(links // maps.n_b, links % maps.n_b, counts, False)
        used = np.flatnonzero(alone)
        yield pairs(used, maps.same[used], alone[used], True)

    counted = stored(aligned.select("same", "links").mapInArrow(count, "a int, b int, n long, same boolean")
                     .groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("same").alias("same")), "token-links")
    most = counted.groupBy("b").agg(F.max("n").alias("most"))  # at most one row per id of a vocabulary
    return counted.join(F.broadcast(most), "b").select("a", "b", "n", "same", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, counted: DataFrame, byte_file: str, piece_file: str, row_col: str) -> DataFrame:
    """aligned without same and links, but with count_sum (n over all links) and n_best (links that are best).

    `row_col` tells the rows apart. Every task gets a vector for the ids with a same-bytes
    partner and a table of the most frequent other pairs, which cannot be more than
    FREQUENT_PAIRS; the remaining, rare pairs are joined.
    """
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    table = counted.where(F.col("same") | (F.col("n") * FREQUENT_PAIRS > total)).toArrow()
    a, b, n, best = (table[c].to_numpy() for c in ("a", "b", "n", "best"))
    same = table["same"].to_numpy()

    def rate(batch: pa.RecordBatch) -> list[pa.Array]:
        maps = aligner(byte_file, piece_file)
        alone = np.zeros((2, len(maps.same)), np.int64)
        alone[:, a[same]] = n[same], best[same]
        keys = a.astype(np.int64) * maps.n_b + b
        order = np.argsort(keys)
        keys, values = np.append(keys[order], -1), np.stack([np.append(n[order], 0), np.append(best[order], 0)])
        ids, links = batch.column("same"), batch.column("links")
        codes = links.flatten().to_numpy()
        place = np.searchsorted(keys[:-1], codes)
        known = keys[place] == codes
        place[~known] = len(keys) - 1
        results = []
        for row in (0, 1):
            sums = np.zeros(len(batch), np.int64)
            for lists, figures in ((ids, alone[row][ids.flatten().to_numpy()]), (links, values[row][place])):
                before = np.concatenate([[0], np.cumsum(figures)])
                ends = np.cumsum(lists.value_lengths().to_numpy())
                sums += before[ends] - before[ends - lists.value_lengths().to_numpy()]
            results.append(pa.array(sums))
        rare = np.concatenate([[0], np.cumsum(~known)])[np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])]
        return [*results, pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(codes[~known]))]

    rated = with_results(aligned, "count_sum long, n_best long, _rare array<int>", rate).drop("same", "links")
    size = F.lit(int(aligner(byte_file, piece_file).n_b))
    others = (rated.select(F.col(row_col).alias("_r"), F.explode("_rare").alias("_link")).groupBy("_r", "_link").agg(F.count("*").alias("_k"))
              .join(counted.select((F.col("a") * size + F.col("b")).alias("_link"), "n", F.col("best").cast("long").alias("best")), "_link")
              .groupBy("_r").agg(F.sum(F.col("n") * F.col("_k")).alias("_sum"), F.sum(F.col("best") * F.col("_k")).alias("_best")))
    return (rated.join(others, F.col(row_col) == F.col("_r"), "left")
            .withColumns({"count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("_best", F.lit(0))})
            .drop("_rare", "_r", "_sum", "_best"))
