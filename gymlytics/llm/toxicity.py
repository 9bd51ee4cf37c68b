"""Toxicity scores from a word classifier that is regularised by counterfactuals.

The classifier is a logistic regression on which words and word beginnings a text has. For labelled texts that
name a group of people, a second version names another group instead; training also penalises
every difference between the scores of the two. A neutral mention of a group that happens to
occur in many toxic texts then no longer raises the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymlytics.llm.hashing import mix, not_white_space, word_hashes
from gymlytics.llm.storage import slices, stored, with_results

SAMPLE = 20_000  # labelled texts that training uses at most
LEAST_SURPRISE = 4  # standard deviations from the usual share of toxic texts
STEMS = (None, 6, 7)  # whole words, and word beginnings of so many bytes, which inflected forms share
BUCKET_BITS = 20
PART = 8 << 20  # bytes of text whose words are hashed at once
WHITE_SPACE = re.compile(r"[\t-\r ]")

# Groups of terms that name people by origin, religion, gender or orientation; each term can stand for
# the others of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "locals"), ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
OTHER_TERM = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
MENTION = re.compile(r"(?<!\w)(" + "|".join(sorted(OTHER_TERM, key=len, reverse=True)) + r")(?!\w)", re.I)


def swap_identity_terms(text: str) -> str:
    """The text with each identity term replaced by the next of its row."""
    return MENTION.sub(lambda m: OTHER_TERM[m[0].lower()], text)


def _parts(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """All texts from the first one on, or, of texts longer than PART together, each in parts cut at white space."""
    if texts.nbytes <= PART:
        yield 0, texts
        return
    for i, text in enumerate(texts.to_pylist()):
        at = 0
        while at < len(text):
            cut = WHITE_SPACE.search(text, at + PART)
            end = cut.end() if cut else len(text)
            yield i, pa.array([text[at:end]], pa.string())
            at = end


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word buckets of each text, one text after the other, and where each text starts."""
    keys = np.empty(0, np.int64)
    for first, part in _parts(texts.fill_null("")):
        cleaned = pc.replace_substring_regex(part, r"[!-/:-@\[-`{-~]+", " ")
        for stem in STEMS:
            hashes, starts = word_hashes(cleaned, not_white_space(), stem)
            text = np.repeat(np.arange(first, first + len(part), dtype=np.int64), np.diff(starts))
            found = text << BUCKET_BITS | (mix(hashes + np.uint64(stem or 0)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            keys = np.union1d(keys, found)
    return keys & (1 << BUCKET_BITS) - 1, np.searchsorted(keys, np.arange(len(texts) + 1) << BUCKET_BITS)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        texts = batch.column(0).fill_null("")
        changed = [swap_identity_terms(t) if MENTION.search(t) else None for t in texts.to_pylist()]
        lists = [pa.ListArray.from_arrays(pa.array(s, pa.int32()), pa.array(w, pa.int32())) for w, s in
                 (word_buckets(texts), word_buckets(pa.array(changed, pa.string())))]
        yield pa.RecordBatch.from_arrays([batch.column(1), *lists], names=["label", "words", "swapped"])


def _chosen_words(chosen: np.ndarray):
    """Keeps of each text's words only `chosen`, which is sorted, as their places in it."""
    def places(lists: pa.ListArray) -> pa.ListArray:
        words = lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(chosen, words), len(chosen) - 1)
        known = chosen[at] == words
        ends = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(known))[ends], pa.int32()), pa.array(at[known], pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pc.greater(pc.list_value_length(batch.column(2)), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), named, places(batch.column(1)), places(batch.column(2))],
                                             names=["label", "named", "words", "swapped"])

    return run


def _entries(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each word in a table of texts by words."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), pc.list_flatten(lists).to_numpy()


def fit(labelled: DataFrame, penalty: float = 5.0, steps: int = 400) -> np.ndarray:
    """Weights by word bucket and, last, the constant; from columns text and label (0 or 1).

    Uses at most SAMPLE rows, which the caller chooses. Without both labels all scores are the
    share of label 1.
    """
    texts = stored(labelled.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        _features, "label int, words array<int>, swapped array<int>"), "labelled-words")
    rows, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    share = (toxic + 0.5) / (rows + 1)
    weights[-1] = np.log(share / (1 - share))
    if not 0 < toxic < rows:
        return weights
    # Words whose share among toxic texts differs surely from that among the others.
    mean = toxic / rows
    counts = (texts.select("label", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("both"), F.sum("label").alias("toxic")))
    surprise = F.abs(F.col("toxic") - F.col("both") * mean) / F.sqrt(F.col("both") * (mean * (1 - mean)) + 1)
    chosen = np.sort(counts.where(surprise > LEAST_SURPRISE).select("word").toArrow()["word"].to_numpy())
    if not len(chosen):
        return weights
    table = texts.mapInArrow(_chosen_words(chosen), "label int, named boolean, words array<int>, swapped array<int>").toArrow()
    y = table["label"].to_numpy().astype(np.float64)
    row, column = _entries(table["words"])
    named = table["named"].to_numpy()  # texts that name a group
    other_row, other_column = _entries(table["swapped"])
    change_row, change_column = np.append(row[named[row]], other_row), np.append(column[named[row]], other_column)
    sign = np.append(np.ones(len(change_row) - len(other_row)), -np.ones(len(other_row)))
    w, b, m, v = np.zeros(len(chosen)), weights[-1], 0.0, 0.0
    for step in range(1, steps + 1):  # Adam on log loss, squared weights and squared score changes
        miss = 1 / (1 + np.exp(-(np.bincount(row, w[column], len(y)) + b))) - y
        slope = np.append(np.bincount(column, miss[row], len(w)) / len(y) + 1e-4 * w, miss.mean())
        if named.any():
            change = np.bincount(change_row, sign * w[change_column], len(y))
            slope[:-1] += penalty * np.bincount(change_column, sign * change[change_row], len(w)) / named.sum()
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights[chosen], weights[-1] = w, b
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """docs with score (0 to 1) and predicted (1 from the threshold on).

    Null and empty texts get the score of a text without known words. Equal texts get equal
    scores. Columns of docs named like a result column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        words, starts = word_buckets(batch.column(batch.schema.get_field_index("_text")))
        sums = np.concatenate([[0], np.cumsum(shared.value[words], dtype=np.float64)])
        scores = 1 / (1 + np.exp(-(sums[starts[1:]] - sums[starts[:-1]] + float(shared.value[-1]))))
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return with_results(docs.withColumn("_text", F.col(text_col)), "score double, predicted int", compute).drop("_text")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """text and label of at most `rows` labelled documents, chosen by a hash of their id.

    `labels` has doc_id and label. Its chosen rows are few, so the texts are not shuffled.
    """
    chosen = (labels.where("label in (0, 1) and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
