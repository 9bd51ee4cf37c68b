"""Near-duplicate documents by b-bit MinHash.

Documents are sets of word shingles. Each set gets 1,024 minima: 48 bands of five minima name
the buckets in which candidates meet, and the two low bits of every minimum are packed into a
signature of 32 64-bit numbers. Bit counts on two signatures estimate their similarity,
corrected for the quarter of low bits that agree by chance; pairs that pass are confirmed on
their full shingle sets.

Large buckets never produce all their pairs. Every member is first compared with the bucket's
smallest document. Only members that are still
in different components afterwards are paired, and by the triangle inequality of the Jaccard
distance a document far from the bucket's smallest one cannot be near that document's own
neighbours.

Texts are never shuffled. A bit table of fixed size tells the tasks that read the texts which
ones take part in a pair, and only the shingle sets of those travel.

Two sets with a similarity of 0.75 share no bucket with a probability of 2e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymlytics.llm.components import components
from gymlytics.llm.hashing import mix, not_white_space, word_hashes
from gymlytics.llm.storage import stored

MINIMA = 1024
BANDS, BAND_ROWS = 48, 5
LOW_BITS = 2
LANES = MINIMA * LOW_BITS // 64
SLACK = 0.07  # over four standard deviations of the estimated similarity
ID_BITS = 27  # the bit table of wanted ids has 2**27 bits (16 MB)
BLOCK, DOCS_AT_ONCE = 1 << 15, 1000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one after the other, and where each starts."""
    words, starts = word_hashes(texts, not_white_space())
    grams = np.zeros(len(words), np.uint64)
    factor = 1
    for i in range(min(width, len(words))):
        grams[:len(words) - i] += words[i:] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    grams = mix(grams)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= width:
            sets.append(np.unique(grams[a:b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.array([whole ^ w], np.uint64))[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate([*sets, np.empty(0, np.uint64)]), ends


def minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of MINIMA well-mixed values per set; sets must not be empty."""
    rng = np.random.default_rng(97)
    xors = rng.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
    factors = rng.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((MINIMA, len(starts) - 1), np.uint64)
    at = 0
    while at < len(starts) - 1:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK, "right")) - 1)
        block, offsets = values[starts[at]:starts[end]], starts[at:end] - starts[at]
        for k in range(MINIMA):
            out[k, at:end] = np.minimum.reduceat((block ^ xors[k]) * factors[k], offsets)
        at = end
    return mix(out).T


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, starts = shingle_sets(batch.column(1), width)
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            marks = np.zeros((2, len(sizes)), np.uint64)
            lanes, bands = np.zeros((len(sizes), LANES), np.uint64), np.zeros((len(sizes), BANDS), np.uint64)
            if len(full):
                offsets = np.append(starts[full], len(values))
                marks[0, full] = np.add.reduceat(mix(values), offsets[:-1])
                marks[1, full] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), offsets[:-1])
            for part in np.split(full, range(DOCS_AT_ONCE, len(full), DOCS_AT_ONCE)) if len(full) else []:
                first, last = starts[part[0]], starts[part[-1] + 1]
                low = minima(values[first:last], np.append(starts[part], last) - first)
                key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(part), 1))
                for i in range(BAND_ROWS):
                    key = mix(key * np.uint64(31) + low[:, i:BANDS * BAND_ROWS:BAND_ROWS])
                bands[part] = key
                bits = (low & np.uint64((1 << LOW_BITS) - 1)).reshape(len(part), LANES, -1)
                lanes[part] = np.bitwise_or.reduce(bits << np.arange(0, 64, LOW_BITS, dtype=np.uint64), axis=2)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(
                pa.list_(pa.int64())) for x in (lanes, bands)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes.astype(np.int64)), *(pa.array(m.view(np.int64)) for m in marks), *lists],
                names=["id", "n_shingles", "mark_a", "mark_b", "signature", "bands"])

    return run


def _wanted_ids(ids: DataFrame) -> np.ndarray:
    """A bit table with the places of all ids set; further ids may share their places."""
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - ID_BITS) + 1  # Spark counts bits and pages from 1
    pages = (ids.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    table = np.zeros((1 << ID_BITS) // 8, np.uint8)
    for row in pages.toLocalIterator():
        start = (row.page - 1) * len(row.bits)
        table[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def _sets(width: int, wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            asked = (wanted.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1
            batch = batch.filter(pa.array(asked.astype(bool)))
            values, starts = shingle_sets(batch.column(1), width)
            lists = pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists.cast(pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def _differing(x: Column, y: Column) -> Column:
    """Groups of low bits in which two parts of signatures differ."""
    bits = x.bitwiseXOR(y)
    return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))


def _similarity(differing: Column, of: int) -> Column:
    chance = 1 / (1 << LOW_BITS)
    return (1 - differing / of - chance) / (1 - chance)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two packed signatures from the count of differing low-bit groups."""
    return _similarity(F.aggregate(F.zip_with(a, b, _differing), F.lit(0), lambda n, part: n + part), MINIMA)


def rough_similarity(a: str, b: str) -> Column:
    """The same from the first quarter of the signatures, in less time and half as exact."""
    parts = LANES // 4
    return _similarity(sum((_differing(F.col(a)[i], F.col(b)[i]) for i in range(parts)), F.lit(0)), MINIMA // 4)


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    wanted = texts.sparkSession.sparkContext.broadcast(_wanted_ids(pairs.select(F.col("a").alias("id")).union(pairs.select("b"))))
    placed = texts.where("id is not null").withColumn("place", F.shiftrightunsigned(F.xxhash64("id"), 64 - ID_BITS))
    sets = stored(placed.mapInArrow(_sets(width, wanted), "id long, shingles array<long>"), "shingle-sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (both.select("a", "b", shared.alias("n"), (F.size("sa") + F.size("sb")).alias("total"))
            .where(F.col("n") * 100 >= percent * (F.col("total") - F.col("n"))).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable over links), kept.

    Words are cut at ASCII white space with A-Z lowered. Two documents are linked when their
    shingle sets share `percent` of their union. A text with fewer than `width` words is one
    shingle; a null, empty or blank text has none, is linked with nothing and is kept. Rows
    with the same id count as one document with several texts. Rows without an id are kept
    unless a row with an id has the same words. Columns other than the two named are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = stored(texts.mapInArrow(
        _sketch(width), "id long, n_shingles long, mark_a long, mark_b long, signature array<long>, bands array<long>"),
        "sketches")
    filled = sketch.where("n_shingles > 0")
    classes = filled.groupBy("mark_a", "mark_b").agg(F.min("id").alias("first"))
    first = stored(filled.join(classes, ["mark_a", "mark_b"]).where("id = first")
                   .select("id", "signature", "bands").distinct(), "classes")

    # Bucket members beside the bucket's smallest document.
    rows = first.select("id", F.explode("bands").alias("band"))
    hubs = rows.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(rows.join(hubs, "band"), "buckets")
    signed = first.select("id", "signature")

    def estimated(pairs: DataFrame) -> DataFrame:
        return (pairs.join(signed.select(F.col("id").alias("a"), F.col("signature").alias("x")), "a")
                .join(signed.select(F.col("id").alias("b"), F.col("signature").alias("y")), "b")
                .select("a", "b", estimated_similarity("x", "y").alias("similarity")))

    least = percent / 100
    to_hub = stored(estimated(members.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()),
                    "hub-pairs")
    links = stored(_confirmed(to_hub.where(F.col("similarity") >= least - SLACK).select("a", "b"), texts, width, percent), "links")
    labels = components(links)

    # Members of one bucket in different components: all but the bucket's main component meet the rest.
    placed = (members.join(labels.withColumnRenamed("node", "id"), "id", "left")
              .select("band", "id", "hub", F.coalesce("component", "id").alias("component")))
    counts = placed.groupBy("band", "component").count()
    mixed = (counts.groupBy("band").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("n"))
             .where("n > 1").select("band", F.col("most.component").alias("main")))
    near = to_hub.select(F.col("a").alias("id"), F.col("b").alias("hub"),
                         (F.col("similarity") >= 2 * least - 1 - SLACK).alias("near"))
    linked = links.select(F.col("a").alias("id"), F.col("b").alias("hub"), F.lit(True).alias("linked"))
    placed = stored(placed.join(mixed, "band").join(near, ["id", "hub"], "left").join(linked, ["id", "hub"], "left")
                    .join(first, "id")
                    .select("band", "id", "component", "signature", "bands", (F.col("component") == F.col("main")).alias("in_main"),
                            F.coalesce("near", F.lit(True)).alias("near"),
                            (F.col("linked").isNotNull() | (F.col("id") == F.col("hub"))).alias("linked")), "mixed-buckets")
    x, y = placed.where("not in_main").alias("x"), placed.alias("y")
    far_from_hub = ~F.col("x.near") & F.col("y.linked")
    first_shared_band = F.col("x.band") == F.array_min(F.array_intersect("x.bands", "y.bands"))
    across = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & ~far_from_hub
                     & (F.col("y.in_main") | (F.col("x.id") < F.col("y.id")))
                     & (rough_similarity("x.signature", "y.signature") >= least - 2 * SLACK) & first_shared_band
                     & (estimated_similarity("x.signature", "y.signature") >= least - SLACK))
              .select(F.least("x.id", "y.id").alias("b"), F.greatest("x.id", "y.id").alias("a")).distinct())
    more = stored(across.join(to_hub.select("a", "b"), ["a", "b"], "left_anti"), "cross-pairs")
    if not more.isEmpty():
        labels = components(links.union(_confirmed(more, texts, width, percent)))

    # Written first, so that the last join can split the rows of a text with very many copies over tasks.
    named = stored(classes.join(labels.withColumnRenamed("node", "first"), "first", "left").select(
        "mark_a", "mark_b", F.coalesce("component", "first").alias("component")), "class-names")
    return (sketch.select("id", "n_shingles", "mark_a", "mark_b").join(named, ["mark_a", "mark_b"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
