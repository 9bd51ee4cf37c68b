"""Mixing sources to target weights with hash thresholds, without sorting documents.

Each document gets a fixed 48-bit hash. A source that should give t times its own size takes
every document floor(t) times, and once more where the hash lies below the source's threshold.
The threshold comes from histograms: words by source and upper hash bits show in which bucket
the budget runs out, and only that bucket is summed again by the next bits. A larger
budget only raises the threshold, so a smaller mix is always part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymlytics.llm.storage import broadcast_if_few, stored

LEVELS, LEVEL_BITS = 4, 12  # a document's hash is read in 4 steps of 4,096 buckets
WEIGHTS = (3, 1, 2)


def count_words(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, percent: int = 150, most_times: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) for a table with one row per source.

    Sources in code-point order, null last, take the weights in turn and share `percent` of all
    sizes. A source stops at `most_times` its size; what it leaves goes to the others by weight.
    Sources are filled in the order in which they reach their limit, so one pass suffices.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weighted = (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
                .withColumn("limit", F.col("source_size") * most_times))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = (weighted.withColumn("place", F.row_number().over(filling))
              .withColumn("rest", F.sum("source_size").over(everything) * percent / 100
                          - F.coalesce(F.sum("limit").over(before), F.lit(0)))
              .withColumn("others", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("level", F.col("rest") / F.col("others")))
    open_ones = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    level = F.min(open_ones).over(everything)["level"]
    target = F.least(F.col("limit"), level * F.col("weight"))  # least() skips the null level of a mix without open sources
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def _at_boundary(light: DataFrame, edge: DataFrame) -> DataFrame:
    """Documents in the bucket where their source's budget runs out."""
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("prefix") == F.col("p"))
    edge = edge.select(F.col("source").alias("s"), F.col("prefix").alias("p"), "left")
    return light.join(broadcast_if_few(edge), same).drop("s", "p")


def mix_sources(docs: DataFrame, percent: int = 150, most_times: int = 2, weights: tuple[int, ...] = WEIGHTS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """docs with size (words), source_size, target, copies and taken (copies times size).

    Each source's taken words come within about one document of its target. Equal rows share
    their hash and are taken alike. A null text has size 0; a null source is a source of its
    own. Documents of size 0 are taken as their hash says and cost nothing. The same table
    gives the same mix on every run. Columns of docs named like a result column are replaced.
    """
    bits = LEVELS * LEVEL_BITS
    document_hash = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col), F.lit("mix")), 64 - bits)
    base = docs.withColumns({"_source": F.col(source_col), "size": count_words(F.col(text_col)), "_hash": document_hash})
    light = stored(base.select(F.col("_source").alias("source"), "size", F.col("_hash").alias("hash")), "mix-sizes")
    times = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = stored(source_targets(light.groupBy("source").agg(F.sum("size").alias("source_size")), percent, most_times,
                                    weights).withColumn("times", times), "mix-targets")

    edge = targets.select("source", F.lit(0).cast("long").alias("prefix"),
                          (F.col("target") - F.col("times") * F.col("source_size")).alias("left"))
    for level in range(LEVELS):
        known, wanted = (F.shiftrightunsigned("hash", bits - LEVEL_BITS * n) for n in (level, level + 1))
        histogram = (_at_boundary(light.withColumn("prefix", known), edge)
                     .groupBy("source", "left", wanted.alias("prefix")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("prefix"))
        edge = stored(histogram.withColumn("left", F.col("left") - upto + F.col("words"))
                      .where((F.col("left") >= 0) & (F.col("left") < F.col("words"))), "mix-boundary")

    # The document at the boundary is taken when that brings the sum closer to the target.
    limit = F.col("prefix") + (F.col("left") * 2 > F.col("words")).cast("long")
    limits = (targets.join(edge.select(F.col("source").alias("s"), limit.alias("_limit")),
                           F.col("source").eqNullSafe(F.col("s")), "left")
              .select(F.col("source").alias("_s"), "source_size", "target", F.col("times").alias("_times"),
                      F.coalesce("_limit", F.lit(0)).alias("_limit")))
    once_more = (F.col("_hash") < F.col("_limit")).cast("long")
    return (base.drop("source_size", "target", "copies", "taken")
            .join(broadcast_if_few(stored(limits, "mix-limits")), F.col("_source").eqNullSafe(F.col("_s")))
            .withColumn("copies", F.least(F.col("_times") + once_more, F.lit(most_times)).cast("long"))
            .withColumn("taken", F.col("copies") * F.col("size")).drop("_source", "_hash", "_s", "_limit", "_times"))
