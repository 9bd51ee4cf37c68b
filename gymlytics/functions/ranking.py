"""Positions 1..n over a whole table without moving it into one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymlytics.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in the given total order.

    A window without PARTITION BY would pull the whole table into one task. Instead the
    rows are range-partitioned and sorted on the order keys, each row's index inside
    its partition is read from monotonically_increasing_id, and the partition offsets
    (one row per partition, so a size-bounded broadcast) are added. `order` must be a
    total order (end it with a key) so the numbering is deterministic.

    The range partitioner samples with a seed tied to the RDD, so two separately planned
    copies of the same partitioning may draw different bounds. The partitioned rows are
    therefore checkpointed once (eagerly, to the session's checkpoint folder) and both the
    partition counts and the numbering read that copy. A reliable checkpoint, unlike a
    cache, is never matched to a later query over changed input files.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = "_gp_mid"
    ranked = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn(mid, F.monotonically_increasing_id()))
    checkpoint_root(spark)
    ranked = ranked.checkpoint(eager=True)
    part = F.shiftright(F.col(mid), _LOCAL_BITS)
    local = F.col(mid) - F.shiftleft(part, _LOCAL_BITS)
    counts = ranked.groupBy(part.alias("_gp_part")).agg(F.count(F.lit(1)).alias("_gp_n"))
    offsets = counts.select(
        "_gp_part",
        (F.sum("_gp_n").over(Window.orderBy("_gp_part")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_gp_n")).alias("_gp_offset"))
    return (ranked.join(F.broadcast(offsets), part == F.col("_gp_part"))
                  .withColumn(name, F.col("_gp_offset") + local + 1)
                  .drop(mid, "_gp_part", "_gp_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position",
          rank_type: str = "int") -> DataFrame:
    """The first k rows in the given total order, numbered 1..k.

    orderBy + limit plans as a partial top-k in every task (TakeOrderedAndProject), so
    only k rows per task travel; the final numbering runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(rank_type))
