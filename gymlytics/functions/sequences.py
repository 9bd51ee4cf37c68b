"""Running aggregates in key order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymlytics.session import checkpoint_root


def _in_ranges(df: DataFrame, keys: list[str], num_partitions: int | None) -> DataFrame:
    """df in key order over partitions numbered in `_part`, written once so that all uses see the same cuts."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def prefix_max_before(df: DataFrame, key: str, value: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """For each row, the greatest `value` among rows with a smaller `key` (null if none).

    `key` must be unique. Rows are range-partitioned by key, however far apart the keys lie; a
    window runs inside each partition, and the maxima of earlier partitions come from a
    broadcast table with one row per partition.
    """
    parted = _in_ranges(df, [key], num_partitions)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parted.groupBy("_part").agg(F.max(value).alias("_max"))
               .select("_part", F.max("_max").over(earlier).alias("_carry")))
    within = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (parted.withColumn("_local", F.max(value).over(within)).join(F.broadcast(carried), "_part")
            .withColumn(out, F.greatest("_local", "_carry")).drop("_part", "_local", "_carry"))


def previous_in_group(df: DataFrame, group: str, order: list[str], value: str, out: str,
                      num_partitions: int | None = None) -> DataFrame:
    """For each row, `value` of the row before it within its group in the given order.

    A window partitioned by `group` sends a hot group (one product with a tenth of all
    lines) to a single task. Here rows are range-partitioned on (group, order), so a hot
    group spans several partitions; the lag runs inside each (partition, group) piece, and
    the first row of a piece takes the value of the previous partition's last row when that
    row belongs to the same group (a group's rows occupy consecutive partitions). The
    partition copy is checkpointed so both uses see the same partitioning; the table of
    last rows has one row per partition and is broadcast. (group, *order) must be unique.
    """
    keys = [group, *order]
    parted = _in_ranges(df, keys, num_partitions)
    w = Window.partitionBy("_part", group).orderBy(*order)
    local = parted.withColumn(out, F.lag(value).over(w)) \
        .withColumn("_first", F.row_number().over(w) == 1)
    last = (parted.groupBy("_part")
            .agg(F.max(F.struct(*keys, F.col(value).alias("_v"))).alias("_last"))
            .select((F.col("_part") + 1).alias("_part"),
                    F.col(f"_last.{group}").alias("_last_group"), F.col("_last._v").alias("_last_v")))
    return (local.join(F.broadcast(last), "_part", "left")
            .withColumn(out, F.when(F.col("_first") & (F.col("_last_group") == F.col(group)),
                                    F.col("_last_v")).otherwise(F.col(out)))
            .drop("_part", "_first", "_last_group", "_last_v"))
