"""Contiguous shards of nearly equal byte size, from global prefix sums.

Documents are put in order of their id over many partitions. Each partition sums its own
sizes, the partition totals give every partition its place in the whole, and the whole is cut
at equal distances. No task sees more than its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gymlytics.llm.storage import stored


def _running_sums(schema: StructType):
    """Rows of a partition with the bytes and rows before them in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes = n_rows = 0
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index("size")).to_numpy(zero_copy_only=False)
            before = n_bytes + np.cumsum(sizes) - sizes
            rows = np.arange(n_rows, n_rows + len(sizes))
            n_bytes, n_rows = n_bytes + int(sizes.sum()), n_rows + len(sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before, pa.int64()), pa.array(rows, pa.int64())],
                                             names=[*batch.schema.names, "_bytes_before", "_rows_before"])

    return run, StructType([*schema.fields, StructField("_bytes_before", LongType()), StructField("_rows_before", LongType())])


def with_sizes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with size (UTF-8 bytes plus 1) and text_crc32."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({"text_crc32": F.crc32(text.cast("binary")), "size": (F.octet_length(text) + 1).cast("long")})


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with size (UTF-8 bytes plus 1), text_crc32, shard and slot (place within the shard).

    Shards follow each other in id order and differ in bytes by about one document. A null text
    has size 1 and the checksum of an empty text. Rows without an id come first. Equal ids are
    ordered by checksum; equal rows are interchangeable. Columns of docs named like a result
    column are replaced. Documents with columns kept here are written once in shard order.
    """
    return place_in_shards(with_sizes(docs, text_col), shards, [id_col, "text_crc32"])


def place_in_shards(sized: DataFrame, shards: int, order: list[str]) -> DataFrame:
    """Rows that have a size, cut into `shards` contiguous parts of equal total size in the given order."""
    ordered = (sized.drop("shard", "slot", "_part", "_bytes_before", "_rows_before").repartitionByRange(*order)
               .sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()))
    run, schema = _running_sums(ordered.schema)
    placed = stored(ordered.mapInArrow(run, schema), "sharded")

    # One row per partition: what lies before it.
    totals = placed.groupBy("_part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("_part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_b"),
                          F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_r"),
                          F.sum("bytes").over(Window.partitionBy()).alias("_total"))
    middle = F.col("_b") + F.col("_bytes_before") + F.col("size") / 2
    cut = (placed.join(F.broadcast(parts), "_part")
           .withColumn("shard", F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int"))
           .withColumn("_row", F.col("_r") + F.col("_rows_before")))
    starts = cut.groupBy("shard").agg(F.min("_row").alias("_start"))
    return (cut.join(F.broadcast(starts), "shard").withColumn("slot", F.col("_row") - F.col("_start"))
            .drop("_part", "_bytes_before", "_rows_before", "_b", "_r", "_total", "_row", "_start"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard with its documents in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
