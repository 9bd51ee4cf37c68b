"""Intermediate tables on the cluster's shared storage, and column appending by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gymlytics.session import scratch_path

BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once below the checkpoint folder and return the written table.

    Later uses read the files instead of computing df again, and survive lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """df marked for broadcasting when it has at most that many rows; else Spark chooses the join.

    Meant for tables of a few short columns, so the bound on rows bounds the bytes.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def slices(batch: pa.RecordBatch, most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts of about `most_bytes` at most, or of one row."""
    rows = max(1, len(batch))
    if batch.get_total_buffer_size() <= most_bytes or rows == 1:
        yield batch
        return
    sizes = np.zeros(rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        elif pa.types.is_list(column.type):
            sizes += 4 * pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_bytes, "right")))
        yield batch.slice(at, end - at)
        at = end


def with_results(df: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], most_bytes: int = BATCH_BYTES) -> DataFrame:
    """df with the columns `fields` that `compute` derives from Arrow batches of about `most_bytes` at most.

    A column of df with the name of a result column is replaced.
    """
    added = StructType.fromDDL(fields)
    kept = df.drop(*added.names)
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, most_bytes)):
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, *compute(batch)], names=[*names, *added.names])

    return df.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))
