"""Token ids of a corpus in one compressed file per shard, as a wavelet matrix.

A wavelet matrix stores one bit of every id per plane, highest first, and moves ids with a 0
before those with a 1 from plane to plane. Counts of ones at fixed distances let it read the
id at any place, count an id before a place and find its n-th occurrence without unpacking
the ids. Documents are written in id order; each file also holds their ids and lengths.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymlytics.llm.byte_encoding import byte_encoder
from gymlytics.llm.storage import stored
from gymlytics.session import scratch_path

END_ID = 2
SHARD_TOKENS = 4_000_000
STEP = 512  # bits between two stored counts


class WaveletMatrix:
    """Ids as bit planes with rank and select."""

    def __init__(self, n: int, planes: list[np.ndarray]) -> None:
        self.n, self.planes = n, planes
        self.ranks, self.zeros = [], []
        for plane in planes:
            ones = np.bitwise_count(np.resize(np.append(plane, np.zeros(-len(plane) % (STEP // 8), np.uint8)),
                                              (-(-len(plane) // (STEP // 8)), STEP // 8))).sum(axis=1, dtype=np.int64)
            self.ranks.append(np.concatenate([[0], np.cumsum(ones)]))
            self.zeros.append(n - int(self.ranks[-1][-1]))

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, rest = [], ids
        for bit in range(max(1, int(ids.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(len(ids), planes)

    def _ones(self, level: int, place: int) -> int:
        """Ones of a plane before a place."""
        at = place // STEP
        bits = np.unpackbits(self.planes[level][at * STEP // 8:-(-place // 8)], bitorder="little")
        return int(self.ranks[level][at]) + int(bits[:place - at * STEP].sum())

    def __getitem__(self, place: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place >> 3]) >> (place & 7) & 1
            ones = self._ones(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where occurrences of value before `end` lie below the last plane."""
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            one = value >> len(self.planes) - 1 - level & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of value before a place."""
        if value >> len(self.planes):
            return 0
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def find(self, value: int, nth: int) -> int:
        """Place of the nth occurrence of value, from 0."""
        if nth >= self.count(value):
            raise IndexError(nth)
        place = self._range(value, self.n)[0] + nth
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> len(self.planes) - 1 - level & 1
            wanted = place - self.zeros[level] if one else place
            low, high = 0, self.n - 1
            while low < high:  # the first place with more than `wanted` equal bits up to and including it
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            place = low
        return place

    def ids(self) -> np.ndarray:
        """All ids in order."""
        rest = np.zeros(self.n, np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            upper = np.empty_like(rest)
            upper[~ones], upper[ones] = rest[:self.zeros[level]], rest[self.zeros[level]:]
            rest = upper | ones.astype(np.uint32) << np.uint32(len(self.planes) - 1 - level)
        return rest


def write_file(path: str, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> None:
    """Write one shard; it appears under its name only when complete."""
    matrix, out = WaveletMatrix.of(ids), io.BytesIO()
    table = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(lengths, pa.int64())})
    planes = pa.table({"plane": pa.array([p.tobytes() for p in matrix.planes], pa.large_binary())})
    for part in (table, planes):
        part = part.replace_schema_metadata({"n": str(matrix.n)})
        with pa.ipc.new_stream(out, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(part)
    system, name = file_system(path)
    unfinished = f"{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as file:
        file.write(out.getbuffer())
    system.move(unfinished, name)


def read_file(path: str) -> tuple[pa.Table, WaveletMatrix]:
    """(doc_id, n_tokens) of the documents of a shard, and its ids."""
    system, name = file_system(path)
    with system.open_input_file(name) as file:
        docs = pa.ipc.open_stream(file).read_all()
        planes = pa.ipc.open_stream(file).read_all()
    return docs, WaveletMatrix(int(planes.schema.metadata[b"n"]), [np.frombuffer(p.as_py(), np.uint8) for p in planes["plane"]])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path and the name in it; file:/x and file:///x are the same."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _write(folder: str, tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_file)
        end = np.array([END_ID], "<u4").tobytes()
        docs, lengths, parts, n, seq = [], [], [], 0, 0

        def finish(part: int) -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{seq:06d}.tokens"
            write_file(path, docs, lengths, np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_pylist([{"path": path, "part": part, "seq": seq, "n": n}])

        part = 0
        for batch in batches:
            for doc, text, part in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.encode(text or "") + end
                docs.append(doc)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                n += len(ids) // 4
                if n >= SHARD_TOKENS:
                    yield finish(part)
                    docs, lengths, parts, n, seq = [], [], [], 0, seq + 1
        if docs:
            yield finish(part)

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write all texts, each closed by id 2, in id order; return (path, start, n) per file.

    `tokenizer_file` must be readable on every executor, and `folder` (by default below the
    checkpoint folder) must be shared. Null texts count as empty; rows without an id come
    first; rows with equal ids are ordered by their text's hash. The name of a special token in a
    text stands for that token. Other columns are ignored.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    system, name = file_system(folder)
    system.create_dir(name, recursive=True)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = (texts.withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
               .select("id", "text", F.spark_partition_id().cast("long").alias("part")))
    files = stored(ordered.mapInArrow(_write(folder, tokenizer_file), "path string, part long, seq long, n long"), "token-files")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), "n")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(*(c.to_pylist() for c in batch.columns)):
            docs, matrix = read_file(path)
            ids, lengths = matrix.ids().astype("<u4"), docs["n_tokens"].to_numpy()
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays(
                [docs["doc_id"].combine_chunks(), pa.array(start + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the written files, each read by a task of its own."""
    return (files.select("path", "start").repartition(max(1, files.count()))
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
