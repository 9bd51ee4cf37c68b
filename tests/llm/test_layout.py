"""Source mix and shards: sums near their targets, nothing lost, the same result on each run."""

import zlib

import pytest

from gymlytics.llm import jobs
from gymlytics.llm.mixing import mix_sources, source_targets
from gymlytics.llm.sharding import shard_documents, write_shards


def targets_by_repeated_sharing(sizes, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        left = budget - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            return {**fixed, **share}
        fixed |= {s: 2 * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5, "c": 70, "é": 0, None: 33, "B": 400}, {"only": 10}, {"a": 1, "b": 1000}, {None: 0}])
def test_targets_equal_repeated_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(targets_by_repeated_sharing(sizes))


def test_mix_of_stored_documents(spark, documents_folder):
    docs = spark.read.parquet(f"{documents_folder}/documents.parquet")
    rows = mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count()
    taken, largest = {}, {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] = taken.get(r.source, 0) + r.taken
        largest[r.source] = max(largest.get(r.source, 0), r.size)
    expected = targets_by_repeated_sharing({r.source: r.source_size for r in rows})
    for r in rows:
        assert r.target == pytest.approx(expected[r.source])
    for source, words in taken.items():
        assert abs(words - expected[source]) <= largest[source]
    again = jobs.source_mix(spark, documents_folder).select("doc_id", "taken").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.taken) for r in rows)


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "", "a", "x"), (None, "three more words", "a", "y"), (3, "one", None, "y"), (3, "one", None, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    got = mix_sources(df).collect()
    assert sorted(r.size for r in got) == [0, 0, 1, 1, 3]
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    assert mix_sources(df.limit(0)).collect() == []


def test_shards_of_stored_documents(spark, documents_folder, tmp_path):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{documents_folder}/documents.parquet").collect()}
    rows = sorted(jobs.byte_balanced_shards(spark, documents_folder).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == sorted(docs)
    sizes = [0] * 8
    slots = [[] for _ in range(8)]
    for r in rows:
        data = docs[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    assert all(s == list(range(len(s))) for s in slots)


def test_shards_of_odd_rows_and_written_files(spark, tmp_path):
    rows = [(None, "no id", 1), (4, None, 2), (4, "x", 3), (4, "x", 3), (2, "é" * 50, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    out = shard_documents(df, shards=2)
    assert sorted((r.shard, r.slot) for r in out.collect()) in ([(0, 0), (1, 0), (1, 1), (1, 2), (1, 3)], [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)])
    write_shards(out, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 5
    assert shard_documents(df.limit(0)).collect() == []
