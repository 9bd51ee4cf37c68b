import random

from corpus_pipeline import keep_one_of_each_group
from gymlytics.llm.components import components
from gymlytics.llm.near_duplicates import near_duplicates
from tests.llm.conftest import duplicate_groups


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_equals_comparison_of_all_pairs_on_stored_documents(spark, documents_folder):
    docs = spark.read.parquet(f"{documents_folder}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(near_duplicates(docs)) == duplicate_groups(rows)


def test_drifting_copies_and_chains(spark):
    """Copies that drift away from the first one stay connected through their neighbours."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = []
    for i in range(120):
        rows.append((i, " ".join(words)))
        words[(i * 7) % 200] = f"x{i}"
    rows += [(1000 + i, f"short text {i % 3}") for i in range(9)]
    rows += [(2000, None), (2001, ""), (2002, " \n\t"), (2003, "One"), (2004, "oNe"), (2005, "É é"), (2006, "é É")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(near_duplicates(df)) == duplicate_groups(rows)


def test_repeated_rows_null_ids_clashing_columns_and_empty_table(spark):
    schema = "doc_id long, text string, component_id string, band int"
    text = "one two three four five six"
    df = spark.createDataFrame([(5, text, "a", 1), (5, text, "b", 2), (3, text, None, 3), (None, text, "c", 4),
                                (None, "other words", "c", 4)], schema)
    rows = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(df).collect()), key=str)
    assert rows == [(3, 3, True), (5, 3, False), (5, 3, False), (None, 3, False), (None, None, True)]
    assert near_duplicates(df.limit(0)).collect() == []


def test_components_of_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(1000, 1001 + i) for i in range(500)]
    df = spark.createDataFrame(chain + hub + [(7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(df).collect()}
    assert got == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1501)}}


def test_pipeline_keeps_different_texts_without_or_with_reused_ids(spark):
    text = "one two three four five six"
    rows = [(5, text), (3, text.upper()), (None, text), (None, "other words"), (None, "third words"), (None, "third words"),
            (7, "first of seven"), (7, "second of seven"), (7, "second of seven"), (8, None), (8, "")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, text.upper()), (None, "other words"), (None, "third words"), (7, "first of seven"), (7, "second of seven"), (8, None), (8, "")], key=str)
