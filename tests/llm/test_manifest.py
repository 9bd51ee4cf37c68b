"""Digest trees and proofs, compared with a tree built node by node."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from gymlytics.llm.manifest import prove_rows, row_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    out = []
    for nodes in tree[:-1]:
        run, slot = nodes[place // 3 * 3:][:3], place % 3
        out.append(("".join(run[:slot]), "".join(run[slot + 1:])))
        place //= 3
    return out


def expected_proofs(rows):
    """(group, id, leaf) -> subroot, root, proof and folded root, from (group, id, leaf, found)."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    trees = {name: levels([r[2] for r in groups[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    out = []
    for i, name in enumerate(names):
        for place, (_, id_, leaf, found) in enumerate(groups[name]):
            proof = siblings(trees[name], place) + siblings(top, i)
            for left, right in proof:
                found = digest(left, found, right)
            out.append((name, id_, leaf, trees[name][-1][0], top[-1][0], proof, found, found == top[-1][0]))
    return out


def as_rows(result):
    return [(r.source, r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof], r.folded_root, r.verified) for r in result.collect()]


def test_proofs_of_small_large_and_odd_groups(spark):
    values = [("big", i, f"text {i}") for i in range(1500)]  # more than two blocks
    values += [(None, 1, "a"), (None, None, None), (None, None, "z"), ("é", 7, "x"), ("alone", 3, ""), ("twice", 5, "same"), ("twice", 5, "same")]
    rows = [(g, i, digest(str(t)), digest(str(t) if (i or 0) % 3 else "changed")) for g, i, t in values]
    df = spark.createDataFrame(rows, "source string, doc_id long, leaf string, found string").withColumns({"tree": F.lit("x"), "root": F.lit(1)})
    order = lambda r: str(r[:3])
    assert sorted(as_rows(prove_rows(df, "source", "doc_id")), key=order) == sorted(expected_proofs(rows), key=order)


def test_single_row_and_empty_table(spark):
    df = spark.createDataFrame([("s", 1, "aa", "aa")], "source string, doc_id long, leaf string, found string")
    assert as_rows(prove_rows(df, "source", "doc_id")) == [("s", 1, "aa", "aa", "aa", [], "aa", True)]
    assert prove_rows(df.limit(0), "source", "doc_id").count() == 0


def test_digest_of_a_row(spark):
    df = spark.createDataFrame([(-5, "é", None, "")], "a int, b string, c string, d string")
    assert df.select(row_digest([F.col(c) for c in "abcd"])).first()[0] == digest("2:-5", "2:é", "-", "0:")
